"""Jobs over any table of numbered note lines: ``key, line_no, line``.

These take the lines as a DataFrame, so the same parse, first-times and audit
steps serve every source that can be brought to that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinotes.operators import audit as A
from ordinotes.operators.entries import first_times, parse_entries


def first_three_entries(lines: DataFrame, key: str) -> DataFrame:
    """Per key, the lines labelled first, second and third: ``key, line_no, ordinal, note``."""
    entries = first_times(parse_entries(lines.select(key, "line_no", "line")), 3)
    return entries.select(key, "line_no", "ordinal", "note")


def audit_lines(lines: DataFrame, key: str) -> DataFrame:
    """Sequence audit per key over the parsed lines; every row counts."""
    entries = parse_entries(lines.select(key, "line_no", "line"))
    return A.audit_sequences(entries, [key])
