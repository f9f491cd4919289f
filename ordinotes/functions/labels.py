"""Column expressions that split a note line into label, note and ordinal.

A note line is an ordinal label such as ``第三次`` ("third time"), one or more
separators, then free text.  Only space, tab and the ideographic space U+3000
count as separators.  Every expression here is a built-in Spark function, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three separator characters: space, tab, ideographic space.
SEPARATORS = " \t\u3000"

# Java regular expression: group 1 is the label (first run of non-separators),
# group 2 the note (the rest without outer separators).  (?s) lets the note hold
# a lone CR or other line-terminator characters.
ENTRY_PATTERN = r"(?s)^[ \t\x{3000}]*([^ \t\x{3000}]+)[ \t\x{3000}]*(.*[^ \t\x{3000}])?"

# Chinese digits one to nine, in order.
DIGITS = "一二三四五六七八九"
TEN = "十"


def canonical_numeral(n: int) -> str:
    """Canonical Chinese numeral for 1..99: 一, 十, 十一, 二十, 九十九."""
    if not 1 <= n <= 99:
        raise ValueError(f"ordinal out of range: {n}")
    tens, units = divmod(n, 10)
    unit = DIGITS[units - 1] if units else ""
    if tens == 0:
        return unit
    return ("" if tens == 1 else DIGITS[tens - 1]) + TEN + unit


def canonical_label(n: int) -> str:
    return f"第{canonical_numeral(n)}次"


# The 99 recognised labels; a label's ordinal is its 1-based position here.
CANONICAL_LABELS: tuple[str, ...] = tuple(canonical_label(n) for n in range(1, 100))


def _labels_array() -> Column:
    return F.array(*[F.lit(x) for x in CANONICAL_LABELS])


def label_of(line: Column) -> Column:
    """First token of the line; NULL for a NULL, empty or separator-only line."""
    return F.nullif(F.regexp_extract(line, ENTRY_PATTERN, 1), F.lit(""))


def note_of(line: Column) -> Column:
    """Text after the label without outer separators; NULL when there is none."""
    return F.nullif(F.regexp_extract(line, ENTRY_PATTERN, 2), F.lit(""))


def ordinal_of(label: Column) -> Column:
    """1..99 for an exact canonical label, else NULL (no normalisation)."""
    return F.nullif(F.array_position(_labels_array(), label), F.lit(0)).cast("int")


def label_for(ordinal: Column) -> Column:
    """Canonical label of an ordinal in 1..99; NULL outside that range."""
    n = ordinal.cast("int")
    return F.when(n.between(1, len(CANONICAL_LABELS)), F.try_element_at(_labels_array(), n))


def entry_columns(line: Column) -> dict[str, Column]:
    """``label``, ``note`` and ``ordinal`` derived from a line column."""
    label = label_of(line)
    return {"label": label, "note": note_of(line), "ordinal": ordinal_of(label)}


def sql_label_list() -> str:
    """The canonical labels as a SQL list literal, for DuckDB reference queries."""
    return "[" + ", ".join(f"'{x}'" for x in CANONICAL_LABELS) + "]"


def sql_entry_columns(line: str = "line") -> str:
    """DuckDB select-list fragment computing label, note and ordinal."""
    pat = ENTRY_PATTERN.replace("'", "''")
    label = f"nullif(regexp_extract({line}, '{pat}', 1), '')"
    return (
        f"{label} AS label, "
        f"nullif(regexp_extract({line}, '{pat}', 2), '') AS note, "
        f"CAST(nullif(coalesce(list_position({sql_label_list()}, {label}), 0), 0) AS INTEGER) AS ordinal"
    )
