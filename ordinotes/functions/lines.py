"""Column expressions that split whole texts into lines.

Lines are the pieces between LF characters.  A CR directly before an LF belongs
to the terminator; any other CR stays in its line.  Blank lines are kept, the
empty piece after a final terminator is not a line, and a NULL or empty text
has no lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def normalized_text(text: Column) -> Column:
    """Text with each CRLF turned into LF and one final LF removed."""
    lf_only = F.regexp_replace(text, "\r\n", "\n")
    return F.regexp_replace(lf_only, r"\n\z", "")


def split_lines(text: Column) -> Column:
    """``array<string>`` of the text's lines; NULL when the text is NULL or empty."""
    return F.when(F.length(text) > 0, F.split(normalized_text(text), "\n", -1))


def strip_bom(text: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.regexp_replace(text, "^" + BOM, "")


def count_of(text: Column, piece: str) -> Column:
    """Number of non-overlapping occurrences of ``piece`` in ``text``."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(piece), F.lit("")))
    return (removed / len(piece)).cast("int")


def line_count(text: Column) -> Column:
    """Number of lines ``split_lines`` gives, without building the array."""
    ends = F.endswith(text, F.lit("\n")).cast("int")
    return F.when(F.length(text) == 0, F.lit(0)).otherwise(count_of(text, "\n") + 1 - ends)


def line_endings(text: Column) -> Column:
    """'none', 'lf', 'crlf' or 'mixed', by how the text's LFs are preceded."""
    lf = count_of(text, "\n")
    crlf = count_of(text, "\r\n")
    return (
        F.when(lf == 0, F.lit("none"))
        .when(crlf == 0, F.lit("lf"))
        .when(crlf == lf, F.lit("crlf"))
        .otherwise(F.lit("mixed"))
    )
