"""Row-preserving transforms: texts to lines, lines to parsed entries.

All of these are narrow (no shuffle) except ``collapse_copies``, which groups
repeated deliveries of the same line with a map-side partial aggregate so a
line delivered many times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinotes.functions.labels import entry_columns
from ordinotes.functions.lines import split_lines, strip_bom


def parse_entries(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``label``, ``note`` and ``ordinal`` parsed from ``line_col``; keeps every row."""
    return df.withColumns(entry_columns(F.col(line_col)))


def explode_lines(df: DataFrame, text_col: str = "text", drop_bom: bool = False) -> DataFrame:
    """Replace ``text_col`` by one row per line with ``line_no`` (from 1) and ``line``.

    Other columns are kept in their order.  A row whose text is NULL or empty
    gives no rows.  With ``drop_bom`` one leading U+FEFF is removed first, as
    for files; notebook exports keep it as an ordinary character.
    """
    text = F.col(text_col)
    if drop_bom:
        text = strip_bom(text)
    others = [F.col(c) for c in df.columns if c != text_col]
    return df.select(*others, F.posexplode(split_lines(text)).alias("_pos", "line")).select(
        *others, (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def collapse_copies(df: DataFrame, keys: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """One row per key with the count of rows that carried it.

    Rows agreeing on ``keys`` must be copies of one another, so grouping by
    every column gives one row per key.  Grouping on the values themselves
    (rather than taking ``first`` of each) keeps the aggregate hash-based with
    a map-side partial step; select only the columns needed beforehand, since
    each one is shuffled.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in the frame: {missing}")
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def first_times(entries: DataFrame, upto: int = 3) -> DataFrame:
    """Entries whose ordinal is 1..upto: what was noted the first, second, ... time."""
    return entries.where(F.col("ordinal").between(1, upto))
