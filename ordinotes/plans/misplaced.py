"""The fewest entries to move so that each notebook's ordinals are in order.

The entries that may stay are a longest run of ordinals that never fall.  An ordinal is at most
99, so all that later lines mean for earlier ones is the longest run that starts at each ordinal or
above: 99 numbers.  A long notebook is therefore cut into blocks of lines.  Each block is summed up by
itself, the summaries are chained along the notebook, and the blocks then choose on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.functions.labels import CANONICAL_LABELS
from ordinotes.plans.feed import feed_entries
from ordinotes.session import job_folder

TOP = len(CANONICAL_LABELS)
#: Line numbers of one block.
BLOCK = 16_384
ROWS = "book_id bigint, line_no int, ordinal int, note string, kept boolean"


def run_lengths(ordinals: list[int], after: list[int]) -> tuple[list[int], list[int]]:
    """Longest run from each entry on, and from each ordinal on.

    ``after[v - 1]`` is the longest run of later lines that starts at ordinal ``v`` or above.
    """
    best, lengths = list(after), [0] * len(ordinals)
    for i in range(len(ordinals) - 1, -1, -1):
        v = ordinals[i] - 1
        lengths[i] = length = best[v] + 1
        while v >= 0 and best[v] < length:
            best[v] = length
            v -= 1
    return lengths, best


def choose(ordinals: list[int], after: list[int], least: int = 1) -> list[bool]:
    """Which entries stay: as many as possible with ordinals from ``least`` on, and of equal choices the earliest lines."""
    lengths, best = run_lengths(ordinals, after)
    left, kept = best[least - 1], []
    for ordinal, length in zip(ordinals, lengths):
        stays = ordinal >= least and length == left
        kept.append(stays)
        if stays:
            least, left = ordinal, left - 1
    return kept


def _gains(block: pd.DataFrame) -> pd.DataFrame:
    """A block's longest run within each range of ordinals, first and last, as a matrix."""
    gains = np.zeros((TOP, TOP), dtype=np.int32)
    for ordinal in block.sort_values("line_no")["ordinal"].tolist()[::-1]:
        v = ordinal - 1
        np.maximum(gains[:ordinal, v:], gains[v, v:] + 1, out=gains[:ordinal, v:])
    return pd.DataFrame({"book_id": block["book_id"].iloc[:1], "block": block["block"].iloc[:1], "gains": [gains.tobytes()]})


def _chain_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What follows each block, from blocks sorted last to first."""
    book, after = None, np.zeros(TOP, dtype=np.int64)
    above = np.triu(np.ones((TOP, TOP), dtype=bool))
    for b in batches:
        out = []
        for own, gains in zip(b["book_id"].tolist(), b["gains"]):
            if own != book:
                book, after = own, np.zeros(TOP, dtype=np.int64)
            out.append(after.tolist())
            after = np.where(above, np.frombuffer(gains, dtype=np.int32).reshape(TOP, TOP) + after, 0).max(axis=1)
        yield b[["book_id", "block"]].assign(after=out)


def _exits(block: pd.DataFrame, after: pd.DataFrame) -> pd.DataFrame:
    """The last ordinal that stays in a block, for every ordinal that the lines before may end with."""
    ordinals, later = block.sort_values("line_no")["ordinal"].tolist(), list(after["after"].iloc[0])
    lengths, best = run_lengths(ordinals, later)
    last, left = np.arange(1, TOP + 1), np.array(best)
    for ordinal, length in zip(ordinals, lengths):
        stays = (last <= ordinal) & (left == length)
        last[stays] = ordinal
        left[stays] -= 1
    return after.assign(exits=[last.tolist()])


def _chain_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last ordinal that stays before each block, from blocks sorted first to last."""
    book, least = None, 1
    for b in batches:
        out = []
        for own, exits in zip(b["book_id"].tolist(), b["exits"]):
            book, least = own, least if own == book else 1
            out.append(least)
            least = int(exits[least - 1])
        yield b[["book_id", "block", "after"]].assign(least=out)


def _choose_in_block(block: pd.DataFrame, bounds: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("line_no")
    kept = choose(block["ordinal"].tolist(), list(bounds["after"].iloc[0]), int(bounds["least"].iloc[0]))
    return block[["book_id", "line_no", "ordinal", "note"]].assign(kept=kept)


def _choose_in_books(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The choice in whole notebooks, from rows sorted by notebook and line."""
    rest = None
    for b in batches:
        rest = b if rest is None else pd.concat([rest, b], ignore_index=True)
        books = rest["book_id"].to_numpy()
        cuts = [0, *(np.flatnonzero(books[1:] != books[:-1]) + 1).tolist()]
        if len(cuts) > 1:
            yield _chosen(rest.iloc[: cuts[-1]], cuts)
            rest = rest.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield _chosen(rest, [0, len(rest)])


def _chosen(rows: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
    ordinals, kept = rows["ordinal"].tolist(), []
    for start, end in zip(cuts, cuts[1:]):
        kept += choose(ordinals[start:end], [0] * TOP)
    return rows.assign(kept=kept)


def fewest_moves(entries: DataFrame, folder: str, block: int = BLOCK) -> DataFrame:
    """The fewest entries to move in each ``book_id``, and where they belong.

    ``entries`` holds one row per ``book_id, line_no`` with an ``ordinal`` from 1 to 99 and a ``note``.
    Entries are in order when ordinals never fall.  Of several choices that keep equally many, the one
    whose first different line comes earlier is taken.  ``move_after`` is the last line that stays with an
    ordinal not above the entry's own, NULL if there is none.  Intermediate tables are written to ``folder``.
    """
    spark = entries.sparkSession
    dealt = entries.select("book_id", "line_no", "ordinal", "note", F.floor(F.col("line_no") / block).alias("block"))
    dealt.write.parquet(f"{folder}/entries")
    dealt = spark.read.schema(dealt.schema).parquet(f"{folder}/entries")
    spans = dealt.groupBy("book_id").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    cut = spans.where("first < last").select("book_id")

    whole = dealt.join(cut, "book_id", "left_anti").select("book_id", "line_no", "ordinal", "note")
    whole = whole.repartition("book_id").sortWithinPartitions("book_id", "line_no").mapInPandas(_choose_in_books, ROWS)

    long = dealt.join(cut, "book_id", "left_semi")
    blocks = long.groupBy("book_id", "block")
    gains = blocks.applyInPandas(_gains, "book_id bigint, block bigint, gains binary")
    gains = gains.repartition("book_id").sortWithinPartitions("book_id", F.desc("block"))
    after = gains.mapInPandas(_chain_back, "book_id bigint, block bigint, after array<int>")
    after.write.parquet(f"{folder}/after")
    after = spark.read.schema(after.schema).parquet(f"{folder}/after").groupBy("book_id", "block")
    exits = blocks.cogroup(after).applyInPandas(_exits, "book_id bigint, block bigint, after array<int>, exits array<int>")
    exits = exits.repartition("book_id").sortWithinPartitions("book_id", "block")
    bounds = exits.mapInPandas(_chain_on, "book_id bigint, block bigint, after array<int>, least int")
    parts = blocks.cogroup(bounds.groupBy("book_id", "block")).applyInPandas(_choose_in_block, ROWS)

    whole.union(parts).write.parquet(f"{folder}/chosen")
    chosen = spark.read.schema(ROWS).parquet(f"{folder}/chosen")
    stays = chosen.where("kept").groupBy("book_id", "ordinal").agg(F.max("line_no").alias("line_no"))
    stays = stays.groupBy("book_id").agg(F.collect_list(F.struct("ordinal", "line_no")).alias("stays"))
    below = F.filter("stays", lambda s: s["ordinal"] <= F.col("ordinal"))
    return chosen.where("NOT kept").join(stays, "book_id").select(
        "book_id", "line_no", "ordinal", "note", F.array_max(F.transform(below, lambda s: s["line_no"])).alias("move_after")
    )


def fewest_misplaced_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest entries of the feed to move so that every notebook's ordinals are in order."""
    entries = feed_entries(spark, tables_dir, ["note", "ordinal"]).where("ordinal IS NOT NULL")
    return fewest_moves(entries, job_folder(spark, "misplaced", fresh=True))
