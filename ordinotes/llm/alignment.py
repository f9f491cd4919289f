"""Line deduplication by pairwise alignment.

Documents that share a passage are aligned with patience diff: lines that occur once
in each of the two are matched in order, and matches grow over their equal neighbours.
What this leaves, such as a passage that one of the two repeats or has in another place, is
then looked up in the whole earlier document.  Blocks that the two have in common go from the later document, the one with the larger id.

A passage is a run of lines just long enough to be deleted.  Each pairs a document with
the first document that holds the passage, not with all of them, so a group of copies
makes as many pairs as it has members, and every block has a partner for each of its lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import stage

#: Characters of the shortest block to delete.
BLOCK_CHARS = 50
#: Odd multiplier of the passages' polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first place, that ascends in the second as well."""
    tops: list[int] = []
    at: list[int] = []
    back = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [b]
        at[pile:pile + 1] = [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def common_blocks(a: list, b: list) -> list[tuple[int, int, int]]:
    """Blocks that patience diff aligns, as start in ``a``, start in ``b`` and length, in order."""
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = _in_order([(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place])
        if anchors:
            # Each gap starts at its anchor, so the match is found as the gap's first line.
            edges = [(a0, b0), *anchors, (a1, b1)]
            todo += [(x, x2, y, y2) for (x, y), (x2, y2) in zip(edges, edges[1:])]
    blocks: list[list[int]] = []
    for x, y in sorted(matched):
        if blocks and blocks[-1][0] + blocks[-1][2] == x and blocks[-1][1] + blocks[-1][2] == y:
            blocks[-1][2] += 1
        else:
            blocks.append([x, y, 1])
    return [tuple(block) for block in blocks]


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def passages(lines: np.ndarray, chars: np.ndarray, sizes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs of lines with ``shortest`` characters.

    ``lines`` and ``chars`` hold all documents in turn, with ``sizes`` lines each.  For every line
    there is the run that starts with it and the run that ends with it, if its document has one.
    Any block of at least ``shortest`` characters is covered by the runs inside it.
    """
    n = len(lines)
    at = np.arange(n)
    ends = np.cumsum(sizes)
    sums = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
    to = np.maximum(np.searchsorted(sums, sums[:-1] + shortest), at + 1)
    since = np.minimum(np.searchsorted(sums, sums[1:] - shortest, side="right") - 1, at)
    forth = to <= np.repeat(ends, sizes)
    back = since >= np.repeat(ends - sizes, sizes)
    # A run that is the shortest from both of its ends counts once.
    back &= to[since] != at + 1
    start, end = np.concatenate((at[forth], since[back])), np.concatenate((to[forth], at[back] + 1))
    hashed = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(lines.astype(np.int64).view(np.uint64) * _powers(BASE, n))))
    return start, end, ((hashed[end] - hashed[start]) * _powers(INVERSE, n)[start]).view(np.int64)


def _passage_hashes(shortest: int):
    @F.pandas_udf("array<long>")
    def hashes(lines: pd.Series, chars: pd.Series) -> pd.Series:
        sizes = lines.map(len).to_numpy(dtype=np.int64)
        if not sizes.sum():
            return pd.Series([[]] * len(lines))
        start, _, found = passages(np.concatenate(lines.tolist()), np.concatenate(chars.tolist()), sizes, shortest)
        order = np.argsort(start, kind="stable")
        return pd.Series(np.split(found[order], np.searchsorted(start[order], np.cumsum(sizes)[:-1])))

    return hashes


def shared_runs(lines: np.ndarray, chars: np.ndarray, earlier: np.ndarray, earlier_chars: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Runs of ``lines``, as start and end, made up of all blocks of at least ``shortest`` characters that ``earlier`` has anywhere."""
    sums = np.concatenate(([0], np.cumsum(chars)))
    shared = np.zeros(len(lines) + 2, dtype=bool)
    for start, _, n in common_blocks(lines.tolist(), earlier.tolist()):
        if sums[start + n] - sums[start] >= shortest:
            shared[start + 1:start + n + 1] = True
    if not shared[1:-1].all():
        start, end, found = passages(lines, chars, np.array([len(lines)]), shortest)
        held = np.isin(found, passages(earlier, earlier_chars, np.array([len(earlier)]), shortest)[2])
        edges = np.bincount(start[held], minlength=len(lines) + 1) - np.bincount(end[held], minlength=len(lines) + 1)
        shared[1:] |= np.cumsum(edges) > 0
    edges = np.flatnonzero(shared[1:] != shared[:-1]).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _align(shortest: int):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for row, *both in zip(b["row"], b["lines"], b["chars"], b["earlier"], b["earlier_chars"]):
                out += [(row, start, end) for start, end in shared_runs(*both, shortest)]
            yield pd.DataFrame(out, columns=["row", "from", "to"])

    return align


def delete_shared_blocks(docs: DataFrame, shortest: int = BLOCK_CHARS) -> DataFrame:
    """Delete blocks of lines that an earlier document has as well.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for each row,
    ``doc_id, n_lines, n_deleted, spans, kept``: ``spans`` are runs of such blocks as line numbers from 0, which
    may overlap, and ``kept`` is the text of the other lines.  Only blocks of at least
    ``shortest`` characters go.  Blocks are judged on the input.  A null text has no lines and
    stays null; of documents without an id, which come last, the order follows from a hash.
    Rows equal in id and text are one document and are treated alike.
    """
    lines = F.split("text", "\n")
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    known = keyed.where("text is not null").select(
        "doc_id", "row", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.transform(lines, lambda x: F.length(x)).alias("chars"),
    )
    known = stage(known.dropDuplicates(["row"]), "align-lines")
    places = stage(known.select("doc_id", "row", F.explode(_passage_hashes(shortest)("lines", "chars")).alias("passage")), "align-passages")
    age = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    holders = places.groupBy("passage").agg(F.min(age).alias("first"), (F.min("row") < F.max("row")).alias("shared"))
    holders = stage(holders.where("shared").select("passage", F.col("first.row").alias("other")), "align-holders")
    # The first holder of a passage has nothing to delete there.
    pairs = stage(places.join(holders, "passage").where("row <> other").select("row", "other").distinct(), "align-pairs")
    earlier = known.select(F.col("row").alias("other"), F.col("lines").alias("earlier"), F.col("chars").alias("earlier_chars"))
    aligned = pairs.join(earlier, "other").join(known.select("row", "lines", "chars"), "row").select("row", "lines", "chars", "earlier", "earlier_chars")
    blocks = aligned.mapInPandas(_align(shortest), "row long, from int, to int")
    spans = stage(blocks.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans")), "align-spans")

    deleted = lambda i: F.exists("spans", lambda s: (s["from"] <= i) & (i < s["to"]))
    # Both sides grow with the corpus, so neither is to be broadcast at any size.
    out = keyed.join(spans.hint("merge"), "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<from:int,to:int>>")))
    kept = F.when(F.size("spans") == 0, F.array(F.col("text"))).otherwise(F.filter(lines, lambda x, i: ~deleted(i)))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(n_lines)
    out = out.select("doc_id", "text", "spans", n_lines.alias("n_lines"), kept.alias("left"))
    n_deleted = F.when(F.size("spans") == 0, 0).otherwise(F.col("n_lines") - F.size("left"))
    return out.select("doc_id", "n_lines", n_deleted.alias("n_deleted"), "spans", F.when(F.col("text").isNotNull(), F.array_join("left", "\n")).alias("kept"))
