"""SimHash near-duplicates through a segment-popcount embedding.

A document's fingerprint has 64 bits.  Its embedding counts the set bits in
each of 32 segments of two bits.  The Manhattan distance of two embeddings never
exceeds the number of bits in which the fingerprints differ, so a range join on
the embeddings finds every pair, and the fingerprints then decide exactly.

The range join uses a grid: the segments are dealt into ``distance + 3`` groups.
Embeddings within ``distance`` of each other agree on all counts of at least three
groups, so both fall into the cell that some three groups span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.components import connected_components
from ordinotes.llm.store import stage

LOW = 0x5555555555555555
#: Groups that close embeddings have in common, and that a cell is made of.
COMMON = 3
#: Fingerprints of one cell that a task compares with each other.
BLOCK = 2_000
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of a text's word shingles.

    A to Z count as lower case; words end at spaces and the controls \\t to \\r.  A text
    with fewer words than a shingle is one shingle, one without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, more: Iterable[str] = ()) -> DataFrame:
    """``doc_id, print`` and the columns ``more`` for every row of ``docs``; the 64 bits as a signed number."""
    kept = ["doc_id", *more]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield b[kept].assign(print=prints.view(np.int64))

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInPandas(run, f"{schema}, print long")


def _embedding(bits: Column) -> Column:
    """The 32 counts, two bits each: 0, 1 or 2 set bits as 00, 01, 11.

    Written so, two embeddings differ in as many bits as their Manhattan distance.
    """
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW))
    both = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(distance: int) -> list[int]:
    """Bits of each cell: every choice of ``COMMON`` groups of segments, as signed numbers."""
    groups = [0] * (distance + COMMON)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    masks = [sum(c) for c in combinations(groups, COMMON)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_cells(distance: int):
    """A function for ``mapInPandas`` that links the fingerprints of each run of equal ``cell, block_pair``."""

    def join(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Grow one connected set at a time; each fingerprint's row is computed once.
        embedded = _embed(run)
        left = np.ones(len(run), dtype=bool)
        a, b = [], []
        for first in range(len(run)):
            if not left[first]:
                continue
            left[first] = False
            queue = [first]
            while queue:
                at = queue.pop()
                rest = np.flatnonzero(left)
                if not len(rest):
                    break
                rest = rest[np.bitwise_count(embedded[rest] ^ embedded[at]) <= distance]
                near = rest[np.bitwise_count(run[rest] ^ run[at]) <= distance]
                left[near] = False
                queue += near.tolist()
                a += [run[at]] * len(near)
                b += run[near].tolist()
        return np.array(a, dtype=np.uint64), np.array(b, dtype=np.uint64)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            if kept is not None:
                batch = pd.concat([kept, batch], ignore_index=True)
            keys = batch[["cell", "mask", "pair"]].to_numpy()
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if not len(new):
                kept = batch
                continue
            kept = batch.iloc[new[-1]:]
            yield from runs(batch["print"].to_numpy()[: new[-1]].view(np.uint64), np.concatenate(([0], new)))
        if kept is not None and len(kept):
            yield from runs(kept["print"].to_numpy().view(np.uint64), np.array([0, len(kept)]))

    def runs(prints: np.ndarray, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        sizes = np.diff(cuts)
        embedded = _embed(prints)
        a, b = [], []
        # Short runs are compared all at once, neighbours at each offset.
        short = np.repeat(np.where(sizes <= 8, np.arange(len(sizes)), -1 - np.arange(len(sizes))), sizes)
        for offset in range(1, 8):
            at = np.flatnonzero((short[offset:] == short[:-offset]) & (short[offset:] >= 0))
            if not len(at):
                break
            at = at[np.bitwise_count(embedded[at] ^ embedded[at + offset]) <= distance]
            at = at[np.bitwise_count(prints[at] ^ prints[at + offset]) <= distance]
            a.append(prints[at])
            b.append(prints[at + offset])
        for i in np.flatnonzero(sizes > 8):
            x, y = join(prints[cuts[i]:cuts[i + 1]])
            a.append(x)
            b.append(y)
        if a:
            yield pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return link


def _embed(bits: np.ndarray) -> np.ndarray:
    """``_embedding`` for an array."""
    low, one = np.uint64(LOW), np.uint64(1)
    return ((bits | bits >> one) & low) | ((bits & bits >> one) & low) << one


def similar_prints(prints: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that join the distinct values of ``print`` as all links within ``distance`` bits would.

    A cell yields fewer links than it has fingerprints: enough to connect them,
    not all pairs.  A cell with more than ``block`` fingerprints is dealt into blocks
    that are compared two at a time, each pair of blocks in a group of its own.
    """
    distinct = stage(prints.select("print").distinct(), "simhash-prints")
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in _cell_masks(distance)])).alias("mask")
    cells = distinct.withColumn("embedded", _embedding(F.col("print"))).select("print", "embedded", masks)
    cells = cells.select("print", "mask", F.col("embedded").bitwiseAND(F.col("mask")).alias("cell"))
    full = cells.groupBy("cell", "mask").count().where(F.col("count") > block)
    full = stage(full.select("cell", "mask", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "simhash-full-cells")
    cells = cells.join(full, ["cell", "mask"], "left")
    own = F.pmod(F.xxhash64("print"), F.coalesce("blocks", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    pairs = F.transform(others, lambda o: F.least(o, own) * 65536 + F.greatest(o, own))
    cells = cells.select("cell", "mask", "print", F.explode(pairs).alias("pair"))
    grouped = cells.repartition("cell", "mask", "pair").sortWithinPartitions("cell", "mask", "pair")
    return grouped.mapInPandas(_links_in_cells(distance), "a long, b long")


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``print, component`` for every distinct fingerprint; a component is named by its smallest one."""
    joined = connected_components(similar_prints(prints, distance)).withColumnRenamed("node", "print")
    return prints.select("print").distinct().join(joined, "print", "left").select("print", F.coalesce("component", "print").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, print, component_id``.

    Two documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.  Equal texts have equal fingerprints; texts without words all have
    fingerprint 0.  Rows with a null id are grouped like others, but a null id never
    names a group that has another one.  Returns one row per row of ``docs``.
    """
    rows = stage(fingerprints(docs, shingle), "simhash-rows")
    of_print = rows.groupBy("print").agg(F.min("doc_id").alias("lowest")).join(_components(rows, distance), "print")
    names = of_print.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = stage(of_print.join(names, "component").select("print", "component_id"), "simhash-names")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest ``doc_id``.

    Rows without an id come last.  Of rows with the same id a hash of the text decides, and
    of rows equal in both any one stays.
    """
    key = lambda df: F.xxhash64(df["doc_id"], df["text"])
    rows = stage(fingerprints(docs.withColumn("row", key(docs)), shingle, ["row"]), "simhash-rows")
    age = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    firsts = rows.groupBy("print").agg(F.min(age).alias("first")).join(_components(rows, distance), "print")
    firsts = stage(firsts.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias("kept_row")), "simhash-firsts")
    kept = docs.join(firsts, key(docs) == firsts["kept_row"])
    return kept.dropDuplicates(["kept_row"]).select(*[docs[c] for c in docs.columns])
