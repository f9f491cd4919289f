"""Near-duplicates by circulant MinHash, confirmed on the full shingle sets.

Two permutations of ``SLOTS`` slots make a whole signature.  The first scatters a
document's shingles over the slots; the second ranks the slots.  Coordinate ``k``
is the lowest rank that the shingles get once all are moved on by ``k`` slots, so the
ranks of one shingle for every coordinate lie side by side in the second permutation,
and a signature is the element-wise minimum of one slice per shingle.

Sets that share a band of the signature may be similar.  Everything such bands join,
directly or through others, is compared on the full sets, which alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordinotes.llm.components import connected_components
from ordinotes.llm.store import batch_rows, stage

SLOTS = 1 << 20
#: Two sets with a similarity of 0.8 share no band in 3 of 10 million cases, less similar ones seldom share any.
BANDS, ROWS = 64, 7
#: Sets, and shingles, that one task compares with as many others.
BLOCK, BLOCK_SHINGLES = 2_000, 4_000_000
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A to Z count as lower case; words end at spaces and the controls \\t to \\r.  Fewer words
    than a shingle make one shingle; null and texts without words have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(b" ".join(p)) for p in parts], dtype=np.uint64))


class Signatures:
    """The two permutations, and the bands of the sets that they sign."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        self.bands, self.rows = bands, rows
        random = np.random.default_rng(seed)
        self.scatter = random.permutation(SLOTS).astype(np.int64)
        ranks = random.permutation(SLOTS).astype(np.uint32)
        width = bands * rows
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:width]]), width)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.scatter[(hashes % np.uint64(SLOTS)).astype(np.int64)]
        lowest = np.full(self.bands * self.rows, np.iinfo(np.uint32).max, dtype=np.uint32)
        for at in range(0, len(slots), 128):
            np.minimum(lowest, self.shifted[slots[at:at + 128]].min(axis=0), out=lowest)
        return lowest

    def band_keys(self, hashes: np.ndarray) -> list[int]:
        """One signed 64-bit key per band; equal keys mean equal ranks in the same band."""
        bands = self.signature(hashes).reshape(self.bands, self.rows)
        return [xxhash.xxh3_64_intdigest(b.tobytes(), i) - (1 << 63) for i, b in enumerate(bands)]


def _sign(shingle: int, bands: int, rows: int):
    """A function for ``mapInPandas``: adds the set's size, its key and its bands to each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures = Signatures(bands, rows)
        for b in batches:
            sets = [shingle_hashes(t, shingle) for t in b["text"]]
            yield pd.DataFrame({
                "doc_id": b["doc_id"],
                "row": b["row"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [signatures.band_keys(s) if len(s) else [] for s in sets],
            })

    return run


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join ``sets`` as all pairs with ``100 * shared >= percent * union`` would, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    has = np.zeros(flat.max() + 1, dtype=np.int32)
    left = np.ones(len(sets), dtype=bool)
    out = []
    for first in range(len(sets)):
        if not left[first]:
            continue
        left[first] = False
        queue = [first]
        while queue and left.any():
            at = queue.pop()
            own = flat[starts[at]:starts[at] + sizes[at]]
            has[own] = 1
            shared = np.add.reduceat(has[flat], starts)
            has[own] = 0
            near = np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            left[near] = False
            queue += near.tolist()
            out += [(at, n) for n in near.tolist()]
    return out


def _confirm(shingle: int, percent: int):
    """A function for ``mapInPandas`` that links the sets of each run of equal ``grouped, pair``."""

    def links(keys: list[bytes], sets: list[np.ndarray]) -> pd.DataFrame:
        found = links_within(sets, percent)
        return pd.DataFrame({"a": [keys[x] for x, _ in found], "b": [keys[y] for _, y in found]}, dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, keys, sets = None, [], []
        for b in batches:
            for grouped, pair, key, text in zip(b["grouped"], b["pair"], b["set_key"], b["text"]):
                if (grouped, pair) != current:
                    if len(keys) > 1:
                        yield links(keys, sets)
                    current, keys, sets = (grouped, pair), [], []
                if not keys or keys[-1] != key:
                    keys.append(key)
                    sets.append(shingle_hashes(text, shingle))
        if len(keys) > 1:
            yield links(keys, sets)

    return run


def _row_key(docs: DataFrame):
    return F.xxhash64(docs["doc_id"], docs["text"])


def _candidates(sets: DataFrame) -> DataFrame:
    """``short, grouped`` for every set that shares a band with another; what bands join is one group.

    ``short`` stands for the set's key in the many rows of bands.  Two sets with the same one become
    candidates together, which does no harm.
    """
    bands = sets.select("short", F.explode("bands").alias("band"))
    hubs = bands.withColumn("hub", F.min("short").over(Window.partitionBy("band"))).where("short <> hub")
    groups = connected_components(hubs.select(F.col("short").alias("a"), F.col("hub").alias("b")))
    return groups.withColumnsRenamed({"node": "short", "component": "grouped"})


def similar_sets(docs: DataFrame, sets: DataFrame, shingle: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that join the keys of similar ``sets`` as all links would.

    ``sets`` names one row of ``docs`` per set; only texts of sets with a candidate are read
    again.  A group of more than ``block`` candidates is dealt into blocks that are compared
    two at a time, each pair of blocks in a group of its own.
    """
    members = sets.select("short", "set_key", "row", "n_shingles").join(_candidates(sets).hint("merge"), "short").drop("short")
    members = stage(members.distinct(), "minhash-candidates")
    need = F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("grouped").agg(need.alias("blocks")), "grouped")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(others, lambda o: F.least(o, own).cast("long") * (1 << 31) + F.greatest(o, own))
    members = members.select("row", "set_key", "grouped", pairs.alias("pairs"))
    texts = docs.select(_row_key(docs).alias("row"), "text").join(members.hint("merge"), "row")
    dealt = texts.select("grouped", F.explode("pairs").alias("pair"), "set_key", "text").repartition("grouped", "pair")
    return dealt.sortWithinPartitions("grouped", "pair", "set_key").mapInPandas(_confirm(shingle, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of word shingles are similar: ``doc_id, n_shingles, component_id``.

    Two documents are linked if they share at least ``percent`` % of the distinct shingles that
    either has; ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.  Texts without words, also null ones, have no shingles and are linked with
    nothing.  Rows with a null id are grouped like others, but a null id never names a group
    that has another one.  Returns one row per row of ``docs``; other columns play no part.
    """
    docs = docs.select("doc_id", "text")
    signed = docs.select("doc_id", _row_key(docs).alias("row"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row long, n_shingles long, set_key binary, bands array<long>"
    with batch_rows(docs.sparkSession, 500):
        signed_rows = stage(signed.mapInPandas(_sign(shingle, bands, rows), schema), "minhash-rows")
    named = signed_rows.where("set_key IS NOT NULL")
    firsts = named.groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("lowest"))
    firsts = stage(firsts, "minhash-sets")
    sets = named.select("set_key", "row", "n_shingles", "bands").join(firsts.select("set_key", "row").hint("merge"), ["set_key", "row"])
    sets = sets.withColumn("short", F.xxhash64("set_key"))
    with batch_rows(docs.sparkSession, 500):
        links = connected_components(similar_sets(docs, sets, shingle, percent))
    of_set = firsts.join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
    of_set = of_set.select("set_key", "lowest", F.coalesce("component", "set_key").alias("component"))
    names = of_set.groupBy("component").agg(F.min("lowest").alias("component_id"))
    of_set = stage(of_set.join(names, "component").select("set_key", "component_id"), "minhash-names")
    grouped = signed_rows.where("set_key IS NOT NULL").join(of_set, "set_key").select("doc_id", "n_shingles", "component_id")
    return grouped.union(signed_rows.where("set_key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
