"""Ranked lexical search over bit-sliced Bloom signatures.

Documents of similar size form a block, a bitmap with a row per signature bit and a column per
document.  A document sets the bits of each of its terms once for every frequency level that the
term reaches there.  The rows of a term and level, combined with AND, show the documents that may
have the term so often: some too many, never too few.  Summed with the terms' weights, these
slices bound each document's score from above.

A first pass over the blocks finds the documents with the highest bounds.  Their exact scores
set a mark for each query, and a second pass picks out every document whose bound reaches it.
All of those are scored exactly, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordinotes.llm.store import batch_rows, stage

#: Lowest frequency of each level; the last one has no upper end.
LEVELS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128)
#: Bits that a term sets per level, and the least bits per entry of a signature.
HASHES, BITS = 4, 8
#: Bits of a block, and the most documents in it.
BLOCK_BITS, BLOCK_DOCS = 1 << 22, 2048
#: Terms whose document counts a task holds before it writes them out.
LEXICON = 500_000
#: Queries that one pass over the blocks answers; more take further passes.
QUERIES = 1_000
#: Everything in ASCII but digits and letters ends a term; A to Z count as a to z.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


class Corpus(NamedTuple):
    """Number of documents with a term, and of all their terms."""

    docs: int
    terms: int

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders + 1)))

    def saturation(self, times, length):
        """What ``times`` occurrences count in a document of ``length`` terms; also for arrays."""
        return 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * length * self.docs // self.terms))


class Query(NamedTuple):
    """``key``, its terms with their number of repeats, and their weights times these."""

    key: int
    terms: list[bytes]
    weights: list[int]


class Index(NamedTuple):
    """``blocks`` of signatures, and the ``lexicon`` of ``term, holders``."""

    blocks: DataFrame
    lexicon: DataFrame
    corpus: Corpus


def _bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits that each hash sets at a level, one row per hash."""
    salt = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = (hashes ^ salt) * np.uint64(0xD6E8FEB86659FD93)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) >> np.uint64(7)).astype(np.int64) & (width - 1)


def _hashes(found) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in found], dtype=np.uint64)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of signatures and counts of terms, both from one pass over the texts."""
    columns = ["term", "holders", "width", "rows", "lengths", "slices"]
    open_blocks: dict[int, list] = {}
    holders: Counter = Counter()

    def block(width: int) -> tuple:
        docs = open_blocks.pop(width)
        slices = np.zeros((width, -(-len(docs) // 8) * 8), dtype=bool)
        for i, (_, _, bits) in enumerate(docs):
            slices[bits, i] = True
        return None, None, width, [d[0] for d in docs], [d[1] for d in docs], np.packbits(slices, axis=1).tobytes()

    def lexicon() -> pd.DataFrame:
        return pd.DataFrame([(t, n, None, None, None, None) for t, n in holders.items()], columns=columns)

    for b in batches:
        done = []
        for row, text in zip(b["row"].tolist(), b["text"]):
            found = terms(text)
            if not found:
                continue
            counts = Counter(found)
            holders.update(counts.keys())
            hashes, times = _hashes(counts), np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
            bits = [(hashes[times >= low], i) for i, low in enumerate(LEVELS)]
            entries = sum(len(h) for h, _ in bits)
            width = 1 << max(8, (entries * BITS - 1).bit_length())
            docs = open_blocks.setdefault(width, [])
            docs.append((row, len(found), np.unique(np.concatenate([_bits(h, i, width).ravel() for h, i in bits if len(h)])).astype(np.int32)))
            if len(docs) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // width)):
                done.append(block(width))
        if done:
            yield pd.DataFrame(done, columns=columns)
        if len(holders) > LEXICON:
            yield lexicon()
            holders.clear()
    for width in list(open_blocks):
        yield pd.DataFrame([block(width)], columns=columns)
    if holders:
        yield lexicon()


def _row_key(docs: DataFrame):
    """Names a document by its id and text; equal rows share it and are scored one by one."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def build_index(docs: DataFrame) -> Index:
    """Index the whole text of every row of ``docs(doc_id, text)``; null texts and those without terms stay out."""
    schema = "term binary, holders long, width int, rows array<long>, lengths array<long>, slices binary"
    with batch_rows(docs.sparkSession, 500):
        both = stage(docs.select(_row_key(docs).alias("row"), "text").mapInPandas(_index, schema), "ranking-index")
    blocks = both.where("width IS NOT NULL").select("width", "rows", "lengths", "slices")
    size = blocks.agg(F.sum(F.size("rows")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    return Index(blocks, both.where("term IS NOT NULL").select("term", "holders"), Corpus(size[0] or 0, size[1] or 0))


def bounds(queries: list[Query], corpus: Corpus, width: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
    """Upper bound of the score of each query (row) for each document of a block (column)."""
    n = len(lengths)
    bitmap = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
    place: dict[bytes, int] = {}
    own = [np.array([place.setdefault(t, len(place)) for t in q.terms], dtype=np.int64) for q in queries]
    weights = [np.array(q.weights, dtype=np.float64) for q in queries]
    hashes = _hashes(place)
    alive = np.arange(len(place))
    found = np.full((len(place), bitmap.shape[1]), 255, dtype=np.uint8)
    out = np.zeros((len(queries), n), dtype=np.int64)
    reached = np.zeros(n, dtype=np.int64)
    for i in range(len(LEVELS)):
        now = np.bitwise_and.reduce(bitmap[_bits(hashes[alive], i, width)], axis=1) & found[alive]
        found[:] = 0
        found[alive] = now
        alive = alive[now.any(axis=1)]
        if not len(alive):
            break
        most = corpus.saturation(np.int64(LEVELS[i + 1] - 1), lengths) if i + 1 < len(LEVELS) else np.full(n, 1_000_000)
        present = np.unpackbits(found, axis=1, count=n)
        some = np.zeros(len(place), dtype=bool)
        some[alive] = True
        for q, (at, w) in enumerate(zip(own, weights)):
            held = some[at]
            if held.any():
                # Weights are whole numbers whose sums a double holds exactly.
                out[q] += (w[held] @ present[at[held]]).astype(np.int64) * (most - reached)
        reached = most
    return out


def _highest(queries: list[Query], corpus: Corpus, k: int):
    """A function for ``mapInPandas`` over blocks: the ``k`` documents with the highest bounds for each query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for b in batches:
            for width, rows, lengths, slices in zip(b["width"].tolist(), b["rows"], b["lengths"], b["slices"]):
                for q, bound in enumerate(bounds(queries, corpus, width, np.asarray(lengths), slices)):
                    rows_, bound_ = np.concatenate((best[q][0], rows)), np.concatenate((best[q][1], bound))
                    top = np.argsort(-bound_, kind="stable")[:k]
                    best[q] = rows_[top], bound_[top]
        yield pd.concat([pd.DataFrame({"query": q.key, "row": rows, "bound": bound}) for q, (rows, bound) in zip(queries, best)])

    return run


def _reaching(queries: list[Query], corpus: Corpus, marks: dict[int, int]):
    """A function for ``mapInPandas`` over blocks: every document whose bound is not below its query's mark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.array([marks.get(q.key, 1) for q in queries])
        keys = np.array([q.key for q in queries])
        for b in batches:
            for width, rows, lengths, slices in zip(b["width"].tolist(), b["rows"], b["lengths"], b["slices"]):
                q, at = np.nonzero(bounds(queries, corpus, width, np.asarray(lengths), slices) >= least[:, None])
                yield pd.DataFrame({"query": keys[q], "row": np.asarray(rows)[at]})

    return run


def _exact(queries: list[Query], corpus: Corpus, id_type: str):
    """A function for ``mapInPandas`` over texts with the queries they are candidates of: their scores."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {q.key: q for q in queries}
        for b in batches:
            ids, keys, scores = [], [], []
            for doc_id, text, wanted in zip(b["doc_id"], b["text"], b["queries"]):
                found = terms(text)
                counts = Counter(found)
                worth = {t: corpus.saturation(n, len(found)) for t, n in counts.items()}
                for key in wanted:
                    q = known[key]
                    score = sum(w * worth.get(t, 0) for t, w in zip(q.terms, q.weights))
                    if score > 0:
                        ids.append(doc_id)
                        keys.append(key)
                        scores.append(score)
            yield pd.DataFrame({"query": pd.Series(keys, dtype="int64"), "doc_id": pd.Series(ids, dtype=b["doc_id"].dtype), "score": pd.Series(scores, dtype="int64")})

    return run


def _scores(docs: DataFrame, pairs: DataFrame, queries: list[Query], corpus: Corpus, k: int) -> DataFrame:
    """``query, doc_id, score, rank`` of the ``k`` best documents among ``pairs(query, row)``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    wanted = pairs.groupBy("row").agg(F.collect_set("query").alias("queries"))
    texts = docs.select("doc_id", "text", _row_key(docs).alias("row")).join(wanted, "row").select("doc_id", "text", "queries")
    scored = texts.mapInPandas(_exact(queries, corpus, id_type), f"query long, doc_id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _prepared(items: DataFrame, index: Index) -> DataFrame:
    """``part, query, terms, repeats, holders`` for every distinct text of ``items``."""
    split = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = items.select("query", F.explode(split).alias("term")).where("term <> ''").groupBy("query", "term").agg(F.count("*").alias("repeats"))
    own = own.select("query", F.encode("term", "UTF-8").alias("term"), "repeats")
    used = index.lexicon.join(own.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders"))
    return stage(own.join(used, "term"), "ranking-queries")


def rank(docs: DataFrame, items: DataFrame, k: int = 20, index: Index | None = None) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: ``item_id, rank, doc_id, score``.

    A score adds up the item's terms, repeats included: the rarer a term, the more it weighs, and the
    more often it occurs in a document, and the shorter that is, the more of its weight counts.  Equal
    scores rank by ``doc_id``, null last.  ``index`` is that of the same ``docs``; without one it is built.
    Null texts have no terms.  Repeated rows of ``docs`` are ranked each, those of ``items`` once.  Other
    columns play no part.  Items are searched ``QUERIES`` at a time; only their own terms go to the driver.
    """
    docs = docs.select("doc_id", "text")
    index = index or build_index(docs)
    items = items.select("item_id", "text").distinct()
    texts = items.select("text").where("text IS NOT NULL").distinct().withColumn("query", F.xxhash64("text"))
    prepared = _prepared(texts, index)
    parts = max(1, -(-texts.count() // QUERIES))
    out = []
    for part in range(parts):
        rows = prepared.where(F.pmod("query", F.lit(parts)) == part).groupBy("query").agg(F.collect_list(F.struct("term", "repeats", "holders")).alias("terms"))
        queries = [
            Query(r["query"], [bytes(t.term) for t in r.terms], [t.repeats * index.corpus.weight(t.holders) for t in r.terms]) for r in rows.collect()
        ]
        if not queries:
            continue
        with batch_rows(docs.sparkSession, 100):
            high = index.blocks.mapInPandas(_highest(queries, index.corpus, k), "query long, row long, bound long")
            order = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
            high = high.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "row")
            least = _scores(docs, high, queries, index.corpus, k).where(F.col("rank") == k)
            marks = {r["query"]: r["score"] for r in least.collect()}
            pairs = stage(index.blocks.mapInPandas(_reaching(queries, index.corpus, marks), "query long, row long"), "ranking-candidates")
            out.append(stage(_scores(docs, pairs, queries, index.corpus, k), "ranking"))
    if not out:
        nothing = docs.select(F.lit(0).cast("long").alias("query"), "doc_id", F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank"))
        out.append(nothing.where(F.lit(False)))
    return items.withColumn("query", F.xxhash64("text")).join(reduce(DataFrame.union, out), "query").select("item_id", "rank", "doc_id", "score")
