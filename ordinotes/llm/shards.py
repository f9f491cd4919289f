"""Sharding by vector bin packing: bytes, tokens and rows balanced together.

Documents with equal texts form a group with a vector of sizes: its bytes, its
tokens and its rows, each as a share of the whole.  Groups go, largest first,
to the shard for which the dot product of the group's vector with the shard's
residual capacity is highest.

Groups above ``1 / heavy`` of any total (at most ``3 * heavy`` of them) are placed first, on the
driver.  What capacity they leave in each shard is dealt out evenly over parts of the other groups, and
each part places its groups in a task of its own.  A part's sizes are near its share of the capacity, so the
shards stay balanced over all parts.  A group above half a shard is split into pieces of about an eighth
of a shard, since no placement could balance it whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordinotes.llm.store import stage, word_count

DIMS = ("size", "tokens", "n_rows")
#: Weight of each dimension in the dot product; bytes decide first.
WEIGHTS = np.array([1.0, 0.25, 0.25])
#: Rows numbered, and groups placed, by one task.
SLOT_ROWS, PART_GROUPS = 100_000, 50_000


def pack(vectors: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Shard of each vector; ``residual`` holds the capacity left in each shard and is brought up to date.

    Vectors go in descending order of their largest entry, ties in the given
    order.  Of equally good shards the first is taken.
    """
    placed = np.zeros(len(vectors), dtype=np.int32)
    weighted = vectors * WEIGHTS
    for i in np.argsort(-vectors.max(axis=1, initial=0), kind="stable"):
        best = int(np.argmax(residual @ weighted[i]))
        placed[i] = best
        residual[best] -= vectors[i]
    return placed


def _pack_part(totals: np.ndarray, residual: np.ndarray):
    """Place the groups of one part in the capacity that ``residual`` leaves, scaled to the part's own sizes."""

    def place(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("text_group")
        vectors = groups[list(DIMS)].to_numpy(dtype=float) / totals
        left = residual * (vectors.sum(axis=0) / np.maximum(residual.sum(axis=0), 1e-12))
        return pd.DataFrame({"text_group": groups["text_group"], "shard": pack(vectors, left)})

    return place


def assign_shards(docs: DataFrame, shards: int = 8, heavy: int = 4096) -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, size, text_crc32, tokens, shard, slot``: ``size`` is the text's UTF-8
    bytes plus 1 for a separator, ``slot`` numbers a shard's documents from 0.  A null
    text counts as empty.  Repeated rows are documents of their own.  No
    documents give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            word_count(F.col("text")).alias("tokens"),
            F.xxhash64(text).alias("text_group"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows"))
    groups = stage(groups, "shard-groups")
    total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DIMS], F.count("*").alias("n_groups")).first()
    totals = np.array([max(1, total[c]) for c in DIMS], dtype=float)
    share = F.greatest(*[F.col(c) / F.lit(float(t)) for c, t in zip(DIMS, totals)])
    large = groups.where(share > 1 / heavy).orderBy("text_group").collect()

    vector = lambda r: np.array([r[c] for c in DIMS], dtype=float) / totals
    pieces = {r.text_group: int(np.ceil(vector(r).max() * shards * 8)) if vector(r).max() * shards > 0.5 else 1 for r in large}
    piece_of = F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("pieces"))).otherwise(0).cast("int")
    known = F.broadcast(spark.createDataFrame(list(pieces.items()), "text_group long, pieces int"))

    items = [(r.text_group, 0, vector(r)) for r in large if pieces[r.text_group] == 1]
    if any(n > 1 for n in pieces.values()):
        split = rows.join(known.where("pieces > 1"), "text_group").groupBy("text_group", piece_of.alias("piece")).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows"))
        items += [(r.text_group, r.piece, vector(r)) for r in split.orderBy("text_group", "piece").collect()]
    residual = np.full((shards, len(DIMS)), 1.0 / shards)
    placed = pack(np.array([v for *_, v in items]).reshape(len(items), len(DIMS)), residual)
    shard_of = F.broadcast(spark.createDataFrame([(int(i), int(p), int(s)) for (i, p, _), s in zip(items, placed)], "text_group long, piece int, shard int"))

    parts = -(-int(total["n_groups"]) // PART_GROUPS) or 1
    small = groups.where(share <= 1 / heavy).groupBy(F.pmod("text_group", F.lit(parts)).alias("part"))
    small = stage(small.applyInPandas(_pack_part(totals, residual), "text_group long, shard int"), "shard-places")

    columns = ["doc_id", "size", "text_crc32", "tokens", "shard"]
    of_large = rows.join(known, "text_group").withColumn("piece", piece_of).join(shard_of, ["text_group", "piece"]).select(columns)
    # Both sides grow with the corpus, so neither is to be broadcast at any size.
    of_small = rows.join(known, "text_group", "left_anti").join(small.hint("merge"), "text_group").select(columns)
    return _number(of_large.union(of_small), int(total["n_rows"]))


def _number(located: DataFrame, n_rows: int) -> DataFrame:
    """Add ``slot``: count the rows of each part of a shard, then number within the parts."""
    parts = max(1, n_rows // SLOT_ROWS)
    located = located.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int"))
    sizes = located.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        located.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "tokens", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
