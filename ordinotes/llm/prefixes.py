"""Prefix trie of conversations that begin with turns of another one.

A conversation is rebuilt from the first turns of its base and its own later turns.
The texts are never put together: each original conversation is read once, and the
hash product of every prefix kept.  Products compose and can be undone, so the product
of a rebuilt prefix follows from that of the base's head, the own head and the own
prefix.  Prefixes with equal products form a node.  Every turn keeps a reference to its
content, and a node counts only if its members agree in their last turn and in the node before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import stage

PRIME = (1 << 61) - 1
#: Bases of the hash products; the next one serves where two prefixes have equal products by chance.
BASES = (1_311_768_467_463_790_321, 817_504_253_913_271_867, 2_024_331_155_716_930_003)
#: Conversation ids that differ in the last bits only are listed in one go.
ID_BITS = 12


class Trie(NamedTuple):
    """``nodes``: one row per node; ``ends``: ``depth, node, conv_id`` of the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _products(base: int):
    """A function for ``mapInPandas`` over rows sorted by conversation: positions, prefix products and lengths."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        current, pos, value, upto = None, 0, 0, 0
        for b in batches:
            out = []
            for conv, chars, ref in zip(b["conv_id"].tolist(), b["chars"].tolist(), b["ref"]):
                if conv != current:
                    current, pos, value, upto = conv, 0, 0, 0
                before, pos, upto = value, pos + 1, upto + chars
                value = (before * base + int.from_bytes(ref[:8], "big")) % PRIME
                out.append((conv, part, pos, before, value, upto, chars, ref))
            yield pd.DataFrame(out, columns=["conv_id", "part", "pos", "before", "value", "upto", "chars", "ref"])

    return run


def _moved(base: int):
    """A function for ``mapInPandas``: turns moved from behind the product ``old`` to behind ``new``.

    ``behind`` counts the turns between; the product changes by the difference, raised by as many powers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            before, value = [], []
            for x, y, old, new, behind in zip(*[b[c].tolist() for c in ("before", "value", "old", "new", "behind")]):
                shift = (new - old) * pow(base, behind - 1, PRIME)
                before.append((x + shift) % PRIME)
                value.append((y + shift * base) % PRIME)
            yield b.assign(before=before, value=value).drop(columns=["old", "new", "behind"])

    return run


def _move(rows: DataFrame, base: int) -> DataFrame:
    kept = rows.drop("old", "new", "behind")
    return rows.mapInPandas(_moved(base), kept.schema)


def _turns(conversations: DataFrame, base: int) -> DataFrame:
    """Every turn with its position and the hash product up to it.

    Turns are sorted over all partitions, so a very long conversation may lie in several.
    Each partition starts its products anew; those of a conversation cut in two are then moved
    behind the earlier parts.  A partition's edge cuts one conversation at most, so few parts are collected.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role").alias("role"), text("text").alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    content = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = rows.select("conv_id", F.length("text").cast("long").alias("chars"), content.alias("ref"))
    schema = "conv_id long, part int, pos long, before long, value long, upto long, chars long, ref binary"
    turns = stage(rows.mapInPandas(_products(base), schema), "prefix-turns")
    edges = turns.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high"))
    edges = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("conv_id")).groupBy("conv_id").count().where("count > 1")
    parts = turns.join(F.broadcast(edges), "conv_id").groupBy("conv_id", "part").agg(F.max(F.struct("pos", "value", "upto")).alias("last"))
    starts, state = [], (None, 0, 0, 0)
    for row in parts.orderBy("conv_id", "part").collect():
        conv, pos, value, upto = state if state[0] == row.conv_id else (row.conv_id, 0, 0, 0)
        if pos:
            starts.append((conv, row.part, pos, value, upto))
        state = (conv, pos + row.last.pos, (value * pow(base, row.last.pos, PRIME) + row.last.value) % PRIME, upto + row.last.upto)
    if not starts:
        return turns
    starts = turns.sparkSession.createDataFrame(starts, "conv_id long, part int, first long, new long, already long")
    later = turns.join(F.broadcast(starts), ["conv_id", "part"]).withColumns({"old": F.lit(0).cast("long"), "behind": F.col("pos")})
    later = later.withColumns({"pos": F.col("pos") + F.col("first"), "upto": F.col("upto") + F.col("already")})
    whole = turns.join(F.broadcast(starts), ["conv_id", "part"], "left_anti")
    return stage(whole.unionByName(_move(later.drop("first", "already"), base)), "prefix-turns")


def _paths(turns: DataFrame, base_id: Column, head: Column, longest_head: int, base: int) -> DataFrame:
    """``conv_id, depth, before, value, upto, chars, ref, length, total`` for every prefix of every rebuilt conversation."""
    first = F.when(F.col("pos") <= longest_head, F.struct("pos", "before", "value", "upto", "chars", "ref"))
    parts = turns.groupBy("conv_id", "part").agg(F.collect_list(first).alias("first"), F.max("pos").alias("n"), F.max("upto").alias("all"))
    convs = parts.groupBy("conv_id").agg(
        F.array_sort(F.flatten(F.collect_list("first"))).alias("first"), F.max("n").alias("n"), F.max("all").alias("all")
    )
    convs = stage(convs.withColumns({"base_id": base_id.cast("long"), "head": F.least(head.cast("int"), F.lit(longest_head))}), "prefix-heads")
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base_first"))
    convs = convs.join(bases, "base_id", "left")
    taken = F.slice(F.coalesce("base_first", F.slice("first", 1, 0)), F.lit(1), F.col("head"))
    convs = convs.withColumns({"taken": taken, "own": F.try_element_at("first", F.nullif("head", F.lit(0)))})
    at = lambda struct, field: F.coalesce(struct[field], F.lit(0).cast("long"))
    new = F.try_element_at("taken", F.nullif(F.size("taken"), F.lit(0)))
    left = F.greatest(F.col("n") - F.col("head"), F.lit(0))
    total = at(new, "upto") + F.when(left > 0, F.col("all") - at(F.col("own"), "upto")).otherwise(0)
    convs = convs.select(
        "conv_id", "taken", "head", (F.size("taken") - F.col("head")).alias("moved"), (at(new, "upto") - at(F.col("own"), "upto")).alias("longer"),
        at(F.col("own"), "value").alias("old"), at(new, "value").alias("new"), (F.size("taken") + left).alias("length"), total.alias("total"),
    )
    convs = stage(convs, "prefix-convs")
    names = ["conv_id", "depth", "before", "value", "upto", "chars", "ref", "length", "total"]
    root = convs.select("conv_id", *[F.lit(v).cast(t) for v, t in ((0, "long"), (None, "long"), (0, "long"), (0, "long"), (0, "long"), (None, "binary"))], "length", "total")
    heads = convs.select("conv_id", F.explode("taken").alias("t"), "length", "total").select("conv_id", "t.*", "length", "total")
    parts = parts.select("conv_id", "part").join(convs.drop("taken"), "conv_id")
    tails = turns.join(parts, ["conv_id", "part"]).where("pos > head").withColumn("behind", F.col("pos") - F.col("head"))
    tails = tails.select("conv_id", (F.col("pos") + F.col("moved")).alias("depth"), "before", "value", (F.col("upto") + F.col("longer")).alias("upto"), "chars", "ref", "length", "total", "old", "new", "behind")
    kept = tails.where("old = new").drop("old", "new", "behind")
    return root.toDF(*names).union(heads.toDF(*names)).union(kept).union(_move(tails.where("old <> new"), base))


def prefix_trie(conversations: DataFrame, base_id: Column, head: Column, longest_head: int) -> Trie:
    """Trie of all rebuilt conversations.

    ``conversations`` holds ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, null first, then by
    role and text; a null role or text counts as empty, rows without a ``conv_id`` are left out, other
    columns play no part.  The first ``head`` turns of a conversation (``longest_head`` at most) are replaced by
    as many of conversation ``base_id``, by fewer if it has fewer and by none if there is no such one; both are
    expressions over ``conv_id``.  An empty table gives no nodes.

    ``nodes`` has ``depth, node`` (its key), ``conv_id`` and ``parent_conv_id`` (smallest members of the
    node and its parent), ``n_convs, n_children, n_leaves`` and ``saved_chars``: characters that storing
    each turn of the subtree once saves.
    """
    for base in BASES:
        paths = stage(_paths(_turns(conversations, base), base_id, head, longest_head, base), "prefix-paths")
        nodes = paths.groupBy("depth", "value").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("length").alias("deepest"),
            F.min("before").alias("before"),
            F.min(F.col("upto") - F.col("chars")).alias("start"),
            (F.min("ref").eqNullSafe(F.max("ref")) & F.min("before").eqNullSafe(F.max("before"))).alias("alike"),
        )
        nodes = stage(nodes, "prefix-nodes")
        if nodes.where("NOT alike").isEmpty():
            break
    else:
        raise RuntimeError("different prefixes have equal hash products with every base")
    # A node belongs to its smallest member.  From its first own node on, a conversation's turns are the copies to keep.
    owners = nodes.groupBy("conv_id").agg(F.min_by("start", "depth").alias("own_start"), F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf"))
    start = F.col("upto") - F.col("chars")
    members = paths.join(owners, "conv_id", "left").select(
        "depth", "value", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.greatest(F.coalesce("own_start", "total") - start, F.lit(0)).alias("saved")
    )
    sums = members.groupBy("depth", "value").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_chars"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("value")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("value").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(sums, ["depth", "value"]).join(children, ["depth", "value"], "left").join(parents, ["depth", "before"], "left")
    out = out.select("depth", F.col("value").alias("node"), "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_chars")
    return Trie(out, paths.where("depth = length").select("depth", F.col("value").alias("node"), "conv_id"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose blocks arrive in order."""
    current, digest = None, None
    for b in batches:
        done = []
        for depth, node, ids in zip(b["depth"].tolist(), b["node"].tolist(), b["ids"]):
            if (depth, node) != current:
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, node), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["depth", "node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=["depth", "node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, node, ends_sha256``: digest of the ids that end at each node, in ascending order and joined by commas.

    Ids are listed in blocks, so a node at which very many conversations end needs little memory.
    """
    block = F.shiftright("conv_id", ID_BITS).alias("block")
    lists = ends.groupBy("depth", "node", block).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    lists = lists.repartition("depth", "node").sortWithinPartitions("depth", "node", "block").select("depth", "node", "ids")
    return lists.mapInPandas(_digests, "depth long, node long, ends_sha256 string")
