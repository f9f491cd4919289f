"""Prefix trie against tries built from whole rebuilt conversations."""

from __future__ import annotations

import hashlib
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ordinotes.llm import prefixes
from ordinotes.llm.queries import conversation_prefixes

TURNS = "conv_id long, turn long, role string, text string, value string, pos string"


def brute(rows, base, head) -> dict:
    """Each node's row, by putting every conversation together."""
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    paths = {c: tuple(own.get(base(c), [])[:head(c)] + turns[head(c):]) for c, turns in own.items()}
    members, children = {}, {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
            if d:
                children.setdefault(path[:d - 1], set()).add(path[:d])
    out = {}

    def walk(node):
        below = [walk(c) for c in children.get(node, ())]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if paths[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        out[min(members[node]), len(node)] = (
            parent, len(members[node]), len(children.get(node, ())), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()
        )
        return leaves, saved

    if members:
        walk(())
    return out


def found(trie) -> dict:
    rows = trie.nodes.join(prefixes.end_digests(trie.ends), ["depth", "node"], "left").collect()
    empty = hashlib.sha256(b"").hexdigest()
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, r.ends_sha256 or empty) for r in rows
    }


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_trie_equals_brute_force(spark, partitions):
    # Invented turns: few different ones, so that conversations share prefixes; one conversation is very long.
    random.seed(partitions)
    rows = []
    for conv in random.sample(range(60), 45):
        for turn in range(random.choice((1, 2, 3, 6, 9)) if conv != 13 else 300):
            rows.append((conv, turn if random.random() > 0.05 else None, random.choice(("user", None)), random.choice(("a", "bb", None, "ééé"))))
    rows += random.sample(rows, 5)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows] + [(None, 1, "user", "no id", "", "")], TURNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        conv = F.col("conv_id")
        trie = prefixes.prefix_trie(df, conv - conv % 10, conv % 5, longest_head=4)
        assert found(trie) == brute(rows, lambda c: c - c % 10, lambda c: c % 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_equal_products_are_noticed(spark, monkeypatch):
    # With base 0 a product tells the last turn only, so different prefixes collide.
    df = spark.createDataFrame([(1, 0, "", "a"), (1, 1, "", "c"), (2, 0, "", "b"), (2, 1, "", "c")], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(prefixes, "BASES", (0, prefixes.BASES[0]))
    trie = prefixes.prefix_trie(df, F.col("conv_id"), F.lit(0), longest_head=0)
    assert found(trie) == brute([tuple(r) for r in df.collect()], lambda c: c, lambda c: 0)
    monkeypatch.setattr(prefixes, "BASES", (0,))
    with pytest.raises(RuntimeError):
        prefixes.prefix_trie(df, F.col("conv_id"), F.lit(0), longest_head=0)


def test_empty_table(spark):
    trie = prefixes.prefix_trie(spark.createDataFrame([], TURNS), F.col("conv_id"), F.lit(1), longest_head=1)
    assert found(trie) == {}


def test_all_conversations(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [(r.conv_id, r.turn, r.role, r.text) for r in spark.read.parquet(f"{folder}/conversations.parquet").collect()]
        got = {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_prefixes(spark, folder).collect()}
        assert got == brute(rows, lambda c: c - c % 100, lambda c: crc32(str(c).encode()) % 6)
