"""Mixing against targets and rates worked out row by row, on invented documents."""

from __future__ import annotations

import math
import random

import pytest

from ordinotes.llm import mixing

SCHEMA = "doc_id long, text string, source string, draw string, each int, cuts int, target string"


def documents(n: int) -> list[tuple]:
    random.seed(n)
    sizes = [random.choice((0, 1, 3, 40, random.randint(1, 900))) for _ in range(n)]
    return [(i, " ".join("w" * size) if size else random.choice((None, "", " ")), random.choice(("a", "a", "a", "b", "c", None)), "own", i, -i, "old") for i, size in enumerate(sizes)]


def expected_targets(sizes: dict, cap: int = 3) -> dict:
    """Shares by weight; a full source's excess is shared again until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, left = set(), set(order)
    while True:
        rest = sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in left) if left else 0
        over = {s for s in left if level * weight[s] > cap * sizes[s]}
        if not over:
            return {s: cap * sizes[s] if s in full else level * weight[s] for s in order}
        full, left = full | over, left - over


@pytest.mark.parametrize("n", [3, 40, 1500])
def test_sources_meet_their_targets(spark, n):
    rows = documents(n)
    table = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(table)
    assert got.columns == ["doc_id", "text", "source", "draw", "each", "cuts", "size", "source_size", "target", "copies"]
    out = got.collect()
    assert sorted(r[:6] for r in map(tuple, out)) == sorted((r[:6] for r in rows)) if n == 3 else len(out) == n
    assert all(r.draw == "own" and r.each == r.doc_id and r.cuts == -r.doc_id for r in out)
    sizes = {s: sum(r["size"] for r in out if r.source == s) for s in {r.source for r in out}}
    for source, target in expected_targets(sizes).items():
        own = [r for r in out if r.source == source]
        assert all(math.isclose(r.target, target, abs_tol=1e-6) and r.source_size == sizes[source] for r in own)
        assert all(0 <= r.copies <= 3 and (r["size"] or r.copies == 1) for r in own)
        smallest = min((r["size"] for r in own if r["size"]), default=0)
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= (smallest if len(own) > 100 else max(r["size"] for r in own) / 2) + 1e-6
        # Of documents of one size, none is taken more than once as often as another.
        for size in {r["size"] for r in own}:
            taken = [r.copies for r in own if r["size"] == size]
            assert max(taken) - min(taken) <= 1
    assert sorted((r.doc_id, r.copies) for r in out) == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(table.repartition(7)).collect())


def test_no_documents_give_no_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
