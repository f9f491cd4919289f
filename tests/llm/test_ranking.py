"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordinotes.llm import ranking
from ordinotes.llm.queries import benchmark_rankings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k: int) -> list[tuple]:
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, Counter(t)) for i, t in split if t]
    n, total = len(split), sum(t.total() for _, t in split)
    holders = Counter(t for _, found in split for t in found)
    out = []
    for item, text in items:
        scores = []
        own = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in own}
        for i, found in split:
            m = 75 + 25 * found.total() * n // total
            score = sum(weight[t] * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t in own)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def text(size: int) -> str:
    """Made-up words, some very frequent."""
    return " ".join(f"W{int(random.paretovariate(0.7))}" for _ in range(size))


@pytest.mark.parametrize("queries", [ranking.QUERIES, 2])
def test_ranking_equals_scoring_all(spark, monkeypatch, queries):
    random.seed(queries)
    monkeypatch.setattr(ranking, "QUERIES", queries)
    docs = [(i, text(random.choice((1, 5, 40, 400)))) for i in range(400)] + [(1000 + i, "w1 w2 rare") for i in range(9)]
    docs += [(2000, None), (2001, " -_."), (2002, "É-é ½x"), (None, "rare w1"), docs[3], docs[3], (3000, text(30_000))]
    items = [(1, "W1, w2! w3"), (2, "rare"), (3, "absent"), (4, None), (5, "é ½X w7 w7 w7 w9"), (6, text(60)), (7, "rare"), (7, "rare")]
    docs_df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, row string, query int").repartition(5)
    items_df = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, term string")
    got = sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in ranking.rank(docs_df, items_df, k=7).collect()), key=str)
    assert got == brute(docs, sorted(set(items), key=str), 7)
    assert ranking.rank(docs_df.limit(0), items_df).collect() == ranking.rank(docs_df, items_df.limit(0)).collect() == []


def test_bounds_are_never_below_scores_and_leave_documents_out():
    import pandas as pd

    random.seed(8)
    docs = [text(random.choice((20, 30, 300))) for _ in range(300)]
    blocks = pd.concat(ranking._index(iter([pd.DataFrame({"row": range(300), "text": docs})]))).dropna(subset=["width"])
    corpus = ranking.Corpus(300, sum(len(terms(d)) for d in docs))
    words = [b"w1", b"w5", b"w17", b"w100"]
    query = ranking.Query(1, words, [10, 200, 3000, 4000])
    left_out = 0
    for width, rows, lengths, slices in blocks[["width", "rows", "lengths", "slices"]].itertuples(index=False):
        bound = ranking.bounds([query], corpus, int(width), np.array(lengths), slices)[0]
        for row, high in zip(rows, bound):
            found = ranking.terms(docs[row])
            score = sum(w * int(corpus.saturation(found.count(t), len(found))) for t, w in zip(words, query.weights))
            assert high >= score
            left_out += high < 1_000_000_000
    assert left_out > 150


def test_all_benchmark_items(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        got = sorted((tuple(r) for r in benchmark_rankings(spark, folder).collect()), key=str)
        assert got == brute(docs, items, 20)
