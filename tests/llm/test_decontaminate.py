"""Contamination against every window of every item, on invented words."""

from __future__ import annotations

import random
import re

from ordinotes.llm import decontaminate


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        span = min(13, len(w))
        windows = {tuple(w[i:i + span]) for i in range(len(w) - span + 1)} if w else set()
        starts = [i for i in range(len(own) - span + 1) if tuple(own[i:i + span]) in windows]
        hit.update(p for i in starts for p in range(i, i + span))
        ids |= {item_id} if starts else set()
    return len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_every_window(spark):
    random.seed(2)
    say = lambda n, of: " ".join(random.choice(of) for _ in range(n))
    items = [(f"i{k}", say(random.choice((1, 2, 5, 12, 13, 14, 40)), "abcdefé")) for k in range(25)]
    items += [("same", "x " * 60), ("long", say(3000, "abcdefghijklmnop")), ("copy", items[5][1].upper()), ("none", None), ("empty", "?!")]
    long = items[26][1].split()
    texts = [None, "", "...", "x " * 12, "x " * 13, "X-" * 300, " ".join(long[100:2000]), " ".join(long[50:62]), " ".join(long[50:63]) + " own" * 260]
    texts += [say(random.randint(1, 60), "abcdefé") + " " + random.choice(items[:25])[1] for _ in range(40)]
    docs = [(i, t, "kept") for i, t in enumerate(texts)]
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string, span string"), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == {i: brute_force(t, items) for i, t, _ in docs}
