"""MinHash near-duplicates against all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ordinotes.llm import minhash
from ordinotes.llm.queries import shingle_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) > n else {tuple(words)}


def all_pairs(texts: dict, n: int, percent: int = 80) -> dict:
    """Set size and smallest id of the component of each text, by comparing every pair."""
    sets = {i: shingles(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = f"x{random.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [minhash.BLOCK, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    # Invented texts: copies with a few to many changed words, short ones, and ones without words.
    random.seed(3)
    texts = ["", None, " \t\n", "one", "ONE", "one two", "two one", "é È", "é è"]
    for length in (12, 40, 300):
        base = [f"w{random.randrange(400)}" for _ in range(length)]
        texts += [edited(base, random.randrange(1 + length // 8)) for _ in range(25)] + [" ".join(base).upper()]
    monkeypatch.setattr(minhash.similar_sets, "__defaults__", (block,))
    ids = list(range(100, 100 + len(texts)))
    random.shuffle(ids)
    rows = [(i, t, "clash", "clash") for i, t in zip(ids, texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string, row string")
    for n in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(df, shingle=n).collect()}
        assert got == all_pairs(dict(zip(ids, texts)), n)


def test_null_ids_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "d"), (None, None)], "doc_id long, text string")
    got = sorted(minhash.near_duplicates(df, 2).collect(), key=str)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == [
        ("7", 2, "7"), ("7", 2, "7"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "7")
    ]
    assert minhash.near_duplicates(df.limit(0)).collect() == []


def test_shifted_permutation_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    mixed = lambda x: x * np.uint64(0x9E3779B97F4A7C15)
    signatures = minhash.Signatures()
    same = (signatures.signature(mixed(a)) == signatures.signature(mixed(b))).mean()
    assert abs(same - 800 / 1200) < 0.1


def test_all_documents_of_the_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    want = all_pairs({r.doc_id: r.text for r in docs}, 2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(spark, odd_dir).collect()}
    assert got == want
