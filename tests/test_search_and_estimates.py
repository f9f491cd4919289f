"""Folded search and the approximate per-group statistics, against exact answers."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from ordinotes.functions.numerals import label_variant
from ordinotes.functions.text import contains_folded, fold
from ordinotes.plans import feed


def test_fold_laws():
    composed = unicodedata.normalize("NFC", "Café")
    decomposed = unicodedata.normalize("NFD", "Café")
    assert composed != decomposed
    assert fold(composed) == fold(decomposed) == fold("CAFÉ") == fold("ＣＡＦＥ́")
    assert fold("Straße") == fold("STRASSE")


def test_contains_folded(spark):
    rows = [(1, "a Café b"), (2, "CAFÉ!"), (3, "ｃａｆé"), (4, "cafe"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "i int, note string")
    got = {r["i"] for r in df.where(contains_folded(F.col("note"), "café")).collect()}
    assert got == {1, 2, 3}


@pytest.mark.parametrize("phrase", ["CAFÉ", "café", "ｃａｆｅ́"])
def test_search_notes_brute_force(spark, small_dir, phrase):
    got = feed.search_notes(spark, small_dir, phrase)
    assert got.columns == ["book_id", "line_no", "owner_id", "ordinal", "note"]
    keys = {(r["book_id"], r["line_no"]) for r in got.collect()}
    entries = feed.feed_entries(spark, small_dir).select("book_id", "line_no", "note").collect()
    want = {(r["book_id"], r["line_no"]) for r in entries if r["note"] is not None and fold(phrase) in fold(r["note"])}
    assert keys == want
    assert len(keys) == len(got.collect())


def test_search_rejects_empty_phrase(spark, small_dir):
    with pytest.raises(ValueError):
        feed.search_notes(spark, small_dir, "")


def _exact_lengths(spark, tables_dir):
    rows = feed.feed_entries(spark, tables_dir).where(F.col("ordinal").isNotNull() & F.col("note").isNotNull())
    by_ordinal = {}
    for r in rows.select("ordinal", F.length("note").alias("n")).collect():
        by_ordinal.setdefault(r["ordinal"], []).append(r["n"])
    return {k: sorted(v) for k, v in by_ordinal.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_note_length_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = feed.note_length_quantiles(spark, d)
    assert dict(got.dtypes) == {"ordinal": "int", "n_notes": "bigint", "p50": "int", "p90": "int", "p99": "int"}
    exact = _exact_lengths(spark, d)
    rows = got.collect()
    assert {r["ordinal"] for r in rows} == set(exact)
    for r in rows:
        lengths = exact[r["ordinal"]]
        n = len(lengths)
        assert r["n_notes"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            assert v in lengths
            target = math.ceil(q * n)
            lo = lengths.index(v) + 1
            hi = n - lengths[::-1].index(v)
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_distinct_notes_per_owner_close_to_exact(spark, small_dir):
    got = {r["owner_id"]: (r["n_lines"], r["approx_distinct"]) for r in feed.distinct_notes_per_owner(spark, small_dir).collect()}
    rows = feed.feed_entries(spark, small_dir).where(F.col("note").isNotNull()).select("owner_id", "note").collect()
    exact = {}
    for r in rows:
        exact.setdefault(r["owner_id"], []).append(r["note"])
    assert set(got) == set(exact)
    for owner, notes in exact.items():
        n_lines, approx = got[owner]
        assert n_lines == len(notes)
        distinct = len(set(notes))
        assert approx <= n_lines
        assert abs(approx - distinct) <= max(2, 0.05 * distinct)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_owner_label_habits_tally(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = {(r["owner_id"], r["variant"]): (r["n_lines"], r["n_books"]) for r in feed.owner_label_habits(spark, d).collect()}
    lines = feed.feed_entries(spark, d, ["owner_id", "line", "ordinal"])
    per_line = lines.select("owner_id", "book_id", label_variant(F.col("line"), F.col("ordinal")).alias("v")).collect()
    tally = {}
    for r in per_line:
        if r["v"] is not None:
            n, books = tally.get((r["owner_id"], r["v"]), (0, set()))
            tally[(r["owner_id"], r["v"])] = (n + 1, books | {r["book_id"]})
    assert got == {k: (n, len(b)) for k, (n, b) in tally.items()}
    assert {v for _, v in got} <= {"canonical", "arabic", "fullwidth", "financial", "spaced", "hui", "no_ci", "chinese"}
