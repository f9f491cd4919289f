"""Jobs over several sources: the combined table against reference SQL, mentions against all pairs."""

from __future__ import annotations

import pytest

from ordinotes.functions.text import fold
from ordinotes.operators.entries import parse_entries
from ordinotes.plans import combined
from ordinotes.sources import tables

from oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_all_sources_in_one_table(spark, small_dir, odd_dir, scratch_dir, which):
    d = small_dir if which == "small" else odd_dir
    for _ in range(2):
        entries = combined.entries_from_all_sources(spark, d, f"{scratch_dir}/all")
        assert_same(entries, d, combined.ENTRIES_FROM_ALL_SOURCES_SQL)
    assert spark.read.parquet(f"{scratch_dir}/all/set_aside").count() == 0


def test_files_that_are_not_utf8_have_no_lines(spark, small_dir):
    # Made up for the test: one file in another encoding, and owners that are no plain numbers.
    rows = [("vault/7/a.txt", b"\xff\xfe"), ("vault/7/b.txt", b"one\ntwo"), ("vault/07/c.txt", b"x"), ("vault/99999999999999999999/d.txt", b"x"), ("e.txt", b"x")]
    files = spark.createDataFrame(rows, "path string, content binary").selectExpr("path", "TIMESTAMP_NTZ '2025-01-01' AS modification_time", "length(content) AS length", "content")
    none = [tables.read_table(spark, small_dir, t).limit(0) for t in (tables.NOTE_LINES, tables.LINE_DELIVERIES, tables.NOTEBOOKS)]
    got = combined.combined_lines(*none, files).collect()
    assert sorted((r.source_id, r.line_no, r.owner_id, r.line) for r in got) == [
        ("e.txt", 1, None, "x"), ("vault/07/c.txt", 1, None, "x"), ("vault/7/b.txt", 1, 7, "one"), ("vault/7/b.txt", 2, 7, "two"), ("vault/99999999999999999999/d.txt", 1, None, "x"),
    ]


def mentions(notes, titles) -> list[tuple]:
    return sorted((k, n, o) for k, o, note in notes for n, owner, title in titles if o == owner and note and title and fold(title).strip(" \t") and fold(title).strip(" \t") in fold(note))


def test_mentions_ignore_case_width_and_composition(spark):
    notes = [(1, 1, "去ＣＡＦＥ́ olé"), (2, 1, "straße 9"), (3, 2, "café"), (4, 1, None), (5, 1, "x"), (6, 1, "ends in Ole"), (7, 1, "abcab abcabd")]
    titles = [(10, 1, " Café\t"), (11, 1, "STRASSE"), (12, 1, "　"), (13, 1, None), (14, 1, "x"), (15, 2, "CAFÉ"), (16, 1, "le"), (17, 1, "abcabd"), (18, 1, "X")]
    got = combined.title_mentions(spark.createDataFrame(notes, "k long, owner_id long, note string"), spark.createDataFrame(titles, "notebook_id long, owner_id long, title string")).collect()
    want = mentions(notes, titles)
    assert sorted((r.k, r.notebook_id, r.owner_id) for r in got) == want and len(want) == 7


def test_a_long_note_is_not_copied_for_its_pieces(spark):
    # Made up for the test: with a copy of itself for each of its pieces, this note would take some 100 GB.
    note = "".join(map(chr, range(0x4E00, 0x9000))) * 10
    notes = spark.createDataFrame([(1, 1, note), (2, 2, note)], "k long, owner_id long, note string")
    titles = spark.createDataFrame([(10, 1, note[50_000:50_007]), (11, 1, note[7] * 2), (12, 3, note[3])], "notebook_id long, owner_id long, title string")
    assert [(r.k, r.notebook_id) for r in combined.title_mentions(notes, titles).collect()] == [(1, 10)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_mentions_equal_all_pairs(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    notes = {((r.book_id, r.line_no), r.owner_id, r.note) for r in parse_entries(tables.note_lines(spark, d)).collect()}
    titles = {(r.notebook_id, r.owner_id, r.title) for r in tables.notebooks(spark, d).collect()}
    got = combined.notebook_mentions(spark, d)
    assert got.columns == ["book_id", "line_no", "notebook_id", "owner_id", "title", "note"]
    assert sorted(((r.book_id, r.line_no), r.notebook_id, r.owner_id) for r in got.collect()) == mentions(notes, titles)
