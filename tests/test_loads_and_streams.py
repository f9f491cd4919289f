"""Loaders that merge batches or runs, and the streaming jobs, on small built inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from ordinotes.operators import audit as A
from ordinotes.plans import vault
from ordinotes.plans.vault import IncrementalLoader
from ordinotes.sinks.files import export_files, write_partitions
from ordinotes.sources import files as folders
from ordinotes.sources.files import list_files, read_files, read_lines, unreadable_files
from ordinotes.streaming.vault import stream_file_lines

FEED = "book_id bigint, line_no int, line string, owner_id bigint, written_at timestamp_ntz"
T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _thirds(df):
    pos = df.withColumn("_p", F.monotonically_increasing_id())
    return [pos.where(F.pmod("_p", 3) == i).drop("_p") for i in range(3)]


def _write_file(path, data: bytes, mtime: float):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_incremental_loader_takes_only_changed_files(spark, scratch_dir):
    folder = f"{scratch_dir}/vault"
    now = time.time() - 3600
    _write_file(f"{folder}/7/2025/a.txt", "第一次 a\n第二次 b\n".encode(), now)
    _write_file(f"{folder}/7/2025/笔记 (1).TXT", "﻿第一次 x\r\n".encode(), now)
    loader = IncrementalLoader(spark, folder, f"{scratch_dir}/table")
    assert loader.run() == 2
    assert loader.run() == 0
    _write_file(f"{folder}/7/2025/a.txt", "第一次 A\n".encode(), now + 60)
    _write_file(f"{folder}/8/2025/b.txt", "第三次 c".encode(), now + 60)
    assert loader.run() == 2
    got = _rows(loader.current(), ["path", "line_no", "line"])
    assert got == [
        ("7/2025/a.txt", 1, "第一次 A"),
        ("7/2025/笔记 (1).TXT", 1, "第一次 x"),
        ("8/2025/b.txt", 1, "第三次 c"),
    ]


def test_files_of_any_name_emptied_and_not_utf8(spark, scratch_dir):
    folder = f"{scratch_dir}/my vault"
    now = time.time() - 3600
    for name in ("a.txt", "_b.txt", ".c.txt", "_old/d.txt", "e=1/f.txt"):
        _write_file(f"{folder}/{name}", b"x", now)
    # Made up: bytes that are no UTF-8.
    _write_file(f"{folder}/bad.txt", b"\xff\xfe", now)
    lines = read_lines(spark, folder)
    assert _rows(lines.where("line = 'x'"), ["path"]) == [(".c.txt",), ("_b.txt",), ("_old/d.txt",), ("a.txt",), ("e=1/f.txt",)]
    assert _rows(unreadable_files(lines), ["path"]) == [("bad.txt",)]
    loader = IncrementalLoader(spark, folder, f"{scratch_dir}/table")
    assert loader.run() == 6
    _write_file(f"{folder}/a.txt", b"", now + 60)
    assert loader.run() == 1
    assert _rows(loader.current().where("line = 'x'"), ["path"]) == [(".c.txt",), ("_b.txt",), ("_old/d.txt",), ("e=1/f.txt",)]


def test_files_of_many_small_folders_are_listed_together(scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/vault"
    names = [f"{n}/2025/{n}.txt" for n in range(300)] + ["0/_b.txt", "top.txt"]
    for name in names:
        _write_file(f"{folder}/{name}", name.encode(), 1000.5)
    os.makedirs(f"{folder}/empty")
    frames = list(folders._listing(f"file:{folder}", folders._folders(f"file:{folder}")))
    assert [len(f) for f in frames] == [302]
    assert sorted(frames[0]["path"]) == sorted(names)
    assert all(frames[0]["length"] == frames[0]["path"].str.len()) and {t.timestamp() for t in frames[0]["modification_time"]} == {1000.5}
    monkeypatch.setattr(folders, "LISTED_FILES", 100)
    assert max(len(f) for f in folders._listing(f"file:{folder}", folders._folders(f"file:{folder}"))) <= 101
    assert list(folders._listing(f"file:{folder}", [(f"{folder}/empty", True)])) == []


def test_profile_and_normalisation_survive_files_that_are_not_utf8(spark, scratch_dir):
    # Made up: GBK text with CRLF, as an old editor may have saved it, and a file with a mark only.
    contents = {"gbk.txt": "第一次 a\r\n第二次".encode("gbk"), "mark.txt": b"\xef\xbb\xbf", "good.txt": b"\xef\xbb\xbfa\r\nb\r"}
    rows = [(path, None, len(c), bytearray(c)) for path, c in contents.items()]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    profile = {r.path: tuple(r)[1:] for r in vault.profile_files(files).collect()}
    assert profile == {
        "gbk.txt": (False, "crlf", False, False, 2, True, False),
        "mark.txt": (True, "none", False, False, 0, True, False),
        "good.txt": (True, "crlf", True, False, 2, True, False),
    }
    written = {r.path: bytes(r.content) for r in vault.normalize_files(files, f"{scratch_dir}/clean").collect()}
    assert written == {"mark.txt": b"", "good.txt": b"a\nb\r\n"}
    assert [r.path for r in vault.undecodable_files(files).collect()] == ["gbk.txt"]


def test_changed_file_is_loaded_again_across_a_clock_change(spark, scratch_dir):
    folder = f"{scratch_dir}/vault"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 01:50 summer time, then 01:10 standard time: later, though the clock shows less.
        first = dt.datetime(2025, 11, 2, 5, 50, tzinfo=dt.timezone.utc).timestamp()
        loader = IncrementalLoader(spark, folder, f"{scratch_dir}/table")
        _write_file(f"{folder}/a.txt", b"old", first)
        assert loader.run() == 1
        _write_file(f"{folder}/a.txt", b"new", first + 1200)
        assert loader.run() == 1
        assert _rows(loader.current(), ["line"]) == [("new",)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exported_files_read_back(spark, scratch_dir):
    rows = [("1/a b.txt", "第一次 a".encode()), ("空.txt", b""), ("null.txt", None)]
    assert export_files(spark.createDataFrame(rows, "path string, content binary"), f"{scratch_dir}/out") == 3
    got = read_files(list_files(spark, f"file:{scratch_dir}/out"), f"{scratch_dir}/out").collect()
    assert {r.path: bytes(r.content) for r in got} == {p: c or b"" for p, c in rows}


def test_stream_file_lines_restart_reads_each_file_once(spark, scratch_dir):
    folder, out = f"{scratch_dir}/vault", f"{scratch_dir}/out"
    _write_file(f"{folder}/1/a.txt", "第一次 a\n第二次 b".encode(), time.time())
    stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    _write_file(f"{folder}/2/b.txt", "第一次 c\n".encode(), time.time())
    stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    got = _rows(spark.read.parquet(f"{out}/lines"), ["path", "line_no", "line"])
    assert got == [("1/a.txt", 1, "第一次 a"), ("1/a.txt", 2, "第二次 b"), ("2/b.txt", 1, "第一次 c")]


def test_stream_file_lines_reads_every_name_and_keeps_no_listing_on_the_driver(spark, scratch_dir):
    folder, out = f"{scratch_dir}/vault", f"{scratch_dir}/out"
    for name in ("1/a.txt", "1/_b.txt", ".2/c d.txt"):
        _write_file(f"{folder}/{name}", "第一次 a".encode(), 0)
    _write_file(f"{folder}/1/empty.txt", b"", 0)
    stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    _write_file(f"{folder}/late.txt", "第一次 a".encode(), 0)
    stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    got = spark.read.parquet(f"{out}/lines")
    assert _rows(got, ["path", "line_no"]) == [(".2/c d.txt", 1), ("1/_b.txt", 1), ("1/a.txt", 1), ("late.txt", 1)]
    assert _rows(got, ["path", "line_no", "line"]) == _rows(read_lines(spark, folder), ["path", "line_no", "line"])
    # The driver writes all of the checkpoint but the state.
    logs = [f"{at}/{f}" for at, _, files in os.walk(f"{out}/cp") if "/cp/state" not in at for f in files]
    assert logs
    for log in logs:
        with open(log, "rb") as f:
            assert b".txt" not in f.read(), log


@pytest.mark.parametrize("unfinished", [["cp/commits"], ["cp/commits", "lines/_spark_metadata"]])
def test_stream_file_lines_goes_on_after_a_stop_within_a_batch(spark, scratch_dir, unfinished):
    folder, out = f"{scratch_dir}/vault", f"{scratch_dir}/out"
    for name in ("a.txt", "b.txt"):
        _write_file(f"{folder}/{name}", "第一次 a\n第二次 b".encode(), 0)
        stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    # The second batch as a stop leaves it: its state is written, but not the logs that end it.
    for log in unfinished:
        os.remove(f"{out}/{log}/1")
        os.remove(f"{out}/{log}/.1.crc")
    _write_file(f"{folder}/c.txt", "第一次 c".encode(), 0)
    for _ in range(2):  # the first run completes the batch, the second takes what is left
        stream_file_lines(spark, folder, f"{out}/lines", f"{out}/cp").awaitTermination()
    got = spark.read.parquet(f"{out}/lines")
    assert _rows(got, ["path", "line_no"]) == [("a.txt", 1), ("a.txt", 2), ("b.txt", 1), ("b.txt", 2), ("c.txt", 1)]


def _feed_rows():
    # Made-up deliveries: book 1 in order, book 2 out of order with a gap, copies of lines.
    return [
        [(1, 1, "第一次 a", 5, T0), (2, 3, "第二次 y", 6, T0), (1, 2, "第二次 b", 5, T0)],
        [(2, 1, "第一次 x", 6, T0), (1, 2, "第二次 b", 5, T0), (1, 4, "第四次 d", 5, T0)],
        [(2, 5, "第五次 z", 6, T0), (2, 1, "第一次 x", 6, T0), (3, 1, "hello", 7, None)],
    ]


def test_partitions_are_replaced_and_keep_their_types(spark, scratch_dir):
    folder = f"{scratch_dir}/by_key"
    # Made up for the test: one key over several batches, one NULL.
    rows = spark.range(25_000).selectExpr("if(id < 20000, 7, id % 50) AS k", "CAST(id AS int) AS n", "concat('第', id) AS s", "TIMESTAMP_NTZ'2025-01-01 00:00:00.000001' AS t")
    rows = rows.union(spark.sql("SELECT CAST(NULL AS bigint), 1, CAST(NULL AS string), CAST(NULL AS timestamp_ntz)"))
    for part in (rows, rows.where("k IS NULL OR k < 20")):
        assert write_partitions(part, folder, "k") >= part.select("k").distinct().count()
        back = spark.read.schema(part.schema).parquet(folder).select(*part.columns)
        assert back.exceptAll(part).count() == 0 and back.count() == part.count()
    assert os.path.exists(f"{folder}/_SUCCESS")
    assert write_partitions(rows.limit(0), folder, "k") == 0 and spark.read.schema(rows.schema).parquet(folder).count() == 0
