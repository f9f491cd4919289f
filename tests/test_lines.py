"""Splitting whole texts into numbered lines, and profiling their encoding form."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordinotes.functions.lines import line_count, line_endings
from ordinotes.operators.entries import explode_lines

# Text and the lines it must give, in order.
SPLITS = [
    ("a\nb", ["a", "b"]),
    ("a\r\nb\r\n", ["a", "b"]),
    ("a\n\nb", ["a", "", "b"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("\r\n", [""]),
    ("", []),
    (None, []),
    ("a\rb\nc", ["a\rb", "c"]),
    ("a\r\nb\nc\r\n", ["a", "b", "c"]),
    ("﻿x", ["﻿x"]),
    ("x\n\n\n", ["x", "", ""]),
]


def _lines_by_doc(df):
    out: dict[int, list[tuple[int, str]]] = {}
    for r in df.collect():
        out.setdefault(r["doc_id"], []).append((r["line_no"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in out.items()}


def test_split_cases(spark):
    df = spark.createDataFrame([(i, t, f"t{i}") for i, (t, _) in enumerate(SPLITS)], "doc_id bigint, text string, title string")
    out = explode_lines(df, "text")
    assert out.columns == ["doc_id", "title", "line_no", "line"]
    assert dict(out.dtypes)["line_no"] == "int"
    got = _lines_by_doc(out)
    for i, (text, want) in enumerate(SPLITS):
        assert got.get(i, []) == want, repr(text)


def test_line_numbers_are_dense_from_one(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SPLITS)], "doc_id bigint, text string")
    per_doc = explode_lines(df, "text").groupBy("doc_id").agg(
        F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    for r in per_doc.collect():
        assert r["lo"] == 1 and r["hi"] == r["n"]


def test_bom_dropped_only_when_asked(spark):
    df = spark.createDataFrame([(1, "﻿x\ny")], "doc_id bigint, text string")
    assert _lines_by_doc(explode_lines(df, "text", drop_bom=True))[1] == ["x", "y"]
    assert _lines_by_doc(explode_lines(df, "text"))[1] == ["﻿x", "y"]


def test_line_count_matches_split(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SPLITS) if t is not None], "doc_id bigint, text string")
    counts = {r["doc_id"]: r["n"] for r in df.select("doc_id", line_count(F.col("text")).alias("n")).collect()}
    for i, (text, want) in enumerate(SPLITS):
        if text is not None:
            assert counts[i] == len(want), repr(text)


def test_line_endings(spark):
    texts = {"a": "none", "a\nb": "lf", "a\r\nb\r\n": "crlf", "a\r\nb\n": "mixed", "a\rb": "none"}
    df = spark.createDataFrame(list(texts.items()), "text string, want string")
    for r in df.select("want", line_endings(F.col("text")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_long_text_exact(spark):
    lines = [f"第{i}行 " + "字" * (i % 50) for i in range(5000)]
    text = "\r\n".join(lines) + "\r\n"
    out = explode_lines(spark.createDataFrame([(7, text)], "doc_id bigint, text string"), "text")
    assert _lines_by_doc(out)[7] == lines
