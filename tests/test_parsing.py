"""Splitting note lines into label, note and ordinal, strictly and leniently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordinotes.functions.labels import CANONICAL_LABELS, canonical_label, label_for
from ordinotes.functions.numerals import label_variant, lenient_ordinal
from ordinotes.operators.entries import parse_entries

# The three lines of the sample note file; the second uses two spaces.
SAMPLE = [(1, "第一次 小姐姐"), (2, "第二次  大姐姐"), (3, "第三次 学习")]


def test_sample_file_lines(spark):
    df = spark.createDataFrame(SAMPLE, "line_no int, line string")
    got = [tuple(r) for r in parse_entries(df).orderBy("line_no").select("line_no", "label", "note", "ordinal").collect()]
    assert got == [(1, "第一次", "小姐姐", 1), (2, "第二次", "大姐姐", 2), (3, "第三次", "学习", 3)]


CASES = [
    ("第十次 a", "第十次", "a", 10),
    ("第十一次\ta b", "第十一次", "a b", 11),
    ("第二十次　a", "第二十次", "a", 20),
    ("第九十九次 a", "第九十九次", "a", 99),
    (" 第四次 a  b ", "第四次", "a  b", 4),
    ("第五次", "第五次", None, 5),
    ("第一百次 a", "第一百次", "a", None),
    ("第次 a", "第次", "a", None),
    ("第一二次 a", "第一二次", "a", None),
    ("第一十次 a", "第一十次", "a", None),
    ("第3次 a", "第3次", "a", None),
    ("hello world", "hello", "world", None),
    ("", None, None, None),
    ("  ", None, None, None),
    ("\t　 ", None, None, None),
    (None, None, None, None),
    ("第六次　\t 内 　 文　", "第六次", "内 　 文", 6),
    ("第七次 a\rb", "第七次", "a\rb", 7),
    ("第八次a", "第八次a", None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    got = {r["i"]: (r["label"], r["note"], r["ordinal"]) for r in parse_entries(df).collect()}
    for i, (_, label, note, ordinal) in enumerate(CASES):
        assert got[i] == (label, note, ordinal), CASES[i]


def test_all_canonical_labels_round_trip(spark):
    assert len(CANONICAL_LABELS) == 99 and len(set(CANONICAL_LABELS)) == 99
    assert [canonical_label(n) for n in (1, 10, 11, 20, 21, 99)] == [
        "第一次", "第十次", "第十一次", "第二十次", "第二十一次", "第九十九次",
    ]
    df = spark.range(-2, 102).select(F.col("id").cast("int").alias("n"))
    df = df.withColumn("line", F.concat(label_for(F.col("n")), F.lit(" x")))
    rows = parse_entries(df).collect()
    for r in rows:
        if 1 <= r["n"] <= 99:
            assert (r["label"], r["ordinal"]) == (CANONICAL_LABELS[r["n"] - 1], r["n"])
        else:
            assert r["line"] is None and r["ordinal"] is None


def test_parse_keeps_every_row_and_column(spark):
    df = spark.createDataFrame([(1, "第一次 a", "x"), (1, "第一次 a", "x"), (2, None, None)], "k int, line string, extra string")
    out = parse_entries(df)
    assert out.columns == ["k", "line", "extra", "label", "note", "ordinal"]
    assert out.count() == 3


# Non-canonical spellings and the number each one writes.
LENIENT = [
    ("第3次 a", 3),
    ("第１２次 a", 12),
    ("第贰次 a", 2),
    ("第两次 a", 2),
    ("第一十次 a", 10),
    ("第三 a", 3),
    ("第 三 次 a", 3),
    ("第三回 a", 3),
    ("第一百零六次 a", 106),
    ("第零次 a", 0),
    ("第二十一次 a", 21),
    ("第拾贰次 a", 12),
    ("第一千零一次 a", 1001),
    ("第十次", 10),
    ("　第五次 a", 5),
    ("第二天 去爬山", None),
    ("第三方 库", None),
    ("第一万次 a", 10_000),
    ("第十二万零五百次 a", 120_500),
    ("第壹萬次", 10_000),
    ("第万次 a", None),
    ("第1234567890次 a", 1_234_567_890),
    ("第99999999999次 a", None),
    ("第3.5次 a", None),
    ("第三", 3),
    ("hello", None),
    ("第次 a", None),
    ("", None),
    (None, None),
]


def test_lenient_ordinal(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(LENIENT)], "i int, line string")
    got = {r["i"]: r["n"] for r in df.select("i", lenient_ordinal(F.col("line")).alias("n")).collect()}
    for i, (line, want) in enumerate(LENIENT):
        assert got[i] == want, line


def test_lenient_agrees_with_strict_on_canonical(spark):
    df = spark.range(1, 100).select(F.col("id").cast("int").alias("n"))
    df = df.withColumn("line", F.concat(label_for(F.col("n")), F.lit("\tnote")))
    bad = df.where(lenient_ordinal(F.col("line")) != F.col("n")).count()
    assert bad == 0


@pytest.mark.parametrize(
    "line,variant",
    [
        ("第三次 a", "canonical"),
        ("第3次 a", "arabic"),
        ("第３次 a", "fullwidth"),
        ("第叁次 a", "financial"),
        ("第 三 次 a", "spaced"),
        ("第三回 a", "hui"),
        ("第三 a", "no_ci"),
        ("第一百零六次 a", "chinese"),
        ("hello", None),
    ],
)
def test_label_variant(spark, line, variant):
    df = parse_entries(spark.createDataFrame([(line,)], "line string"))
    got = df.select(label_variant(F.col("line"), F.col("ordinal")).alias("v")).first()["v"]
    assert got == variant
