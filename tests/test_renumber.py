"""Renumbering of notebooks against a plain count, and its numerals."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordinotes.functions.labels import canonical_numeral
from ordinotes.plans.renumber import chinese_numeral, renumber, renumber_notebooks

NUMERALS = {
    100: "一百", 106: "一百零六", 110: "一百一十", 111: "一百一十一", 200: "二百", 1010: "一千零一十", 10010: "一万零一十",
    10500: "一万零五百", 100000: "十万", 105000: "十万五千", 1000000: "一百万", 20100000: "二千零一十万",
}


def test_numerals(spark):
    wanted = {n: canonical_numeral(n) for n in range(1, 100)} | NUMERALS
    rows = spark.createDataFrame([(n,) for n in wanted], "n int").select("n", chinese_numeral(F.col("n")).alias("s")).collect()
    assert {r.n: r.s for r in rows} == wanted


def test_lines_that_are_entries(spark):
    # Lines made up for the test, each with its note, or None where it is no entry.
    lines = {
        "第三次 去爬山": "去爬山", " 第3回　a  b\t": "a  b", "第 十 二 次x": "x", "第次": "", "第五": "", "第五 天": "天",
        "第五天": None, "第 五 天": None, "": None, None: None, "去爬山 第一次": None, "第２次\rb": "\rb",
    }
    df = spark.createDataFrame([(1, i * 700, line) for i, line in enumerate(lines)], "book_id long, line_no int, line string")
    got = [(r.line, r.ordinal) for r in renumber(df).orderBy("line_no").collect()]
    wanted, n = [], 0
    for line, note in lines.items():
        n += note is not None
        wanted.append((line, None) if note is None else (f"第{canonical_numeral(n)}次" + (f" {note}" if note else ""), n))
    assert got == wanted


def test_feed_is_numbered_without_gaps_and_stays_so(spark, small_dir):
    once = renumber_notebooks(spark, small_dir)
    books = {}
    for r in once.orderBy("book_id", "line_no").collect():
        if r.ordinal is not None:
            books.setdefault(r.book_id, []).append(r.ordinal)
    assert books and all(n == list(range(1, len(n) + 1)) for n in books.values())
    again = renumber(once)
    assert again.columns == once.columns
    assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0
