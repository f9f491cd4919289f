"""Repair the numbering of notebooks: entries become 第一次, 第二次, 第三次 and on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordinotes.plans.feed import distinct_lines
from ordinotes.sources import tables

# Characters that may stand for the number in a label.
NUMERALS = "零〇一二两三四五六七八九十百千万壹贰叁肆伍陆柒捌玖拾佰仟0-9０-９"
_SEP = r"[ \t\x{3000}]"
# An entry: a label that ends in 次 or 回, with or without numerals and separators inside, or a
# label without either that a separator or the line's end follows. Group 1 is the note.
ENTRY = rf"(?s)^{_SEP}*第(?:(?:{_SEP}*[{NUMERALS}])*{_SEP}*[次回]|[{NUMERALS}]+(?={_SEP}|\z)){_SEP}*(.*[^ \t\x{{3000}}])?"
#: Line numbers that are ranked together.
BLOCK = 1024


def chinese_numeral(n: Column) -> Column:
    """Numeral of a positive int: 十, 一百零六, 一百一十, 一万零一十, 十万五千.

    All twelve digits are written out with their units, then superfluous zeros go.
    """
    digits = F.translate(F.lpad(n.cast("string"), 12, "0"), "0123456789", "零一二三四五六七八九")
    units = "千百十万千百十万千百十"
    s = F.concat(*[x for i, unit in enumerate(units, 1) for x in (F.substring(digits, i, 1), F.lit(unit))], F.substring(digits, 12, 1))
    for pattern, new in (("零[千百十]", "零"), ("零+", "零"), ("^[零万]+|零$", ""), ("零万", "万"), ("^一十", "十")):
        s = F.regexp_replace(s, pattern, new)
    return s


def renumber(lines: DataFrame) -> DataFrame:
    """Number the entries of each ``book_id`` anew, in the order of ``line_no``.

    Takes one row per ``book_id, line_no`` with a ``line``; other columns stay.  Adds ``ordinal``, the
    entry's position among its notebook's entries.  Its line becomes the label of that position,
    a space and the note, if there is one.  Other lines, also NULL ones, stay as they are and
    have no ordinal.  Positions are counted within blocks of line numbers and added up over
    the blocks, so no task sorts a whole notebook.
    """
    entry = F.coalesce(F.col("line").rlike(ENTRY), F.lit(False))
    marked = lines.withColumns({"_block": F.floor(F.col("line_no") / BLOCK), "_entry": entry.cast("int")})
    blocks = marked.groupBy("book_id", "_block").agg(F.sum("_entry").alias("_n"))
    earlier = Window.partitionBy("book_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("book_id", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum("_entry").over(Window.partitionBy("book_id", "_block").orderBy("line_no"))
    numbered = marked.withColumn("_within", within).join(blocks, ["book_id", "_block"])
    numbered = numbered.withColumn("ordinal", F.when(F.col("_entry") == 1, F.col("_before") + F.col("_within")).cast("int"))
    note = F.regexp_extract("line", ENTRY, 1)
    line = F.concat(F.lit("第"), chinese_numeral(F.col("ordinal")), F.lit("次"), F.when(note != "", F.concat(F.lit(" "), note)).otherwise(""))
    line = F.when(F.col("ordinal").isNull(), F.col("line")).otherwise(line).alias("line")
    return numbered.select(*[line if c == "line" else c for c in lines.columns if c != "ordinal"], "ordinal")


def renumber_notebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of the feed, its notebook's entries numbered 1, 2, 3 and on."""
    return renumber(distinct_lines(tables.note_lines(spark, tables_dir)).select("book_id", "line_no", "line", "owner_id", "written_at"))
