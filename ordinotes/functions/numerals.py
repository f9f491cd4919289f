"""Lenient decoding of non-canonical ordinal labels.

The strict parser accepts only ``第`` + canonical numeral (1..99) + ``次``.  Real
feeds also carry Arabic or full-width digits (``第3次``, ``第３次``), financial
numerals (``第贰次``), ``两`` for two, ``第一十次``, numbers past 99
(``第一百零六次``), ``第零次``, separators inside the label (``第 三 次``), a
missing ``次`` and ``回`` in its place.  This module decodes those with
built-in string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Financial numerals and variants, each mapped to its everyday form.
FINANCIAL = "壹贰叁肆伍陆柒捌玖拾佰仟萬两〇"
EVERYDAY = "一二三四五六七八九十百千万二零"
# Full-width digits ０..９ and their ASCII forms.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

_NUMERAL_CHARS = "0-9" + FULLWIDTH_DIGITS + "零一二三四五六七八九十百千万" + FINANCIAL
# A label at the start of a line: 第, optional separators, a run of numeral
# characters, then 次 or 回 after optional separators.  Without either, a separator
# or the end must follow, so 第二天 ("the next day") is no label.
LENIENT_PATTERN = (
    r"^[ \t\x{3000}]*第[ \t\x{3000}]*([" + _NUMERAL_CHARS + r"]+)(?:[ \t\x{3000}]*(次|回)|(?=[ \t\x{3000}]|$))"
)
# Everyday Chinese numerals below ten thousand: thousands, hundreds, tens, units.
CHINESE_NUMBER = r"^(?:([一二三四五六七八九])千)?零?(?:([一二三四五六七八九])百)?零?(?:([一二三四五六七八九])?(十))?([一二三四五六七八九])?$"


def _digit(ch: Column) -> Column:
    return F.when(F.length(ch) > 0, F.instr(F.lit("一二三四五六七八九"), ch)).otherwise(F.lit(0))


def _below_ten_thousand(s: Column) -> Column:
    """Value of a numeral that matches ``CHINESE_NUMBER``; 0 for an empty one."""
    g = [F.regexp_extract(s, CHINESE_NUMBER, i) for i in range(1, 6)]
    tens = F.when(F.length(g[3]) > 0, F.when(F.length(g[2]) > 0, _digit(g[2])).otherwise(F.lit(1))).otherwise(0)
    return _digit(g[0]) * 1000 + _digit(g[1]) * 100 + tens * 10 + _digit(g[4])


def lenient_ordinal(line: Column) -> Column:
    """Number written in the label at the start of ``line``, however it is spelled.

    NULL without a label, and for numbers that an int does not hold.
    """
    numeral = F.regexp_extract(line, LENIENT_PATTERN, 1)
    s = F.translate(F.translate(numeral, FINANCIAL, EVERYDAY), FULLWIDTH_DIGITS, ASCII_DIGITS)
    high, low = F.substring_index(s, "万", 1), F.substring_index(s, "万", -1)
    return (
        F.when(F.length(s) == 0, F.lit(None))
        .when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))
        .when(s == "零", F.lit(0))
        .when(s.rlike(CHINESE_NUMBER), _below_ten_thousand(s))
        .when(s.rlike(r"^[^万]+万[^万]*$") & high.rlike(CHINESE_NUMBER) & low.rlike(CHINESE_NUMBER), _below_ten_thousand(high) * 10_000 + _below_ten_thousand(low))
        .cast("int")
    )


def label_variant(line: Column, ordinal: Column) -> Column:
    """How the label is written: 'canonical', 'arabic', 'fullwidth', 'financial',
    'spaced', 'hui', 'no_ci', 'chinese' (other spellings) or NULL when none is found."""
    numeral = F.regexp_extract(line, LENIENT_PATTERN, 1)
    suffix = F.regexp_extract(line, LENIENT_PATTERN, 2)
    whole = F.regexp_extract(line, LENIENT_PATTERN, 0)
    return (
        F.when(ordinal.isNotNull(), F.lit("canonical"))
        .when(F.length(numeral) == 0, F.lit(None))
        .when(numeral.rlike(r"^[0-9]+$"), F.lit("arabic"))
        .when(numeral.rlike("[" + FULLWIDTH_DIGITS + "]"), F.lit("fullwidth"))
        .when(numeral.rlike("[" + FINANCIAL.strip("两〇") + "]"), F.lit("financial"))
        .when(F.regexp_replace(whole, r"^[ \t\x{3000}]+|[ \t\x{3000}]+$", "").rlike(r"[ \t\x{3000}]"), F.lit("spaced"))
        .when(suffix == "回", F.lit("hui"))
        .when(suffix == "", F.lit("no_ci"))
        .otherwise(F.lit("chinese"))
    )
