"""Parsing and line splitting on random strings, against plain Python versions of the rules."""

from __future__ import annotations

import random

import pytest

from ordinotes.functions.labels import CANONICAL_LABELS
from ordinotes.operators.entries import explode_lines, parse_entries

SEPARATORS = " \t　"
# Characters that stress the rules: separators, label pieces, CR, LF, a BOM and accents.
ALPHABET = [" ", "\t", "　", "第", "一", "二", "十", "次", "a", "Z", "é", "é", "\r", "\n", "﻿", "😀", "3"]
LABEL_INDEX = {label: i + 1 for i, label in enumerate(CANONICAL_LABELS)}


def parse_line(line):
    if line is None:
        return None, None, None
    rest = line.lstrip(SEPARATORS)
    if not rest:
        return None, None, None
    end = 0
    while end < len(rest) and rest[end] not in SEPARATORS:
        end += 1
    label = rest[:end]
    note = rest[end:].strip(SEPARATORS) or None
    return label, note, LABEL_INDEX.get(label)


def split_text(text):
    if text is None or text == "":
        return []
    body = text.replace("\r\n", "\n")
    if body.endswith("\n"):
        body = body[:-1]
    return body.split("\n")


def _random_text(rnd, n):
    pieces = []
    for _ in range(n):
        if rnd.random() < 0.3:
            pieces.append(rnd.choice(CANONICAL_LABELS))
        else:
            pieces.append(rnd.choice(ALPHABET))
    return "".join(pieces)


@pytest.mark.parametrize("seed", [1, 2])
def test_parse_matches_python(spark, seed):
    rnd = random.Random(seed)
    lines = [_random_text(rnd, rnd.randint(0, 12)).replace("\n", "") for _ in range(400)] + [None]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r["i"]: (r["label"], r["note"], r["ordinal"]) for r in parse_entries(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == parse_line(line), repr(line)


@pytest.mark.parametrize("seed", [3, 4])
def test_split_matches_python(spark, seed):
    rnd = random.Random(seed)
    texts = [_random_text(rnd, rnd.randint(0, 30)) for _ in range(300)] + [None, "", "\n", "\r\n\r\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {}
    for r in explode_lines(df, "text").collect():
        got.setdefault(r["doc_id"], []).append((r["line_no"], r["line"]))
    for i, text in enumerate(texts):
        assert [line for _, line in sorted(got.get(i, []))] == split_text(text), repr(text)
