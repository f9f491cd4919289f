"""Fewest entries to move, against trying every choice."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ordinotes.plans import misplaced
from ordinotes.sources import tables
from ordinotes.operators.entries import parse_entries


def brute(entries: dict[int, int]) -> dict[int, int | None]:
    """Where to move which lines, from ``{line_no: ordinal}``, trying the largest and earliest choices first."""
    lines = sorted(entries)
    for size in range(len(lines), -1, -1):
        for kept in combinations(lines, size):
            if all(entries[a] <= entries[b] for a, b in zip(kept, kept[1:])):
                return {n: max((k for k in kept if entries[k] <= entries[n]), default=None) for n in lines if n not in kept}
    return {}


def quadratic(entries: dict[int, int]) -> dict[int, int | None]:
    """The same for long notebooks: longest runs by comparing all pairs of lines, then the earliest of them."""
    lines = sorted(entries)
    longest = {}
    for i in range(len(lines) - 1, -1, -1):
        longest[lines[i]] = 1 + max((longest[m] for m in lines[i + 1:] if entries[m] >= entries[lines[i]]), default=0)
    kept, least, left = [], 0, max(longest.values(), default=0)
    for n in lines:
        if entries[n] >= least and longest[n] == left:
            kept.append(n)
            least, left = entries[n], left - 1
    return {n: max((k for k in kept if entries[k] <= entries[n]), default=None) for n in lines if n not in kept}


def test_examples_and_random_orders():
    assert brute({1: 1, 2: 3, 3: 2}) == {3: 1}
    assert brute({1: 1, 2: 9, 3: 2, 4: 3}) == {2: 4}
    assert brute({1: 2, 2: 1, 3: 1}) == {1: 3}
    random.seed(1)
    for _ in range(400):
        entries = {i: random.randint(1, 6) for i in range(random.randint(0, 9))}
        kept = misplaced.choose(list(entries.values()), [0] * misplaced.TOP)
        assert {n for n, stays in zip(entries, kept) if not stays} == set(brute(entries)) == set(quadratic(entries))


@pytest.mark.parametrize("block", [misplaced.BLOCK, 10])
def test_blocks_choose_as_whole_notebooks_do(spark, scratch_dir, block):
    random.seed(block)
    books = {1: {1: 1, 2: 3, 3: 2}, 2: {1: 2, 2: 1, 3: 1}, 3: {5: 4}}
    for book in range(4, 14):
        lines = random.sample(range(1, 300), random.randint(2, 120))
        books[book] = {n: min(99, max(1, n // 4 + random.randint(-9, 9) * random.randint(0, 3))) for n in lines}
    rows = [(b, n, o, f"note {n}") for b, entries in books.items() for n, o in entries.items()]
    random.shuffle(rows)
    moves = misplaced.fewest_moves(spark.createDataFrame(rows, "book_id long, line_no int, ordinal int, note string"), scratch_dir, block)
    got = {}
    for r in moves.collect():
        assert r.note == f"note {r.line_no}" and r.ordinal == books[r.book_id][r.line_no]
        got.setdefault(r.book_id, {})[r.line_no] = r.move_after
    assert got == {b: moved for b, entries in books.items() if (moved := quadratic(entries))}


def test_whole_feed(spark, odd_dir):
    books = {}
    for r in parse_entries(tables.note_lines(spark, odd_dir)).where("ordinal IS NOT NULL").collect():
        books.setdefault(r.book_id, {})[r.line_no] = r.ordinal
    want = {(b, n, after) for b, entries in books.items() for n, after in quadratic(entries).items()}
    got = [(r.book_id, r.line_no, r.move_after) for r in misplaced.fewest_misplaced_entries(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
