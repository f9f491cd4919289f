"""Edges of the owner and delivery reports, on rows made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from ordinotes.plans.deliveries import month_starts, notebook_state_as_of
from ordinotes.plans.habits import entry_subtotals, written_together

START = datetime.datetime(2025, 3, 1)


def test_lines_written_together_equal_all_pairs(spark):
    random.seed(4)
    rows = [(b, random.randint(1, 4), START + datetime.timedelta(seconds=random.randint(0, 4000))) for b in (1, 2) for _ in range(60)]
    rows += [(3, 1, START), (3, 2, START + datetime.timedelta(seconds=100)), (4, 1, START), (4, 2, START + datetime.timedelta(seconds=101)), (3, 5, None)]
    want = {}
    for book, owner, at in rows:
        for other in {o for b, o, t in rows if b == book and o != owner and at and t and abs(t - at).total_seconds() <= 100}:
            lines, times = want.setdefault((book, *sorted((owner, other))), ([0, 0], []))
            lines[owner > other] += 1
            times.append(at)
    df = spark.createDataFrame(rows, "book_id long, owner_id long, written_at timestamp_ntz")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in written_together(df, 100).collect()}
    assert got == {k: (*lines, min(times), max(times)) for k, (lines, times) in want.items()}
    assert (3, 1, 2) in got and (4, 1, 2) not in got
    with pytest.raises(ValueError):
        written_together(df, 0)


def test_moments_do_not_depend_on_each_other(spark, small_dir):
    months = month_starts()
    assert len(months) == 20 and months[0] == datetime.datetime(2025, 2, 1) and months[-1] == datetime.datetime(2026, 9, 1)
    every = notebook_state_as_of(spark, small_dir)
    one = notebook_state_as_of(spark, small_dir, [months[6], months[6]])
    assert one.count() > 0 and one.exceptAll(every.where(every.as_of == months[6])).count() == 0
    assert one.count() == every.where(every.as_of == months[6]).count()
    assert notebook_state_as_of(spark, small_dir, []).columns == every.columns
    assert notebook_state_as_of(spark, small_dir, []).count() == 0


def test_subtotals_do_not_multiply_entries_in_a_task(spark, small_dir, capsys):
    entry_subtotals(spark, small_dir).explain()
    # Expand would give each task a copy of its notebooks for every level.
    assert "Expand" not in capsys.readouterr().out


def test_lines_written_together_are_not_merged_into_few_tasks(spark, capsys):
    df = spark.createDataFrame([(1, 1, START), (1, 2, START)], "book_id long, owner_id long, written_at timestamp_ntz")
    written_together(df, 100).explain()
    # The lines, their ends, and the owners near them; adaptive execution leaves these shuffles as they are.
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 3
