"""Backdating and writing sessions checked against direct Python versions."""

from __future__ import annotations

import datetime as dt
import random

from ordinotes.operators.timeline import backdated, prior_max_blocked, running_sum_blocked, writing_sessions

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def test_prior_max_blocked_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(5):
        for pos in rnd.sample(range(1, 400), 120):
            rows.append((k, pos, None if rnd.random() < 0.1 else rnd.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k int, pos int, v int")
    got = {(r["k"], r["pos"]): r["prior_max"] for r in prior_max_blocked(df, ["k"], "pos", "v", block_size=16).collect()}
    for k, pos, _ in rows:
        earlier = [v for kk, p, v in rows if kk == k and p < pos and v is not None]
        assert got[(k, pos)] == (max(earlier) if earlier else None)


def test_running_sum_blocked_matches_brute_force(spark):
    rnd = random.Random(12)
    rows = []
    for k in range(4):
        for pos in rnd.sample(range(1, 500), 150):
            rows.append((k, pos, rnd.choice([0, 0, 1, 3])))
    df = spark.createDataFrame(rows, "k int, pos int, v int")
    got = {(r["k"], r["pos"]): r["s"] for r in running_sum_blocked(df, ["k"], "pos", "v", "s", block_size=16).collect()}
    for k, pos, _ in rows:
        assert got[(k, pos)] == sum(v for kk, p, v in rows if kk == k and p <= pos)


def test_backdated(spark):
    rows = [
        (1, 1, T0), (1, 2, T0 + dt.timedelta(hours=1)), (1, 3, T0 + dt.timedelta(minutes=30)),
        (1, 4, None), (1, 5, T0 + dt.timedelta(hours=2)), (2, 1, T0), (2, 2, T0),
    ]
    df = spark.createDataFrame(rows, "book_id bigint, line_no int, written_at timestamp_ntz")
    got = {(r["book_id"], r["line_no"]) for r in backdated(df, ["book_id"]).collect()}
    assert got == {(1, 3)}


def brute_sessions(times, gap):
    times = sorted(times)
    out = []
    start = prev = times[0]
    n = 1
    for t in times[1:]:
        if (t - prev).total_seconds() > gap:
            out.append((start, prev, n))
            start, n = t, 0
        n += 1
        prev = t
    out.append((start, prev, n))
    return out


def test_writing_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for owner in range(6):
        t = T0
        for _ in range(200):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 600, 1799, 1800, 1801, 3600, 86400]))
            rows.append((owner, t))
            if rnd.random() < 0.05:
                rows.append((owner, t))
    rows.append((7, None))
    df = spark.createDataFrame(rows, "owner_id bigint, written_at timestamp_ntz")
    got = {}
    for r in writing_sessions(df, "owner_id", "written_at", 1800).collect():
        got.setdefault(r["owner_id"], []).append((r["session_start"], r["session_end"], r["n_lines"]))
    want = {}
    for owner in range(6):
        want[owner] = brute_sessions([t for o, t in rows if o == owner], 1800)
    assert {k: sorted(v) for k, v in got.items()} == want
