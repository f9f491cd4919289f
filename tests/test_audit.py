"""Sequence audits checked against a plain Python audit on small and random inputs."""

from __future__ import annotations

import random

import pytest

from ordinotes.operators import audit as A
from ordinotes.plans import feed

SCHEMA = "key string, line_no int, ordinal int"


def brute_audit(rows):
    """Audit of one key's ``(line_no, ordinal)`` rows, computed directly."""
    rows = sorted(rows, key=lambda r: r[0])
    ords = [o for _, o in rows if o is not None]
    distinct = set(ords)
    mx = max(ords) if ords else None
    out_of_order = 0
    for i, (line, o) in enumerate(rows):
        earlier = [p for q, p in rows if q < line and p is not None]
        if o is not None and earlier and o < max(earlier):
            out_of_order += 1
    return (
        len(rows),
        sum(o is None for _, o in rows),
        mx,
        (mx or 0) - len(distinct),
        len(ords) - len(distinct),
        out_of_order,
    )


def brute_missing(rows):
    ords = {o for _, o in rows if o is not None}
    return sorted(set(range(1, max(ords) + 1)) - ords) if ords else []


def _by_key(rows):
    out = {}
    for k, line, o in rows:
        out.setdefault(k, []).append((line, o))
    return out


# Ordinals in line order and the audit they give.
TABLE = [
    ([1, 2, 3], (3, 0, 3, 0, 0, 0)),
    ([1, 3], (2, 0, 3, 1, 0, 0)),
    ([1, 2, 2], (3, 0, 2, 0, 1, 0)),
    ([1, 3, 2], (3, 0, 3, 0, 0, 1)),
    ([2, None, 1], (3, 1, 2, 0, 0, 1)),
    ([None], (1, 1, None, 0, 0, 0)),
]


def test_audit_table(spark):
    rows = [(f"k{i}", n + 1, o) for i, (ords, _) in enumerate(TABLE) for n, o in enumerate(ords)]
    got = {r["key"]: tuple(r[c] for c in A.AUDIT_COLUMNS) for r in A.audit_sequences(spark.createDataFrame(rows, SCHEMA), ["key"]).collect()}
    for i, (_, want) in enumerate(TABLE):
        assert got[f"k{i}"] == want


def _random_rows(seed: int, n_keys: int = 30):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        n = rnd.choice([1, 2, 5, 40, 300])
        line = 0
        for i in range(n):
            line += rnd.choice([1, 1, 1, 2, 7])
            o = min(99, max(1, i + 1 + rnd.choice([0, 0, 0, 0, -1, 1, -5, 3])))
            if rnd.random() < 0.1:
                o = None
            rows.append((f"key{k}", line, o))
            if rnd.random() < 0.05:
                rows.append((f"key{k}", line, o))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bounded", [True, False])
def test_audit_matches_brute_force(spark, seed, bounded):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["key"]: tuple(r[c] for c in A.AUDIT_COLUMNS) for r in A.audit_sequences(df, ["key"], bounded_ordinals=bounded).collect()}
    want = {k: brute_audit(v) for k, v in _by_key(rows).items()}
    assert got == want


def test_unbounded_audit_with_large_ordinals(spark):
    rows = [("a", 1, 1), ("a", 2, 5000), ("a", 3, 106), ("a", 3000, 2), ("b", 1, None), ("b", 2, 123456)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["key"]: tuple(r[c] for c in A.AUDIT_COLUMNS) for r in A.audit_sequences(df, ["key"], bounded_ordinals=False).collect()}
    assert got == {k: brute_audit(v) for k, v in _by_key(rows).items()}


def test_audit_weights_equal_copies(spark):
    rows = _random_rows(4)
    plain = A.audit_sequences(spark.createDataFrame(rows, SCHEMA), ["key"])
    weighted_rows = {}
    for r in rows:
        weighted_rows[r] = weighted_rows.get(r, 0) + 1
    w = spark.createDataFrame([(*k, c) for k, c in weighted_rows.items()], SCHEMA + ", copies bigint")
    weighted = A.audit_sequences(w, ["key"], weight="copies")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, weighted.collect()))


def test_audit_invariant_to_partitioning(spark):
    rows = _random_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(map(tuple, A.audit_sequences(df.coalesce(1), ["key"]).collect()))
    b = sorted(map(tuple, A.audit_sequences(df.repartition(13, "line_no"), ["key"]).collect()))
    assert a == b


def test_missing_repeated_out_of_order(spark):
    rows = _random_rows(6)
    df = spark.createDataFrame(rows, SCHEMA)
    by_key = _by_key(rows)
    missing = {}
    for r in A.missing_ordinals(df, ["key"]).collect():
        missing.setdefault(r["key"], []).append(r["ordinal"])
    assert {k: sorted(v) for k, v in missing.items()} == {k: brute_missing(v) for k, v in by_key.items() if brute_missing(v)}

    lines = A.weighted_lines(df, ["key"])
    rep = {(r["key"], r["line_no"]) for r in A.repeated_ordinals(lines, ["key"]).collect()}
    want_rep = set()
    for k, v in by_key.items():
        for line, o in v:
            if o is not None and sum(1 for _, p in v if p == o) > 1:
                want_rep.add((k, line))
    assert rep == want_rep

    ooo = {(r["key"], r["line_no"]) for r in A.out_of_order_lines(lines, ["key"]).collect()}
    want_ooo = set()
    for k, v in by_key.items():
        for line, o in v:
            earlier = [p for q, p in v if q < line and p is not None]
            if o is not None and earlier and o < max(earlier):
                want_ooo.add((k, line))
    assert ooo == want_ooo


def test_complete_sequences(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 5, 3), ("b", 1, 1), ("b", 2, 3), ("c", 1, 2), ("d", 1, 1), ("d", 2, None), ("e", 2, 1), ("e", 1, 2)]
    got = {r["key"]: r["n_entries"] for r in A.complete_sequences(spark.createDataFrame(rows, SCHEMA), ["key"]).collect()}
    assert got == {"a": 3}


def test_hot_key_stays_exact(spark):
    # One key with far more rows than the others, its ordinals restarting every 99 lines.
    rows = [("hot", i + 1, (i % 99) + 1) for i in range(20_000)] + [("cold", 1, 1), ("cold", 2, 2)]
    got = {r["key"]: tuple(r[c] for c in A.AUDIT_COLUMNS) for r in A.audit_sequences(spark.createDataFrame(rows, SCHEMA), ["key"]).collect()}
    n_restarts = 20_000 // 99
    assert got["cold"] == (2, 0, 2, 0, 0, 0)
    n_lines, n_unparsed, mx, n_missing, n_dup, n_ooo = got["hot"]
    assert (n_lines, n_unparsed, mx, n_missing, n_dup) == (20_000, 0, 99, 0, 20_000 - 99)
    # After the first run every line with ordinal < 99 is below an earlier 99.
    assert n_ooo == sum(1 for i in range(99, 20_000) if (i % 99) + 1 < 99)
    assert n_restarts > 0


def test_audit_runs_match_brute_force(spark):
    rows = _random_rows(7)
    # Restarts at 1 every 10 lines in one key, and lines before the first restart in another.
    rows += [("runs", i + 1, (i % 10) + 1) for i in range(95)]
    rows += [("late_start", 1, 3), ("late_start", 2, None), ("late_start", 3, 1), ("late_start", 4, 2)]
    got = {
        (r["key"], r["run_no"]): (r["first_line"], r["last_line"], *[r[c] for c in A.AUDIT_COLUMNS])
        for r in A.audit_runs(spark.createDataFrame(rows, SCHEMA), ["key"]).collect()
    }
    want = {}
    for k, v in _by_key(rows).items():
        starts = sorted({line for line, o in v if o == 1})
        runs = {}
        for line, o in v:
            runs.setdefault(sum(1 for s in starts if s <= line), []).append((line, o))
        for run_no, members in runs.items():
            lines = [line for line, _ in members]
            want[(k, run_no)] = (min(lines), max(lines), *brute_audit(members))
    assert got == want
    assert got[("runs", 10)][2:] == (5, 0, 5, 0, 0, 0)
    assert got[("late_start", 0)][:2] == (1, 2)


def test_audit_scans_its_input_once(spark, small_dir):
    audit = feed.audit_notebooks(spark, small_dir)
    audit.collect()
    plan = audit._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
