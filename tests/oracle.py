"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["note_lines", "line_deliveries", "notebooks", "note_files", "events", "documents"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    df = con.sql(sql).df()
    return list(df.columns), rows_of(df)


def assert_same(sdf, tables_dir: str, sql: str) -> int:
    got = sdf.toPandas()
    cols, want = duck_rows(tables_dir, sql)
    assert list(got.columns) == cols
    have = rows_of(got)
    if have != want:
        only_spark = [r for r in have if r not in set(want)][:3]
        only_duck = [r for r in want if r not in set(have)][:3]
        raise AssertionError(f"{len(have)} vs {len(want)} rows; only spark {only_spark}; only duckdb {only_duck}")
    return len(have)
