"""The command-line runner: job list and one job written to a folder."""

from __future__ import annotations

from ordinotes.__main__ import JOBS, main
from ordinotes.plans import feed


def test_list(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/audit"
    assert main(["audit_notebooks", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == feed.audit_notebooks(spark, small_dir).columns
    assert written.count() == feed.audit_notebooks(spark, small_dir).count()
