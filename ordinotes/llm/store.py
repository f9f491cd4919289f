"""Intermediate tables in the shared folder, and columns the jobs have in common."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.session import job_folder, shared_folder

# One or more characters that are neither a space nor one of the controls \t to \r.
WORD = r"[^\x20\x09-\x0D]+"


def folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, below ``spark.checkpoint.dir``.

    Where no shared folder is set, the session's warehouse serves, which every
    executor reaches as well.
    """
    try:
        shared_folder(spark)
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return f"{warehouse}/ordinotes-{name}-{uuid.uuid4().hex[:12]}"
    return job_folder(spark, name, fresh=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs its running tasks
    only, and later plans know the table's true size.
    """
    spark = df.sparkSession
    path = folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python in the jobs that run inside this block.

    Whole texts are wide, so the default number of rows would fill much of an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """Key that equal texts share, null apart from the empty text."""
    return F.coalesce(F.md5(text), F.lit("-"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
