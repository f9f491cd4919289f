"""The raw tables of numbered notes, read from a folder of Parquet files.

Reads go through ``spark.read.parquet`` so filters and column selections
reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NOTE_LINES = "note_lines"
NOTEBOOKS = "notebooks"
NOTE_FILES = "note_files"
LINE_DELIVERIES = "line_deliveries"
DOCUMENTS = "documents"
EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line feed: ``book_id, line_no, line, owner_id, written_at``, one row per delivery."""
    return read_table(spark, tables_dir, NOTE_LINES)


def notebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook exports: ``notebook_id, owner_id, title, text, updated_at``."""
    return read_table(spark, tables_dir, NOTEBOOKS)


def note_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A listing of note files with their bytes: ``path, modification_time, length, content``."""
    return read_table(spark, tables_dir, NOTE_FILES)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENTS)
