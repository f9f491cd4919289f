"""Jobs over whole texts: notebook exports (``notebooks``) and shared ``documents``.

A text becomes one row per line through ``posexplode`` of a split, a narrow
generator with no shuffle; each text is split inside the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.functions.labels import sql_entry_columns
from ordinotes.functions.lines import BOM, line_count, line_endings
from ordinotes.operators import audit as A
from ordinotes.operators.entries import explode_lines, parse_entries
from ordinotes.plans.feed import audit_sql
from ordinotes.sources import tables

NOTEBOOK_COLUMNS = ["notebook_id", "owner_id", "title", "text", "updated_at"]


# Reference SQL fragment: the lines of each row of ``{table}``'s ``text``,
# as ``line_no`` and ``line``, kept beside the listed columns.
def _lines_sql(table: str, columns: str) -> str:
    return f"""
WITH t AS (SELECT {columns}, text FROM {table} WHERE text IS NOT NULL AND length(text) > 0),
s AS (SELECT {columns}, string_split(regexp_replace(replace(text, chr(13) || chr(10), chr(10)), '\\n$', ''), chr(10)) AS parts FROM t)
SELECT {columns}, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line FROM s"""


def notebook_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's text as numbered lines, beside its other columns."""
    exports = tables.notebooks(spark, tables_dir).select(*NOTEBOOK_COLUMNS)
    return explode_lines(exports, "text")


EXPLODE_LINES_SQL = _lines_sql("notebooks", "notebook_id, owner_id, title, updated_at")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text as numbered lines: ``doc_id, line_no, line``."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text")
    return explode_lines(docs, "text")


DOCUMENT_LINES_SQL = _lines_sql("documents", "doc_id")


def notebook_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export's lines parsed into label, note and ordinal."""
    lines = notebook_lines(spark, tables_dir)
    return parse_entries(lines).select(
        "notebook_id", "owner_id", "line_no", "line", "label", "note", "ordinal"
    )


NOTEBOOK_ENTRIES_SQL = f"""
SELECT notebook_id, owner_id, line_no, line, {sql_entry_columns('line')}
FROM ({_lines_sql("notebooks", "notebook_id, owner_id")})"""


def notebook_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence audit per notebook over its exports' lines; a repeated export counts twice."""
    return A.audit_sequences(notebook_entries(spark, tables_dir), ["notebook_id"])


NOTEBOOK_AUDIT_SQL = audit_sql(NOTEBOOK_ENTRIES_SQL, "notebook_id")


def notebook_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook: BOM, line endings, final terminator, line count and length of its text."""
    exports = tables.notebooks(spark, tables_dir)
    text = F.col("text")
    present = text.isNotNull()
    profiles = exports.select(
        "notebook_id",
        "owner_id",
        text.isNull().alias("text_null"),
        F.when(present, F.startswith(text, F.lit(BOM))).alias("has_bom"),
        F.when(present, line_endings(text)).alias("line_endings"),
        F.when(present, F.endswith(text, F.lit("\n"))).alias("ends_with_terminator"),
        F.when(present, line_count(text)).cast("int").alias("n_lines"),
        F.when(present, F.length(text)).cast("int").alias("n_chars"),
    )
    # Repeated exports have equal profiles, so only these short rows are shuffled.
    return profiles.distinct()


# Reference SQL: one profile row per notebook.
NOTEBOOK_TEXT_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT notebook_id, owner_id, text FROM notebooks),
c AS (SELECT *, length(text) - length(replace(text, chr(10), '')) AS lf,
             (length(text) - length(replace(text, chr(13) || chr(10), ''))) // 2 AS crlf FROM t)
SELECT notebook_id, owner_id, text IS NULL AS text_null,
       starts_with(text, chr(65279)) AS has_bom,
       CASE WHEN text IS NULL THEN NULL WHEN lf = 0 THEN 'none' WHEN crlf = 0 THEN 'lf'
            WHEN crlf = lf THEN 'crlf' ELSE 'mixed' END AS line_endings,
       ends_with(text, chr(10)) AS ends_with_terminator,
       CAST(CASE WHEN length(text) = 0 THEN 0 ELSE lf + 1 - CAST(ends_with(text, chr(10)) AS INTEGER) END AS INTEGER) AS n_lines,
       CAST(length(text) AS INTEGER) AS n_chars
FROM c"""
