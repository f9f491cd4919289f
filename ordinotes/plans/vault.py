"""Jobs over a vault: a folder tree of note files, or the ``note_files`` listing of one.

Profiles and normalisation work from a files table with ``path,
modification_time, length, content`` columns, as read by ``sources.files.read_files``
or stored as a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.functions.labels import sql_entry_columns
from ordinotes.functions.lines import line_count, line_endings, strip_bom
from ordinotes.operators import audit as A
from ordinotes.operators.entries import parse_entries
from ordinotes.plans.feed import audit_sql
from ordinotes.sinks.files import write_files
from ordinotes.sources import files as S

ENTRY_COLUMNS = ["path", "line_no", "line", "label", "note", "ordinal"]
UTF8_BOM = bytes.fromhex("EFBBBF")


def folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, parsed: ``path, line_no, line, label, note, ordinal``."""
    return parse_entries(S.read_lines(spark, folder)).select(*ENTRY_COLUMNS)


def load_entries(spark: SparkSession, folder: str, table_folder: str) -> DataFrame:
    """Write the parsed lines of ``folder`` as a Parquet table at ``table_folder``
    (replacing it) and return the table as written."""
    folder_entries(spark, folder).write.mode("overwrite").parquet(table_folder)
    return spark.read.parquet(table_folder)


def audit_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence audit per file below ``folder``; empty files give no row."""
    return A.audit_sequences(folder_entries(spark, folder), ["path"])


def profile_files(files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, line endings, lone CR, final terminator, line count,
    whether ``length`` is right, and emptiness.

    All of it is read off the bytes, so files that are not UTF-8 have a profile too.
    """
    content = F.col("content")
    # One character per byte, whatever the encoding.
    text = F.decode(content, "ISO-8859-1")
    size = F.octet_length(content)
    has_bom = F.startswith(content, F.lit(UTF8_BOM))
    return files.select(
        "path",
        has_bom.alias("has_bom"),
        line_endings(text).alias("line_endings"),
        text.rlike("\r(?!\n)").alias("lone_cr"),
        F.endswith(content, F.lit(b"\n")).alias("ends_with_terminator"),
        F.when(has_bom & (size == len(UTF8_BOM)), 0).otherwise(line_count(text)).cast("int").alias("n_lines"),
        (F.col("length") == size).alias("length_ok"),
        (size == 0).alias("is_empty"),
    )


def _is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def undecodable_files(files: DataFrame) -> DataFrame:
    """The files that are not UTF-8, which normalisation sets aside."""
    return files.where(~_is_utf8(F.col("content")))


def normalized_content(files: DataFrame) -> DataFrame:
    """Each file in clean form: UTF-8 without BOM, CRLF turned into LF, ending in
    one LF unless empty.  Returns ``path, length, content``.

    Files that are not UTF-8 are left out; ``undecodable_files`` gives them.
    """
    text = F.regexp_replace(strip_bom(F.col("content").cast("string")), "\r\n", "\n")
    clean = F.when((F.length(text) == 0) | F.endswith(text, F.lit("\n")), text).otherwise(F.concat(text, F.lit("\n")))
    body = F.encode(clean, "UTF-8")
    readable = files.where(_is_utf8(F.col("content")))
    return readable.select("path", F.octet_length(body).cast("bigint").alias("length"), body.alias("content"))


def normalize_files(files: DataFrame, out_folder: str) -> DataFrame:
    """Write every UTF-8 file in clean form below ``out_folder`` under its path and
    return the ``path, length, content`` written.

    The return value is recomputed from ``files`` rather than read back.
    """
    clean = normalized_content(files)
    write_files(clean, out_folder).count()
    return clean


def _read_or_none(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class IncrementalLoader:
    """Loads the lines of a vault folder into a table in runs, taking only changed files.

    ``table_folder`` holds two trees, both split by run number:

    * ``lines/run=N`` — the lines of every file loaded in run N;
    * ``loads/run=N`` — one row per file loaded in run N with the modification
      time seen; a run counts only once this is written.

    A run lists the folder without reading contents and keeps files that are new
    or newer than their last load, in ``pending/run=N``.  It reads only those, writes
    their lines and finally their loads record.
    A run stopped part-way leaves no loads record, so the next run redoes it
    under the same number and overwrites what was half written.  The current
    table is, per path, the lines of its latest committed run; a file that was emptied
    has none.
    """

    def __init__(self, spark: SparkSession, folder: str, table_folder: str):
        self.spark = spark
        self.folder = folder
        self.table = table_folder.rstrip("/")

    def _loads(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.table}/loads")

    def _changed(self, listing: DataFrame, loads: DataFrame | None) -> DataFrame:
        if loads is None:
            return listing
        last = loads.groupBy("path").agg(F.max("modification_time").alias("_loaded"))
        fresh = listing.join(last, "path", "left")
        return fresh.where(F.col("_loaded").isNull() | (F.col("modification_time") > F.col("_loaded"))).drop("_loaded")

    def changed_files(self) -> DataFrame:
        """``path, modification_time`` of files not loaded yet or changed since."""
        return self._changed(S.list_files(self.spark, self.folder), self._loads()).select("path", "modification_time")

    def run(self) -> int:
        """Load what changed; returns the number of files loaded (0 when none)."""
        loads = self._loads()
        last_run = loads.agg(F.max("run")).first()[0] if loads is not None else None
        run = (last_run or 0) + 1
        # Times are kept as listed before reading, so a file that changes meanwhile is loaded again.
        pending = f"{self.table}/pending/run={run}"
        self._changed(S.list_files(self.spark, self.folder), loads).write.mode("overwrite").parquet(pending)
        changed = self.spark.read.parquet(pending)
        n = changed.count()
        if n:
            lines = S.file_lines(S.read_files(changed, self.folder).select("path", "content"))
            lines.write.mode("overwrite").parquet(f"{self.table}/lines/run={run}")
            changed.select("path", "modification_time").write.mode("overwrite").parquet(f"{self.table}/loads/run={run}")
        return n

    def current(self) -> DataFrame:
        """The loaded lines: ``path, line_no, line``, each path from its latest committed run."""
        loads = self._loads()
        lines = _read_or_none(self.spark, f"{self.table}/lines")
        if loads is None or lines is None:
            return self.spark.createDataFrame([], "path string, line_no int, line string")
        latest = loads.groupBy("path").agg(F.max("run").alias("run"))
        return lines.join(latest, ["path", "run"], "left_semi").select("path", "line_no", "line")


# Reference SQL: the lines of each note file, as a folder read would give them.
NOTE_FILE_LINES_SQL = """
WITH t AS (SELECT path, CASE WHEN starts_with(decode(content), chr(65279)) THEN substr(decode(content), 2)
                             ELSE decode(content) END AS text FROM note_files),
u AS (SELECT path, text FROM t WHERE length(text) > 0),
s AS (SELECT path, string_split(regexp_replace(replace(text, chr(13) || chr(10), chr(10)), '\\n$', ''), chr(10)) AS parts FROM u)
SELECT path, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line FROM s"""

NOTE_FILE_ENTRIES_SQL = f"SELECT path, line_no, line, {sql_entry_columns('line')} FROM ({NOTE_FILE_LINES_SQL})"

NOTE_FILES_AUDIT_SQL = audit_sql(NOTE_FILE_ENTRIES_SQL, "path")

NOTE_FILE_PROFILE_SQL = """
WITH t AS (SELECT path, length, content, decode(content) AS text FROM note_files),
c AS (SELECT *, length(text) - length(replace(text, chr(10), '')) AS lf,
             (length(text) - length(replace(text, chr(13) || chr(10), ''))) // 2 AS crlf,
             CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body FROM t)
SELECT path, starts_with(text, chr(65279)) AS has_bom,
       CASE WHEN lf = 0 THEN 'none' WHEN crlf = 0 THEN 'lf' WHEN crlf = lf THEN 'crlf' ELSE 'mixed' END AS line_endings,
       regexp_matches(text, '\\r([^\\n]|$)') AS lone_cr,
       ends_with(text, chr(10)) AS ends_with_terminator,
       CAST(CASE WHEN length(body) = 0 THEN 0
                 ELSE length(body) - length(replace(body, chr(10), '')) + 1 - CAST(ends_with(body, chr(10)) AS INTEGER) END AS INTEGER) AS n_lines,
       length = octet_length(content) AS length_ok,
       octet_length(content) = 0 AS is_empty
FROM c"""

NORMALIZE_NOTE_FILES_SQL = """
WITH t AS (SELECT path, replace(CASE WHEN starts_with(decode(content), chr(65279)) THEN substr(decode(content), 2)
                                     ELSE decode(content) END, chr(13) || chr(10), chr(10)) AS text FROM note_files),
n AS (SELECT path, CASE WHEN length(text) = 0 OR ends_with(text, chr(10)) THEN text ELSE text || chr(10) END AS text FROM t)
SELECT path, CAST(octet_length(encode(text)) AS BIGINT) AS length, encode(text) AS content FROM n"""
