"""Jobs over several sources of notes at once: one table of all entries, and links from notes to notebooks."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordinotes.functions.labels import note_of, sql_entry_columns
from ordinotes.functions.text import fold
from ordinotes.operators.entries import explode_lines, parse_entries
from ordinotes.plans.loads import clean_lines
from ordinotes.plans.notebooks import EXPLODE_LINES_SQL
from ordinotes.plans.vault import NOTE_FILE_LINES_SQL, undecodable_files
from ordinotes.session import job_folder
from ordinotes.sources import tables
from ordinotes.sources.files import file_lines

if TYPE_CHECKING:
    import pyarrow as pa

ENTRY_COLUMNS = ["source", "source_id", "line_no", "owner_id", "noted_at", "line", "label", "note", "ordinal"]
#: The owner in a file's path, in plain decimal form.
FILE_OWNER = r"^vault/(0|-?[1-9][0-9]*)/"
#: Parts into which the notes of an owner are dealt to look for titles.
SHARES = 16
#: Pairs of a note and a title after which a task passes them on.
PAIRS = 10_000


def latest_lines(deliveries: DataFrame) -> DataFrame:
    """Each delivered line once: its highest revision, as first delivered."""
    newest = F.min(F.struct(-F.col("revision"), "arrived_at", "delivery_id", "line", "owner_id", "written_at")).alias("_newest")
    return deliveries.groupBy("book_id", "line_no").agg(newest).select("book_id", "line_no", "_newest.*")


def combined_lines(feed: DataFrame, deliveries: DataFrame, exports: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of all four sources with the columns they share, each line once.

    ``source`` is ``feed``, ``deliveries``, ``exports`` or ``files``, and ``source_id`` the notebook's number
    or the file's path.  A file's owner is the number below ``vault/`` in its path, if there is one.
    Files that are not UTF-8 have no lines here.
    """
    def common(df: DataFrame, source: str, key: str, owner: str, time: str) -> DataFrame:
        return df.selectExpr(f"'{source}' AS source", f"CAST({key} AS string) AS source_id", "line_no", f"{owner} AS owner_id", f"{time} AS noted_at", "line")

    texts = exports.select("notebook_id", "owner_id", "updated_at", "text").distinct()
    owner = F.nullif(F.regexp_extract("path", FILE_OWNER, 1), F.lit("")).try_cast("bigint")
    readable = files.where(F.is_valid_utf8(F.col("content").cast("string")))
    parts = [
        common(clean_lines(feed), "feed", "book_id", "owner_id", "written_at"),
        common(latest_lines(deliveries), "deliveries", "book_id", "owner_id", "written_at"),
        common(explode_lines(texts), "exports", "notebook_id", "owner_id", "updated_at"),
        common(file_lines(readable.select("path", owner.alias("owner"), "modification_time", "content")), "files", "path", "owner", "modification_time"),
    ]
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def entries_from_all_sources(spark: SparkSession, tables_dir: str, table_folder: str | None = None) -> DataFrame:
    """Write the parsed lines of the feed, the deliveries, the exports and the vault as one table.

    ``<table_folder>/entries`` has a folder for each source, so a job over one reads only that, and
    ``<table_folder>/set_aside`` lists the files that are not UTF-8.  Both are replaced as a whole, so running again changes nothing.
    """
    table_folder = table_folder or job_folder(spark, "all_entries", fresh=True)
    files = tables.note_files(spark, tables_dir)
    lines = combined_lines(
        tables.note_lines(spark, tables_dir), tables.read_table(spark, tables_dir, tables.LINE_DELIVERIES), tables.notebooks(spark, tables_dir), files
    )
    entries = parse_entries(lines).select(*ENTRY_COLUMNS)
    entries.write.mode("overwrite").partitionBy("source").parquet(f"{table_folder}/entries")
    undecodable_files(files).select("path", "modification_time", "length").write.mode("overwrite").parquet(f"{table_folder}/set_aside")
    return spark.read.schema(entries.schema).parquet(f"{table_folder}/entries").select(*ENTRY_COLUMNS)


ENTRIES_FROM_ALL_SOURCES_SQL = f"""
WITH latest AS (SELECT * FROM line_deliveries QUALIFY row_number() OVER (
       PARTITION BY book_id, line_no ORDER BY revision DESC, arrived_at, delivery_id) = 1),
lines AS (
  SELECT DISTINCT 'feed' AS source, CAST(book_id AS VARCHAR) AS source_id, line_no, owner_id, written_at AS noted_at, line FROM note_lines
  UNION ALL SELECT 'deliveries', CAST(book_id AS VARCHAR), line_no, owner_id, written_at, line FROM latest
  UNION ALL SELECT DISTINCT 'exports', CAST(notebook_id AS VARCHAR), line_no, owner_id, updated_at, line FROM ({EXPLODE_LINES_SQL})
  UNION ALL SELECT 'files', path, line_no, TRY_CAST(nullif(regexp_extract(path, '{FILE_OWNER}', 1), '') AS BIGINT), modification_time, line
            FROM ({NOTE_FILE_LINES_SQL}) JOIN note_files USING (path))
SELECT source, source_id, line_no, owner_id, noted_at, line, {sql_entry_columns('line')} FROM lines"""


def titles_within(note: str, titles: Collection[str], lengths: Mapping[str, Collection[int]]) -> set[str]:
    """Those of ``titles`` that ``note`` contains; ``lengths`` has how long the titles are, by their first character."""
    pieces = (note[at : at + length] for at, first in enumerate(note) for length in lengths.get(first, ()))
    return {piece for piece in pieces if piece in titles}


def title_mentions(notes: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs of a note and a notebook of the same owner whose title the note contains.

    ``notes`` has ``owner_id, note`` and ``titles`` has ``owner_id, title, notebook_id``; the columns of both are
    returned.  Case, width and composition do not matter, nor do spaces around the title.  Titles without text match nothing.

    Each note is shuffled once and read after the titles of its owner, which are looked up at every place of
    the note.  The notes of an owner are dealt into ``SHARES``, each with a copy of the titles, so one who writes
    much is spread over as many tasks.  A task holds the titles of one owner at a time and streams the notes.
    """
    of_note, of_title = notes.columns, [c for c in titles.columns if c != "owner_id"]
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    share = F.pmod(F.xxhash64(*of_note), F.lit(SHARES)).cast("int")
    named = titles.where("owner_id IS NOT NULL AND title IS NOT NULL").withColumn("_share", shares)
    noted = notes.where("owner_id IS NOT NULL AND note IS NOT NULL").withColumn("_share", share)
    rows = named.unionByName(noted, allowMissingColumns=True).repartition("owner_id", "_share")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        now, held, lengths = None, {}, {}
        for batch in batches:
            def pairs(at: list[int], named: list[dict]) -> pa.RecordBatch:
                columns = [batch[c].take(pa.array(at)) for c in of_note]
                columns += [pa.array([n[c] for n in named], batch.schema.field(c).type) for c in of_title]
                return pa.RecordBatch.from_arrays(columns, [*of_note, *of_title])

            at, mentioned = [], []
            for i, (owner, part, title, note) in enumerate(zip(*(batch[c].to_pylist() for c in ("owner_id", "_share", "title", "note")))):
                if (owner, part) != now:
                    now, held, lengths = (owner, part), {}, {}
                if title is not None:
                    if text := fold(title).strip(" \t"):
                        held.setdefault(text, []).append({c: batch[c][i].as_py() for c in of_title})
                        lengths.setdefault(text[0], set()).add(len(text))
                elif held:
                    for text in titles_within(fold(note), held, lengths):
                        mentioned += held[text]
                        at += [i] * len(held[text])
                    if len(at) >= PAIRS:
                        yield pairs(at, mentioned)
                        at, mentioned = [], []
            if at:
                yield pairs(at, mentioned)

    schema = T.StructType([*notes.schema, *(f for f in titles.schema if f.name != "owner_id")])
    return rows.sortWithinPartitions("owner_id", "_share", F.isnull("title")).mapInArrow(found, schema)


def notebook_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlinks: the lines of the feed that mention the title of one of their owner's exported notebooks."""
    titles = tables.notebooks(spark, tables_dir).select("notebook_id", "owner_id", "title").distinct()
    notes = tables.note_lines(spark, tables_dir).select("book_id", "line_no", "owner_id", note_of(F.col("line")).alias("note")).distinct()
    return title_mentions(notes, titles).select("book_id", "line_no", "notebook_id", "owner_id", "title", "note")
