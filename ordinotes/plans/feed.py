"""Jobs over the line feed (``note_lines``): one delivered note line per row.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame.  Deliveries of the same ``(book_id, line_no)`` are copies, so the
jobs first collapse them into one row with a ``copies`` count; that partial
aggregation runs map-side, and every later step works on distinct lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinotes.functions.labels import sql_entry_columns
from ordinotes.functions.numerals import label_variant, lenient_ordinal
from ordinotes.functions.text import contains_folded
from ordinotes.operators import audit as A
from ordinotes.operators.entries import collapse_copies, first_times, parse_entries
from ordinotes.operators.timeline import backdated, writing_sessions
from ordinotes.sources import tables

LINE_KEY = ["book_id", "line_no"]
FEED_COLUMNS = ["book_id", "line_no", "line", "owner_id", "written_at"]
ENTRY_COLUMNS = [*FEED_COLUMNS, "label", "note", "ordinal"]


def distinct_lines(note_lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """One row per ``(book_id, line_no)`` with the chosen feed columns and ``copies``."""
    return collapse_copies(note_lines.select(*_with_key(columns)), LINE_KEY)


def feed_entries(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ENTRY_COLUMNS) -> DataFrame:
    """Distinct lines of the feed, parsed, with ``copies`` and the chosen columns.

    ``columns`` may name any feed column and ``label``, ``note``, ``ordinal``;
    the key is always included.  Parsing is a narrow step, so it runs before
    the copies are collapsed and only the chosen columns are shuffled.
    """
    parsed = parse_entries(tables.note_lines(spark, tables_dir).select(*FEED_COLUMNS))
    return collapse_copies(parsed.select(*_with_key(columns)), LINE_KEY)


def _with_key(columns: Sequence[str]) -> list[str]:
    return [*LINE_KEY, *[c for c in columns if c not in LINE_KEY]]


# Reference SQL: the feed parsed, every delivered row kept.
PARSED_FEED_SQL = f"SELECT book_id, line_no, line, owner_id, written_at, {sql_entry_columns('line')} FROM note_lines"
# Reference SQL: distinct lines of the feed, parsed.
PARSED_DISTINCT_SQL = (
    f"SELECT book_id, line_no, line, owner_id, written_at, {sql_entry_columns('line')} "
    "FROM (SELECT DISTINCT * FROM note_lines)"
)


def parse_note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line with its ``label``, ``note`` and decoded ``ordinal``."""
    return parse_entries(tables.note_lines(spark, tables_dir).select(*FEED_COLUMNS)).select(*ENTRY_COLUMNS)


PARSE_ENTRIES_SQL = PARSED_FEED_SQL


def audit_notebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook: lines, unparsed, largest ordinal, missing, repeated, out of order."""
    entries = feed_entries(spark, tables_dir, ["ordinal"])
    return A.audit_sequences(entries, ["book_id"], weight="copies")


def audit_sql(source: str, key: str) -> str:
    """DuckDB audit over ``source`` (key, line_no, ordinal rows)."""
    return f"""
WITH p AS (SELECT {key} AS k, line_no, ordinal FROM ({source})),
pm AS (
  SELECT k, line_no, ordinal,
         max(ordinal) OVER (PARTITION BY k ORDER BY line_no
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p)
SELECT k AS {key},
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE ordinal IS NULL) AS BIGINT) AS n_unparsed,
       CAST(max(ordinal) AS INTEGER) AS max_ordinal,
       CAST(coalesce(max(ordinal), 0) - count(DISTINCT ordinal) AS BIGINT) AS n_missing,
       CAST(count(ordinal) - count(DISTINCT ordinal) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE ordinal < prior) AS BIGINT) AS n_out_of_order
FROM pm GROUP BY k"""


AUDIT_SEQUENCES_SQL = audit_sql(PARSED_FEED_SQL, "book_id")


def sequence_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook and run, a run starting at each 第一次 line: its first and last
    line and its own audit, every delivered row counted.

    A notebook whose labels restart every 99 lines is audited as a series of
    sequences rather than one with mostly repeated and misplaced entries.
    """
    entries = feed_entries(spark, tables_dir, ["ordinal"])
    return A.audit_runs(entries, ["book_id"], weight="copies")


SEQUENCE_RUN_AUDIT_SQL = f"""
WITH p AS (SELECT book_id, line_no, ordinal FROM ({PARSED_FEED_SQL})),
s AS (SELECT DISTINCT book_id, line_no, CASE WHEN ordinal = 1 THEN 1 ELSE 0 END AS st FROM p),
r AS (SELECT book_id, line_no,
             CAST(sum(st) OVER (PARTITION BY book_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run_no
      FROM s),
q AS (SELECT p.book_id, r.run_no, p.line_no, p.ordinal FROM p JOIN r USING (book_id, line_no)),
pm AS (SELECT *, max(ordinal) OVER (PARTITION BY book_id, run_no ORDER BY line_no
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM q)
SELECT book_id, run_no, CAST(min(line_no) AS INTEGER) AS first_line, CAST(max(line_no) AS INTEGER) AS last_line,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE ordinal IS NULL) AS BIGINT) AS n_unparsed,
       CAST(max(ordinal) AS INTEGER) AS max_ordinal,
       CAST(coalesce(max(ordinal), 0) - count(DISTINCT ordinal) AS BIGINT) AS n_missing,
       CAST(count(ordinal) - count(DISTINCT ordinal) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE ordinal < prior) AS BIGINT) AS n_out_of_order
FROM pm GROUP BY book_id, run_no"""


def lenient_audit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook audit over leniently decoded ordinals, every delivered row counted.

    A label such as 第3次, 第３次, 第贰次, 第两次 or 第三回 counts as its number, as
    ``normalize_labels`` decodes it; numbers below 1 and lines without a label
    count as unparsed.  Decoded numbers are not limited to 1..99, so the audit
    runs without the small-range lookup.
    """
    parsed = parse_entries(tables.note_lines(spark, tables_dir).select("book_id", "line_no", "line"))
    decoded = F.coalesce(F.col("ordinal"), lenient_ordinal(F.col("line")))
    rows = parsed.select("book_id", "line_no", F.when(decoded >= 1, decoded).alias("ordinal"))
    # The audit reads its rows in several branches; checkpointing the narrow
    # weighted rows (to the session's checkpoint folder) decodes each line once.
    weighted = A.weighted_lines(rows, ["book_id"]).checkpoint(eager=True)
    return A.audit_sequences(weighted, ["book_id"], weight="copies", bounded_ordinals=False)


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the feed delivered more than once: ``book_id, line_no, owner_id, copies``."""
    lines = distinct_lines(tables.note_lines(spark, tables_dir), ["owner_id"])
    return lines.where(F.col("copies") > 1).select("book_id", "line_no", "owner_id", F.col("copies").cast("bigint"))


REPEATED_DELIVERIES_SQL = """
SELECT book_id, line_no, any_value(owner_id) AS owner_id, CAST(count(*) AS BIGINT) AS copies
FROM note_lines GROUP BY book_id, line_no HAVING count(*) > 1"""


def notebook_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook: distinct lines, lines with a write time, first and last write,
    days with a write, and lines per such day, to spot stalled or bursty notebooks."""
    lines = distinct_lines(tables.note_lines(spark, tables_dir), ["written_at"])
    written = F.col("written_at")
    per_book = lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(written).alias("n_written"),
        F.min(written).alias("first_written"),
        F.max(written).alias("last_written"),
        F.countDistinct(F.to_date(written)).alias("active_days"),
    )
    per_day = F.when(F.col("active_days") > 0, F.col("n_written") / F.col("active_days"))
    return per_book.select(
        "book_id", "n_lines", "n_written", "first_written", "last_written", "active_days",
        per_day.cast("double").alias("lines_per_active_day"),
    )


NOTEBOOK_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT book_id, line_no, written_at FROM note_lines)
SELECT book_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(written_at) AS BIGINT) AS n_written,
       min(written_at) AS first_written, max(written_at) AS last_written,
       CAST(count(DISTINCT CAST(written_at AS DATE)) AS BIGINT) AS active_days,
       CASE WHEN count(DISTINCT CAST(written_at AS DATE)) > 0
            THEN CAST(count(written_at) AS DOUBLE) / count(DISTINCT CAST(written_at AS DATE)) END AS lines_per_active_day
FROM d GROUP BY book_id"""


def owner_label_habits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and label spelling (``canonical``, ``arabic``, ``fullwidth``,
    ``financial``, ``spaced``, ``hui``, ``no_ci``, ``chinese``): distinct lines and
    notebooks, to find owners or devices that write non-canonical labels.
    Lines with no label of the form 第...次 at all are left out."""
    parsed = parse_entries(tables.note_lines(spark, tables_dir).select(*LINE_KEY, "owner_id", "line"))
    variant = label_variant(F.col("line"), F.col("ordinal"))
    # The spelling is found before copies collapse, so no line text is shuffled.
    spelled = parsed.select(*LINE_KEY, "owner_id", variant.alias("variant")).where(F.col("variant").isNotNull())
    return collapse_copies(spelled, LINE_KEY).groupBy("owner_id", "variant").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("book_id").alias("n_books")
    )


def ordinal_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordinal: distinct lines carrying it and notebooks carrying it."""
    entries = feed_entries(spark, tables_dir, ["ordinal"]).where(F.col("ordinal").isNotNull())
    return ordinal_counts(entries)


def ordinal_counts(entries: DataFrame) -> DataFrame:
    """``ordinal, n_lines, n_books`` over distinct parsed lines."""
    return entries.groupBy("ordinal").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("book_id").alias("n_books")
    )


ORDINAL_HISTOGRAM_SQL = f"""
SELECT ordinal, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT book_id) AS BIGINT) AS n_books
FROM ({PARSED_DISTINCT_SQL}) WHERE ordinal IS NOT NULL GROUP BY ordinal"""


def owner_entry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: notebooks, lines, parsed lines, largest ordinal, first and last write."""
    entries = feed_entries(spark, tables_dir, ["owner_id", "written_at", "ordinal"])
    return entries.groupBy("owner_id").agg(
        F.countDistinct("book_id").alias("n_books"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("ordinal").alias("n_parsed"),
        F.max("ordinal").alias("max_ordinal"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


OWNER_ENTRY_STATS_SQL = f"""
SELECT owner_id, CAST(count(DISTINCT book_id) AS BIGINT) AS n_books, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(ordinal) AS BIGINT) AS n_parsed, max(ordinal) AS max_ordinal,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM ({PARSED_DISTINCT_SQL}) GROUP BY owner_id"""


def complete_notebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebooks whose entries run 1, 2, ..., n in line order with nothing else."""
    entries = feed_entries(spark, tables_dir, ["ordinal"])
    return A.complete_sequences(entries, ["book_id"])


COMPLETE_NOTEBOOKS_SQL = f"""
WITH p AS ({PARSED_DISTINCT_SQL}),
r AS (SELECT book_id, ordinal, row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS pos FROM p)
SELECT book_id, CAST(count(*) AS BIGINT) AS n_entries FROM r GROUP BY book_id
HAVING bool_and(ordinal IS NOT NULL AND ordinal = pos)"""


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First tokens that are not recognised labels, with rows (every delivery) and notebooks."""
    entries = feed_entries(spark, tables_dir, ["label", "ordinal"])
    unknown = entries.where(F.col("label").isNotNull() & F.col("ordinal").isNull())
    return unknown.groupBy("label").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.countDistinct("book_id").alias("n_books")
    )


LABEL_VARIANTS_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT book_id) AS BIGINT) AS n_books
FROM ({PARSED_FEED_SQL}) WHERE label IS NOT NULL AND ordinal IS NULL GROUP BY label"""


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line with its strict ``ordinal``, the leniently decoded
    ``normalized_ordinal`` and the ``variant`` of label spelling found."""
    entries = feed_entries(spark, tables_dir, ["line", "label", "ordinal"])
    lenient = lenient_ordinal(F.col("line"))
    return entries.select(
        "book_id",
        "line_no",
        "line",
        "label",
        "ordinal",
        F.coalesce(F.col("ordinal"), lenient).alias("normalized_ordinal"),
        label_variant(F.col("line"), F.col("ordinal")).alias("variant"),
    )


def top_notes(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent notes over distinct lines, ties by note in code-point order."""
    entries = feed_entries(spark, tables_dir, ["note"]).where(F.col("note").isNotNull())
    counts = entries.groupBy("note").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("book_id").alias("n_books")
    )
    top = counts.orderBy(F.col("n_lines").desc(), F.col("note").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("note").asc()))
    return top.select(rank.cast("int").alias("rank"), "note", "n_lines", "n_books")


TOP_NOTES_SQL = f"""
WITH c AS (SELECT note, count(*) AS n_lines, count(DISTINCT book_id) AS n_books
           FROM ({PARSED_DISTINCT_SQL}) WHERE note IS NOT NULL GROUP BY note)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, note ASC) AS INTEGER) AS rank, note,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(n_books AS BIGINT) AS n_books
FROM c ORDER BY n_lines DESC, note ASC LIMIT 100"""


def daily_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day of writing: parsed entries, notebooks and owners."""
    entries = feed_entries(spark, tables_dir, ["owner_id", "written_at", "ordinal"])
    kept = entries.where(F.col("ordinal").isNotNull() & F.col("written_at").isNotNull())
    return kept.groupBy(F.to_date("written_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("book_id").alias("n_books"),
        F.countDistinct("owner_id").alias("n_owners"),
    )


DAILY_ENTRY_COUNTS_SQL = f"""
SELECT CAST(written_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT book_id) AS BIGINT) AS n_books, CAST(count(DISTINCT owner_id) AS BIGINT) AS n_owners
FROM ({PARSED_DISTINCT_SQL}) WHERE ordinal IS NOT NULL AND written_at IS NOT NULL
GROUP BY CAST(written_at AS DATE)"""


def backdated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written before some earlier-numbered line of their notebook, with ``prior_max``."""
    lines = distinct_lines(tables.note_lines(spark, tables_dir), ["owner_id", "written_at"])
    return backdated(lines, ["book_id"]).select("book_id", "line_no", "owner_id", "written_at", "prior_max")


BACKDATED_LINES_SQL = """
WITH d AS (SELECT DISTINCT book_id, line_no, owner_id, written_at FROM note_lines WHERE written_at IS NOT NULL),
w AS (SELECT *, max(written_at) OVER (PARTITION BY book_id ORDER BY line_no
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT book_id, line_no, owner_id, written_at, prior_max FROM w WHERE written_at < prior_max"""


def owner_writing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's writing sessions, split where 30 minutes pass without a line."""
    lines = distinct_lines(tables.note_lines(spark, tables_dir), ["owner_id", "written_at"])
    return writing_sessions(lines, "owner_id", "written_at", 30 * 60, "book_id", "n_books")


OWNER_WRITING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT book_id, line_no, owner_id, written_at FROM note_lines WHERE written_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(written_at) OVER (PARTITION BY owner_id ORDER BY written_at) IS NULL
                       OR written_at - lag(written_at) OVER (PARTITION BY owner_id ORDER BY written_at) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM d),
n AS (SELECT *, sum(s) OVER (PARTITION BY owner_id ORDER BY written_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT owner_id, min(written_at) AS session_start, max(written_at) AS session_end,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT book_id) AS BIGINT) AS n_books
FROM n GROUP BY owner_id, sid"""


# Owner folder in a vault path: 'vault/', the owner id in canonical decimal, '/'.
VAULT_OWNER_PATTERN = r"^vault/(0|-?[1-9][0-9]*)/"


def owner_source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: notebooks in the feed, notebook exports, and files in the vault."""
    feed = tables.note_lines(spark, tables_dir).select("owner_id", "book_id").distinct()
    exports = tables.notebooks(spark, tables_dir).select("owner_id", "notebook_id").distinct()
    files = tables.note_files(spark, tables_dir).select(
        F.expr(f"try_cast(nullif(regexp_extract(path, '{VAULT_OWNER_PATTERN}', 1), '') AS BIGINT)").alias("owner_id")
    )
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (
        feed.select("owner_id", one.alias("b"), zero.alias("e"), zero.alias("f"))
        .unionByName(exports.select("owner_id", zero.alias("b"), one.alias("e"), zero.alias("f")))
        .unionByName(files.where(F.col("owner_id").isNotNull()).select("owner_id", zero.alias("b"), zero.alias("e"), one.alias("f")))
    )
    return parts.groupBy("owner_id").agg(
        F.sum("b").alias("n_feed_books"), F.sum("e").alias("n_exports"), F.sum("f").alias("n_files")
    )


OWNER_SOURCE_SUMMARY_SQL = f"""
WITH f AS (SELECT owner_id, count(DISTINCT book_id) AS n FROM note_lines GROUP BY owner_id),
e AS (SELECT owner_id, count(DISTINCT notebook_id) AS n FROM notebooks GROUP BY owner_id),
v AS (SELECT TRY_CAST(regexp_extract(path, '{VAULT_OWNER_PATTERN}', 1) AS BIGINT) AS owner_id, count(*) AS n
      FROM note_files WHERE regexp_matches(path, '{VAULT_OWNER_PATTERN}') GROUP BY 1),
o AS (SELECT owner_id FROM f UNION SELECT owner_id FROM e UNION SELECT owner_id FROM v WHERE owner_id IS NOT NULL)
SELECT o.owner_id, CAST(coalesce(f.n, 0) AS BIGINT) AS n_feed_books, CAST(coalesce(e.n, 0) AS BIGINT) AS n_exports,
       CAST(coalesce(v.n, 0) AS BIGINT) AS n_files
FROM o LEFT JOIN f USING (owner_id) LEFT JOIN e USING (owner_id) LEFT JOIN v USING (owner_id)"""


def search_notes(spark: SparkSession, tables_dir: str, phrase: str = "CAFÉ") -> DataFrame:
    """Distinct lines whose note contains ``phrase``, ignoring case, width and composition."""
    if not phrase:
        raise ValueError("phrase must be a non-empty string")
    entries = feed_entries(spark, tables_dir, ["owner_id", "ordinal", "note"])
    return entries.where(contains_folded(F.col("note"), phrase)).select(
        "book_id", "line_no", "owner_id", "ordinal", "note"
    )


def missing_notebook_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook, each ordinal between 1 and its largest that no line carries."""
    entries = feed_entries(spark, tables_dir, ["ordinal"])
    return A.missing_ordinals(entries, ["book_id"])


MISSING_ORDINALS_SQL = f"""
WITH p AS ({PARSED_FEED_SQL}), m AS (SELECT book_id, max(ordinal) AS mx FROM p GROUP BY book_id HAVING max(ordinal) IS NOT NULL),
s AS (SELECT book_id, CAST(unnest(range(1, mx + 1)) AS INTEGER) AS ordinal FROM m)
SELECT book_id, ordinal FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.book_id = s.book_id AND p.ordinal = s.ordinal)"""


def repeated_notebook_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose ordinal is carried by more than one row of their notebook."""
    lines = feed_entries(spark, tables_dir, ["ordinal", "note"])
    return A.repeated_ordinals(lines, ["book_id"]).select(
        "book_id", "line_no", "ordinal", "note", "copies", "rows_with_ordinal"
    )


REPEATED_ORDINALS_SQL = f"""
WITH p AS ({PARSED_FEED_SQL}),
l AS (SELECT book_id, line_no, any_value(ordinal) AS ordinal, any_value(note) AS note, count(*) AS copies
      FROM p GROUP BY book_id, line_no),
c AS (SELECT book_id, ordinal, count(*) AS n FROM p WHERE ordinal IS NOT NULL GROUP BY book_id, ordinal HAVING count(*) > 1)
SELECT l.book_id, l.line_no, l.ordinal, l.note, CAST(l.copies AS BIGINT) AS copies, CAST(c.n AS BIGINT) AS rows_with_ordinal
FROM l JOIN c ON l.book_id = c.book_id AND l.ordinal = c.ordinal"""


def out_of_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose ordinal is below the largest ordinal on an earlier line, with ``prior_max``."""
    lines = feed_entries(spark, tables_dir, ["ordinal", "note"])
    return A.out_of_order_lines(lines, ["book_id"]).select(
        "book_id", "line_no", "ordinal", "note", F.col("prior_max").cast("int").alias("prior_max"), "copies"
    )


OUT_OF_ORDER_ENTRIES_SQL = f"""
WITH l AS (SELECT book_id, line_no, any_value(ordinal) AS ordinal, any_value(note) AS note, count(*) AS copies
           FROM ({PARSED_FEED_SQL}) GROUP BY book_id, line_no),
w AS (SELECT *, max(ordinal) OVER (PARTITION BY book_id ORDER BY line_no
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM l)
SELECT book_id, line_no, ordinal, note, CAST(prior_max AS INTEGER) AS prior_max, CAST(copies AS BIGINT) AS copies
FROM w WHERE ordinal < prior_max"""


def unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines without a recognised ordinal, for review."""
    entries = feed_entries(spark, tables_dir, ["line", "label", "ordinal"]).where(F.col("ordinal").isNull())
    return entries.select("book_id", "line_no", "line", "label", "copies")


UNPARSED_LINES_SQL = f"""
SELECT book_id, line_no, any_value(line) AS line, any_value(label) AS label, CAST(count(*) AS BIGINT) AS copies
FROM ({PARSED_FEED_SQL}) WHERE ordinal IS NULL GROUP BY book_id, line_no"""


def first_three_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notebook, the lines noted the first, second and third time."""
    entries = first_times(feed_entries(spark, tables_dir, ["owner_id", "written_at", "ordinal", "note"]), 3)
    return entries.select("book_id", "line_no", "ordinal", "note", "owner_id", "written_at", "copies")


FIRST_THREE_TIMES_SQL = f"""
SELECT book_id, line_no, any_value(ordinal) AS ordinal, any_value(note) AS note, any_value(owner_id) AS owner_id,
       any_value(written_at) AS written_at, CAST(count(*) AS BIGINT) AS copies
FROM ({PARSED_FEED_SQL}) WHERE ordinal BETWEEN 1 AND 3 GROUP BY book_id, line_no"""


def note_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per ordinal: exact note count and approximate median, 90th and 99th percentile length.

    ``percentile_approx`` merges fixed-size sketches map-side, so an ordinal
    carried by most rows still aggregates in parallel; rank error is at most
    1/accuracy of the count.
    """
    entries = feed_entries(spark, tables_dir, ["ordinal", "note"]).where(F.col("ordinal").isNotNull() & F.col("note").isNotNull())
    q = F.percentile_approx(F.length("note"), [0.5, 0.9, 0.99], accuracy)
    return entries.groupBy("ordinal").agg(F.count(F.lit(1)).alias("n_notes"), q.alias("_q")).select(
        "ordinal", "n_notes",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def distinct_notes_per_owner(spark: SparkSession, tables_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Per owner: exact count of lines with a note and a HyperLogLog estimate of distinct notes.

    A sketch grows with its owner's notes up to ``2 ** lg_buckets`` buckets; with 14 its
    standard error is below 1%.
    """
    entries = feed_entries(spark, tables_dir, ["owner_id", "note"]).where(F.col("note").isNotNull())
    per_owner = entries.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.hll_sketch_estimate(F.hll_sketch_agg("note", lg_buckets)).alias("_approx")
    )
    return per_owner.select("owner_id", "n_lines", F.least("_approx", "n_lines").cast("bigint").alias("approx_distinct"))
