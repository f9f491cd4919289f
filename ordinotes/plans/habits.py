"""Reports on how owners write: subtotals of entries, waits between entries, retention, and who writes together."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinotes.operators.timeline import exact_quantiles
from ordinotes.plans.feed import PARSED_DISTINCT_SQL, distinct_lines, feed_entries
from ordinotes.sources import tables

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def entry_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered entries and their notebooks by owner, month of writing and ordinal, with every subtotal.

    ``all_owners``, ``all_months`` and ``all_ordinals`` say which columns a row sums over.  Entries are
    first counted per notebook.  Each level sums these counts for itself, per notebook and then over the notebooks.
    That counts each notebook once, and a task holds notebooks of one level, never those of a whole total.
    """
    month = F.trunc("written_at", "month").alias("month")
    entries = feed_entries(spark, tables_dir, ["owner_id", "written_at", "ordinal"]).where("ordinal IS NOT NULL")
    counts = entries.groupBy("owner_id", month, "ordinal", "book_id").agg(F.count(F.lit(1)).alias("n"))
    by = {"owner_id": "all_owners", "month": "all_months", "ordinal": "all_ordinals"}

    def totals(summed: tuple[bool, ...]) -> DataFrame:
        told = [c for c, over in zip(by, summed) if not over]
        books = counts.groupBy(*told, "book_id").agg(F.sum("n").alias("n")) if any(summed) else counts
        levels = [F.lit(over).alias(name) for name, over in zip(by.values(), summed)]
        values = [F.col(c) if c in told else F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in by]
        return books.groupBy(*levels, *values).agg(F.sum("n").alias("n_entries"), F.count(F.lit(1)).alias("n_books"))

    return reduce(DataFrame.unionByName, map(totals, product((False, True), repeat=len(by))))


ENTRY_SUBTOTALS_SQL = f"""
SELECT grouping(owner_id) = 1 AS all_owners, grouping(month) = 1 AS all_months, grouping(ordinal) = 1 AS all_ordinals,
       owner_id, month, ordinal, count(*) AS n_entries, count(DISTINCT book_id) AS n_books
FROM (SELECT *, CAST(date_trunc('month', written_at) AS DATE) AS month FROM ({PARSED_DISTINCT_SQL}) WHERE ordinal IS NOT NULL)
GROUP BY CUBE (owner_id, month, ordinal)"""


def time_to_next_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordinal: how long notebooks take from it to the next one, with exact median and 90th percentile in seconds.

    An ordinal's time is its earliest one in the notebook; a wait is negative if the next ordinal was written first.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, written_at)")
    entries = feed_entries(spark, tables_dir, ["written_at", "ordinal"]).where("ordinal IS NOT NULL AND written_at IS NOT NULL")
    times = entries.groupBy("book_id", "ordinal").agg(F.min(micros).alias("_us"))
    # A notebook has at most one row per ordinal here.
    book = Window.partitionBy("book_id").orderBy("ordinal")
    following = F.when(F.lead("ordinal").over(book) == F.col("ordinal") + 1, F.lead("_us").over(book))
    waits = times.select("ordinal", (following - F.col("_us")).alias("_wait")).where("_wait IS NOT NULL")
    counts = waits.groupBy("ordinal").agg(F.count(F.lit(1)).alias("n_books"), F.count_if(F.col("_wait") < 0).alias("n_negative"))
    quantiles = exact_quantiles(waits, "ordinal", "_wait", {"median_wait": 50, "p90_wait": 90})
    seconds = [(F.col(c) / 1_000_000).alias(c) for c in ("median_wait", "p90_wait")]
    return counts.join(quantiles, "ordinal").select("ordinal", "n_books", "n_negative", *seconds)


TIME_TO_NEXT_ENTRY_SQL = f"""
WITH t AS (SELECT book_id, ordinal, min(written_at) AS at FROM ({PARSED_DISTINCT_SQL})
           WHERE ordinal IS NOT NULL AND written_at IS NOT NULL GROUP BY ALL),
w AS (SELECT a.ordinal, date_diff('microsecond', a.at, b.at) / 1000000.0 AS wait
      FROM t AS a JOIN t AS b ON b.book_id = a.book_id AND b.ordinal = a.ordinal + 1),
r AS (SELECT *, row_number() OVER (PARTITION BY ordinal ORDER BY wait) AS place, count(*) OVER (PARTITION BY ordinal) AS n FROM w)
SELECT ordinal, count(*) AS n_books, CAST(count(*) FILTER (wait < 0) AS BIGINT) AS n_negative,
       CAST(max(wait) FILTER (place = (n * 50 + 99) // 100) AS DOUBLE) AS median_wait,
       CAST(max(wait) FILTER (place = (n * 90 + 99) // 100) AS DOUBLE) AS p90_wait
FROM r GROUP BY ordinal"""


def owner_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many owners still write in each month after the one in which they began.

    Owners are grouped by their first month; months in which none of a group wrote are included, up to
    the latest month with any line.
    """
    number = (F.year("written_at") * 12 + F.month("written_at") - 1).alias("_month")
    months = tables.note_lines(spark, tables_dir).where("written_at IS NOT NULL").select("owner_id", number).distinct()
    began = months.groupBy("owner_id").agg(F.min("_month").alias("_began"))
    active = months.join(began, "owner_id").groupBy("_began", "_month").agg(F.count(F.lit(1)).alias("_active"))
    # At most one row per pair of months from here on.
    last = F.max("_month").over(Window.partitionBy(F.lit(1)))
    cohorts = active.withColumn("_last", last).where("_began = _month").select(
        "_began", F.col("_active").alias("n_owners"), F.explode(F.sequence("_began", "_last")).alias("_month")
    )
    cohort = F.make_date(F.floor(F.col("_began") / 12).cast("int"), F.col("_began") % 12 + 1, F.lit(1))
    n_active = F.coalesce("_active", F.lit(0))
    return cohorts.join(active, ["_began", "_month"], "left").select(
        cohort.alias("cohort"), (F.col("_month") - F.col("_began")).alias("months_after"), "n_owners",
        n_active.alias("n_active"), (n_active / F.col("n_owners")).alias("share_active"),
    )


OWNER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT owner_id, CAST(date_trunc('month', written_at) AS DATE) AS month FROM note_lines WHERE written_at IS NOT NULL),
c AS (SELECT owner_id, min(month) AS cohort FROM m GROUP BY owner_id),
g AS (SELECT cohort, count(*) AS n_owners, unnest(generate_series(cohort, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month
      FROM c GROUP BY cohort)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_after, any_value(n_owners) AS n_owners,
       count(m.owner_id) AS n_active, count(m.owner_id) / any_value(n_owners) AS share_active
FROM g LEFT JOIN (m JOIN c USING (owner_id)) ON c.cohort = g.cohort AND m.month = g.month GROUP BY g.cohort, g.month"""


def written_together(lines: DataFrame, within: int) -> DataFrame:
    """Pairs of owners with lines in the same ``book_id`` at most ``within`` seconds apart.

    Takes one row per line with ``book_id, owner_id, written_at``.  Time is cut into slots of that length.  Lines
    of one slot are always close enough.  In the slots beside it, another owner's last line before and first
    line after decide.  So a line meets one row for each owner near it, never that owner's lines.

    Rows are dealt by notebook and slot into all of the session's shuffle partitions.  Left to adaptive
    execution, these narrow rows would be merged into a few tasks with large hash tables.
    """
    if within < 1:
        raise ValueError("within must be at least one second")
    limit = within * 1_000_000
    micros = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, written_at)")
    timed = lines.where("written_at IS NOT NULL").select("book_id", "owner_id", "written_at", micros.alias("_us"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = timed.withColumn("_slot", F.floor(F.col("_us") / limit)).repartition(parts, "book_id", "_slot")
    ends = timed.groupBy("book_id", "_slot", "owner_id").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    shifted = ends.select("book_id", F.col("owner_id").alias("_other"), "_slot", "_first", "_last", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_to"))
    shifted = shifted.withColumn("_slot", F.col("_slot") + F.col("_to")).repartition(parts, "book_id", "_slot")
    near = shifted.groupBy("book_id", "_slot", "_other").agg(
        F.max(F.when(F.col("_to") == 1, F.col("_last"))).alias("_before"),
        F.min(F.when(F.col("_to") == -1, F.col("_first"))).alias("_after"),
        F.max(F.col("_to") == 0).alias("_here"),
    )
    us = F.col("_us")
    # An owner without a line in the slot before or after gives NULL, which is not true.
    close = F.col("_here") | (us - F.col("_before") <= limit) | (F.col("_after") - us <= limit)
    met = timed.join(near, ["book_id", "_slot"]).where((F.col("owner_id") != F.col("_other")) & close)
    smaller = F.col("owner_id") < F.col("_other")
    return met.groupBy("book_id", F.least("owner_id", "_other").alias("owner_a"), F.greatest("owner_id", "_other").alias("owner_b")).agg(
        F.count_if(smaller).alias("lines_a"), F.count_if(~smaller).alias("lines_b"),
        F.min("written_at").alias("first_together"), F.max("written_at").alias("last_together"),
    )


def owners_writing_together(spark: SparkSession, tables_dir: str, within: int = 30 * 60) -> DataFrame:
    """Pairs of owners who write in the same notebook at most ``within`` seconds apart, with their lines written so."""
    lines = distinct_lines(tables.note_lines(spark, tables_dir), ["owner_id", "written_at"])
    return written_together(lines, within)


OWNERS_WRITING_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT book_id, line_no, owner_id, written_at FROM note_lines WHERE written_at IS NOT NULL),
p AS (SELECT a.*, b.owner_id AS other FROM d AS a JOIN d AS b ON a.book_id = b.book_id AND a.owner_id <> b.owner_id
      AND b.written_at BETWEEN a.written_at - INTERVAL 30 MINUTE AND a.written_at + INTERVAL 30 MINUTE),
u AS (SELECT DISTINCT * FROM p)
SELECT book_id, least(owner_id, other) AS owner_a, greatest(owner_id, other) AS owner_b,
       count(*) FILTER (owner_id < other) AS lines_a, count(*) FILTER (owner_id > other) AS lines_b,
       min(written_at) AS first_together, max(written_at) AS last_together
FROM u GROUP BY ALL"""
