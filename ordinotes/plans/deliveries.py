"""Jobs over a feed with arrival times, where corrections of a line arrive as further revisions.

Deliveries come late, out of order and more than once.  A version is one revision of a line;
its first delivery (the earliest, then the one with the smallest id) tells its content.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinotes.operators.timeline import exact_quantiles, prior_max_blocked
from ordinotes.plans.loads import BUCKET, BUCKETS, line_bucket, read_folder, touched_buckets
from ordinotes.sources import tables

VERSION_KEY = ["book_id", "line_no", "revision"]
HISTORY_SCHEMA = (
    "book_id bigint, line_no int, revision int, "
    "first struct<arrived_at: timestamp_ntz, delivery_id: bigint, line: string, owner_id: bigint, written_at: timestamp_ntz>, "
    "deliveries array<bigint>, current_from timestamp_ntz, current_to timestamp_ntz"
)


def first_deliveries(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """One row per version: its key, ``columns`` and ``arrived_at`` of its first delivery, and ``n_deliveries``."""
    first = F.min(F.struct("arrived_at", "delivery_id", *columns)).alias("_first")
    versions = deliveries.groupBy(*VERSION_KEY).agg(first, F.count(F.lit(1)).alias("n_deliveries"))
    return versions.select(*VERSION_KEY, *[f"_first.{c}" for c in columns], "_first.arrived_at", "n_deliveries")


def delivery_delays(spark: SparkSession, tables_dir: str, late_after: int = 86_400) -> DataFrame:
    """Per owner: how long lines take from writing to arrival, and how many take ``late_after`` seconds or more.

    The quantiles are exact.
    """
    deliveries = tables.read_table(spark, tables_dir, tables.LINE_DELIVERIES)
    delay = F.expr("timestampdiff(MICROSECOND, written_at, arrived_at)")
    versions = first_deliveries(deliveries, ["owner_id", "written_at"]).select("owner_id", delay.alias("_us"))
    owners = versions.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        (F.count(F.lit(1)) - F.count("_us")).alias("n_undated"),
        F.count_if(F.col("_us") >= late_after * 1_000_000).alias("n_late"),
        (F.max("_us") / 1_000_000).alias("max_delay"),
    )
    quantiles = exact_quantiles(versions, "owner_id", "_us", {"_median": 50, "_p99": 99})
    return owners.join(quantiles, "owner_id", "left").select(
        "owner_id", "n_versions", "n_undated", "n_late",
        (F.col("_median") / 1_000_000).alias("median_delay"), (F.col("_p99") / 1_000_000).alias("p99_delay"), "max_delay",
    )


def with_periods(versions: DataFrame) -> DataFrame:
    """Add ``current_from`` and ``current_to``, the time in which each version was its line's highest revision."""
    higher = Window.partitionBy("book_id", "line_no").orderBy("revision").rowsBetween(1, Window.unboundedFollowing)
    replaced = versions.withColumn("_to", F.min("arrived_at").over(higher))
    current = F.col("_to").isNull() | (F.col("_to") > F.col("arrived_at"))
    periods = {"current_from": F.when(current, F.col("arrived_at")), "current_to": F.when(current, F.col("_to"))}
    return replaced.withColumns(periods).drop("_to")


def month_starts(first: str = "2025-02-01", last: str = "2026-09-01") -> list[datetime]:
    """Midnight on the first day of each month from ``first`` to ``last``."""
    start, end = datetime.fromisoformat(first), datetime.fromisoformat(last)
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [datetime(m // 12, m % 12 + 1, 1) for m in months]


def notebook_state_as_of(spark: SparkSession, tables_dir: str, moments: Sequence[datetime] | None = None) -> DataFrame:
    """What every line said at each of ``moments``, by default each month's start, from what had arrived by then.

    A version that was current from one time to another appears at the moments in between, so each
    version is read once however many moments there are, and only rows of the result are made.
    Deliveries after the last moment are not read.
    """
    moments = sorted(set(month_starts() if moments is None else moments))
    deliveries = tables.read_table(spark, tables_dir, tables.LINE_DELIVERIES)
    literals = F.array(*[F.lit(m.isoformat(" ")).cast("timestamp_ntz") for m in moments]).cast("array<timestamp_ntz>")
    seen = deliveries.where(F.col("arrived_at") <= literals[len(moments) - 1]) if moments else deliveries.where(F.lit(False))
    versions = with_periods(first_deliveries(seen, ["line", "owner_id", "written_at"])).where("current_from IS NOT NULL")
    shown = F.filter(literals, lambda m: (m >= F.col("current_from")) & (F.col("current_to").isNull() | (m < F.col("current_to"))))
    return versions.select(F.explode(shown).alias("as_of"), *VERSION_KEY, "line", "owner_id", "written_at", "arrived_at")


def redelivery_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of line numbers to request again: never arrived, or lost their text in the highest revision.

    Lines that need nothing part the runs.  Every other line, and the next good one, belongs to the
    last good line before it; the good lines are looked up in blocks, so no task sorts a whole notebook.
    """
    deliveries = tables.read_table(spark, tables_dir, tables.LINE_DELIVERIES).where("line_no >= 1")
    text = F.struct("revision", F.col("line").isNotNull().alias("good"))
    lines = deliveries.groupBy("book_id", "line_no").agg(F.max(text).alias("_text"))
    good = F.when(F.col("_text.good"), F.col("line_no"))
    lines = prior_max_blocked(lines.select("book_id", "line_no", good.alias("_good")), ["book_id"], "line_no", "_good", "_good_before")
    runs = lines.groupBy("book_id", F.coalesce("_good_before", F.lit(0)).alias("_good_before")).agg(
        F.coalesce(F.max("_good") - 1, F.max("line_no")).alias("last_line"), F.count_if(F.col("_good").isNull()).alias("n_lost")
    )
    first = (F.col("_good_before") + 1).cast("int")
    length = F.col("last_line") - F.col("_good_before")
    return runs.where(length > 0).select(
        "book_id", first.alias("first_line"), "last_line", (length - F.col("n_lost")).cast("bigint").alias("n_never_arrived"), "n_lost"
    )


class LineHistory:
    """Every version of every line, with the time in which it was current, kept in a stored table.

    The table is dealt into buckets of neighbouring lines.  A merge reads the buckets that its batch
    touches, merges the batch into them and writes them anew to ``<folder>/history/load=<n>``.  The load counts
    once ``<folder>/loads/load=<n>`` lists its buckets; one that stopped before is written over.  Readers take
    each bucket from the last load that has it.  Versions remember their deliveries, so neither the order
    or split of batches nor loading one again changes the history.  The number of ``buckets`` stays as it was
    when the table was first written.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bucket = line_bucket(buckets).alias(BUCKET)

    def _buckets(self) -> dict[int, int]:
        """The last load of each bucket."""
        loads = read_folder(self.spark, f"{self.folder}/loads")
        return {} if loads is None else dict(loads.groupBy(BUCKET).agg(F.max("load")).collect())

    def _read(self, buckets: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.folder}/history/load={load}/{BUCKET}={bucket}" for bucket, load in buckets.items()]
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths) if paths else None

    def merge(self, deliveries: DataFrame) -> None:
        """Merge a batch of deliveries into the history."""
        first = F.min(F.struct("arrived_at", "delivery_id", "line", "owner_id", "written_at")).alias("first")
        fresh = deliveries.groupBy(*VERSION_KEY).agg(first, F.collect_set("delivery_id").alias("deliveries"))
        loads = self._buckets()
        touched = touched_buckets(deliveries.select(self.bucket))
        if not touched:
            return
        held = self._read({bucket: loads[bucket] for bucket in touched if bucket in loads})
        if held is not None:
            both = fresh.union(held.select(*VERSION_KEY, "first", "deliveries"))
            all_of_them = F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries")
            fresh = both.groupBy(*VERSION_KEY).agg(F.min("first").alias("first"), all_of_them)
        merged = with_periods(fresh.withColumn("arrived_at", F.col("first.arrived_at"))).drop("arrived_at")
        number = max(loads.values(), default=0) + 1
        rows = merged.withColumn(BUCKET, self.bucket).repartition(BUCKET)
        rows.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.folder}/history/load={number}")
        listed = self.spark.createDataFrame([(bucket,) for bucket in touched], f"{BUCKET} int").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.folder}/loads/load={number}")

    def versions(self) -> DataFrame | None:
        """One row per version; None before the first batch.

        A version is current from its arrival until a higher revision arrives.  One that arrives
        after, or together with, a higher revision never was: both times are NULL.
        """
        held = self._read(self._buckets())
        if held is None:
            return None
        return held.select(
            *VERSION_KEY, "first.line", "first.owner_id", "first.written_at", "first.arrived_at",
            F.size("deliveries").cast("bigint").alias("n_deliveries"), "current_from", "current_to",
        )


# Reference SQL: the first delivery of each version.
FIRST_DELIVERIES_SQL = """
SELECT *, count(*) OVER (PARTITION BY book_id, line_no, revision) AS n_deliveries
FROM (SELECT DISTINCT * FROM line_deliveries)
QUALIFY row_number() OVER (PARTITION BY book_id, line_no, revision ORDER BY arrived_at, delivery_id) = 1"""

DELIVERY_DELAYS_SQL = f"""
WITH d AS (SELECT owner_id, date_diff('microsecond', written_at, arrived_at) / 1000000.0 AS delay FROM ({FIRST_DELIVERIES_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY delay NULLS LAST) AS place,
             count(delay) OVER (PARTITION BY owner_id) AS n FROM d)
SELECT owner_id, count(*) AS n_versions, count(*) - count(delay) AS n_undated,
       CAST(count(*) FILTER (delay >= 86400) AS BIGINT) AS n_late,
       CAST(max(delay) FILTER (place = (n * 50 + 99) // 100) AS DOUBLE) AS median_delay,
       CAST(max(delay) FILTER (place = (n * 99 + 99) // 100) AS DOUBLE) AS p99_delay,
       CAST(max(delay) AS DOUBLE) AS max_delay
FROM r GROUP BY owner_id"""

LINE_HISTORY_SQL = f"""
WITH v AS (SELECT *, min(arrived_at) OVER (PARTITION BY book_id, line_no ORDER BY revision
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced FROM ({FIRST_DELIVERIES_SQL}))
SELECT book_id, line_no, revision, line, owner_id, written_at, arrived_at, n_deliveries,
       CASE WHEN replaced IS NULL OR replaced > arrived_at THEN arrived_at END AS current_from,
       CASE WHEN replaced > arrived_at THEN replaced END AS current_to
FROM v"""


# Reference SQL: for each month's start, the highest revision of each line that had arrived.
STATE_AS_OF_SQL = f"""
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS as_of)
SELECT as_of, book_id, line_no, revision, line, owner_id, written_at, arrived_at
FROM m JOIN ({FIRST_DELIVERIES_SQL}) ON arrived_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, book_id, line_no ORDER BY revision DESC) = 1"""

# Reference SQL: every line number of a notebook, and the runs of those without text.
REDELIVERY_REQUESTS_SQL = """
WITH h AS (SELECT book_id, line_no, bool_and(line IS NULL) AS lost
           FROM (SELECT *, max(revision) OVER (PARTITION BY book_id, line_no) AS top FROM line_deliveries WHERE line_no >= 1)
           WHERE revision = top GROUP BY ALL),
a AS (SELECT book_id, unnest(generate_series(1, max(line_no))) AS line_no FROM h GROUP BY book_id),
n AS (SELECT book_id, line_no, lost, line_no - row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS run
      FROM a LEFT JOIN h USING (book_id, line_no) WHERE coalesce(lost, true))
SELECT book_id, CAST(min(line_no) AS INTEGER) AS first_line, CAST(max(line_no) AS INTEGER) AS last_line,
       count(*) - count(lost) AS n_never_arrived, count(lost) AS n_lost
FROM n GROUP BY book_id, run"""
