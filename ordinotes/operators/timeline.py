"""Order-dependent operators over written times: backdating and writing sessions.

Both avoid windows that hold a whole notebook or owner in one task.

* ``prior_max_blocked`` computes "largest value on an earlier position" in two
  levels: a window inside fixed-size blocks of positions, plus the running max
  over the per-block maxima, which is a table with one row per block.
* ``running_sum_blocked`` uses the same two levels for a running sum.
* ``writing_sessions`` buckets times into slots as wide as the session gap.
  Two rows in one slot are always in one session, and a slot followed by an
  empty slot always ends one, so sessions can be found on the per-slot table
  (its size is bounded by the time span, not by the number of rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1024


def prior_max_blocked(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    out: str = "prior_max",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same key with a smaller ``position``.

    Positions must be integral.  Rows with equal position do not see each
    other; NULL values are ignored.  The block maxima come from a window over
    the same partitioning as the in-block maximum, so every later branch
    grows from one shuffle, which Spark reuses rather than recomputing its
    input.
    """
    keys = list(keys)
    blk = "_block"
    b = df.withColumn(blk, F.floor(F.col(position) / block_size))
    part = Window.partitionBy(*keys, blk)
    inner = part.orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_block", F.max(value).over(inner)).withColumn("_block_max", F.max(value).over(part))
    blocks = b.select(*keys, blk, "_block_max").distinct()
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, blk, F.max("_block_max").over(earlier).alias("_before"))
    joined = b.join(blocks, [*keys, blk], "inner")
    return joined.withColumn(out, F.greatest("_before", "_in_block")).drop(blk, "_in_block", "_block_max", "_before")


def running_sum_blocked(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    out: str = "running_sum",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over rows of the same key at this position or before.

    The same two levels as ``prior_max_blocked``: a running sum inside blocks of
    ``block_size`` positions, plus the sum of all earlier blocks, taken from a
    table with one row per block.  Positions must be integral.
    """
    keys = list(keys)
    blk = "_block"
    b = df.withColumn(blk, F.floor(F.col(position) / block_size))
    inner = Window.partitionBy(*keys, blk).orderBy(position).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in_block", F.sum(value).over(inner))
    blocks = b.groupBy(*keys, blk).agg(F.sum(value).alias("_block_sum"))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, blk, F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_before"))
    joined = b.join(blocks, [*keys, blk], "inner")
    return joined.withColumn(out, F.col("_before") + F.col("_in_block")).drop(blk, "_in_block", "_before")


def exact_quantiles(df: DataFrame, key: str, micros: str, percents: dict[str, int]) -> DataFrame:
    """Per ``key``, the value of ``micros`` at each percentage of its sorted values, rounded up: ``key`` and one column each.

    Values are first counted per second, which shows the second that holds a quantile and its place there, so
    only the values of one second are ever sorted together.  NULL values do not count.
    """
    timed = df.where(F.col(micros).isNotNull()).select(key, F.col(micros).alias("_us"), F.floor(F.col(micros) / 1_000_000).alias("_slot"))
    slots = timed.groupBy(key, "_slot").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(key)
    upto = F.sum("_n").over(whole.orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = slots.select(key, "_slot", "_n", upto.alias("_upto"), F.sum("_n").over(whole).alias("_all"))
    place = {name: F.ceil(F.col("_all") * percent / 100) - F.col("_upto") + F.col("_n") for name, percent in percents.items()}
    places = ranked.select(key, "_slot", *[F.when(p.between(1, F.col("_n")), p).alias(f"_at{name}") for name, p in place.items()])
    places = places.where(F.coalesce(*[F.col(f"_at{name}") for name in percents]).isNotNull())
    number = F.row_number().over(Window.partitionBy(key, "_slot").orderBy("_us"))
    near = timed.join(places, [key, "_slot"]).withColumn("_number", number)
    return near.groupBy(key).agg(*[F.max(F.when(F.col("_number") == F.col(f"_at{name}"), F.col("_us"))).alias(name) for name in percents])


def backdated(df: DataFrame, keys: Sequence[str], position: str = "line_no", ts: str = "written_at") -> DataFrame:
    """Rows written strictly earlier than some row at a smaller position, with ``prior_max``."""
    timed = df.where(F.col(ts).isNotNull())
    with_prior = prior_max_blocked(timed, keys, position, ts)
    return with_prior.where(F.col(ts) < F.col("prior_max"))


def writing_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    distinct_col: str | None = None,
    distinct_name: str | None = None,
) -> DataFrame:
    """Split each key's rows into sessions wherever consecutive times differ by more than the gap.

    Returns ``key, session_start, session_end, n_lines`` and, when
    ``distinct_col`` is given, its distinct count per session as
    ``distinct_name`` (default ``n_<distinct_col>``).
    Rows with a NULL time are left out.
    """
    gap_us = gap_seconds * 1_000_000
    epoch_us = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    timed = df.where(F.col(ts).isNotNull()).withColumn("_us", epoch_us)
    timed = timed.withColumn("_slot", F.floor(F.col("_us") / gap_us))
    slots = timed.groupBy(key, "_slot").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.count(F.lit(1)).alias("_n"),
    )
    order = Window.partitionBy(key).orderBy("_slot")
    prev_slot = F.lag("_slot").over(order)
    prev_last = F.lag("_last").over(order)
    starts = prev_slot.isNull() | (F.col("_slot") != prev_slot + 1) | (F.col("_first") - prev_last > gap_us)
    slots = slots.withColumn("_start_us", F.when(starts, F.col("_first")))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slots.withColumn("_session", F.max("_start_us").over(running))
    out = slots.groupBy(key, "_session").agg(
        F.min("_first_ts").alias("session_start"),
        F.max("_last_ts").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_lines"),
    )
    if distinct_col is None:
        return out.drop("_session")
    slot_session = slots.select(key, "_slot", "_session")
    pairs = timed.select(key, "_slot", distinct_col).distinct()
    distinct = (
        pairs.join(slot_session, [key, "_slot"])
        .groupBy(key, "_session")
        .agg(F.countDistinct(distinct_col).cast("bigint").alias(distinct_name or f"n_{distinct_col}"))
    )
    return out.join(distinct, [key, "_session"]).drop("_session")
