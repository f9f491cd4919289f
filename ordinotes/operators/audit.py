"""Sequence audits: missing, repeated, misplaced and unparsed ordinals per key.

A key's sequence is its rows in ``line_no`` order; ordinals are taken to start
at 1.  A row is out of order when its ordinal is below the largest ordinal on
a line with a smaller ``line_no``.

Plan at scale.  A naive window ``partitionBy(key).orderBy(line_no)`` sends a
whole key to one task, and one notebook may hold a large share of all rows.
Instead the plan uses that ordinals are bounded (1..99): per key it aggregates
the first line on which each ordinal appears, at most 99 pairs, with map-side
partial aggregation.  "Largest ordinal before line l" is then the largest
ordinal whose first line is below l, evaluated per row against that bounded
array.  The array table is joined back on the key; adaptive execution turns
the join into a broadcast when that table is small and splits a hot key's
partition otherwise.  Repeated deliveries are first collapsed to weighted
rows so a heavily copied line costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.operators.timeline import prior_max_blocked, running_sum_blocked

AUDIT_COLUMNS = ("n_lines", "n_unparsed", "max_ordinal", "n_missing", "n_duplicate", "n_out_of_order")


def weighted_lines(entries: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """``keys, line_no, ordinal, copies``: rows collapsed to one per distinct triple."""
    w = F.col(weight) if weight else F.lit(1)
    return entries.groupBy(*keys, "line_no", "ordinal").agg(F.sum(w).cast("bigint").alias("copies"))


def ordinal_summary(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key with a parsed ordinal: ``max_ordinal``, ``n_distinct`` and ``firsts``.

    ``firsts`` holds one ``(first_line, ordinal)`` struct per distinct ordinal,
    so never more than 99 entries whatever the key's size.
    """
    per_ordinal = (
        lines.where(F.col("ordinal").isNotNull())
        .groupBy(*keys, "ordinal")
        .agg(F.min("line_no").alias("first_line"))
    )
    return per_ordinal.groupBy(*keys).agg(
        F.max("ordinal").alias("max_ordinal"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.collect_list(F.struct("first_line", "ordinal")).alias("firsts"),
    )


def prior_max(firsts: Column, line_no: Column) -> Column:
    """Largest ordinal first seen on a line before ``line_no``; NULL if none."""
    earlier = F.filter(firsts, lambda x: x["first_line"] < line_no)
    return F.array_max(F.transform(earlier, lambda x: x["ordinal"]))


def with_prior_max(lines: DataFrame, keys: Sequence[str], summary: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max`` (and the summary columns) to each row of ``lines``."""
    if summary is None:
        summary = ordinal_summary(lines, keys)
    joined = lines.join(summary, list(keys), "left")
    return joined.withColumn("prior_max", prior_max(F.col("firsts"), F.col("line_no")))


def with_prior_max_blocked(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prior_max``, ``max_ordinal`` and ``n_distinct`` to each row of ``lines``
    without assuming a small ordinal range.

    ``prior_max`` comes from a running maximum in blocks of line numbers, and
    the per-key figures from counting rows per ordinal; neither keeps more
    than a block of lines, or one key's summary row, together.
    """
    keys = list(keys)
    rows = prior_max_blocked(lines, keys, "line_no", "ordinal", "prior_max")
    # The summary is taken from ``rows`` so it shares their shuffle of ``lines``.
    per_ordinal = rows.where(F.col("ordinal").isNotNull()).groupBy(*keys, "ordinal").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_ordinal.groupBy(*keys).agg(
        F.max("ordinal").alias("max_ordinal"), F.count(F.lit(1)).alias("n_distinct")
    )
    return rows.join(summary, keys, "left")


def _audit_by_first_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: row counts, largest ordinal and rows out of order, from one pass over the input.

    The counts come from the per-key summary, so the summary and the rows joined to
    it need the same columns and filters of ``lines`` and share one shuffle of them.  The
    join compares keys null-safely for the same reason: a plain one would filter null keys
    out of the summary only.
    """
    copies = F.col("copies")
    ordinal = F.col("ordinal")
    per_ordinal = lines.groupBy(*keys, "ordinal").agg(F.min("line_no").alias("first_line"), F.sum(copies).alias("copies"))
    summary = per_ordinal.groupBy(*keys).agg(
        F.sum(copies).alias("n_lines"),
        F.sum(F.when(ordinal.isNull(), copies).otherwise(0)).alias("n_unparsed"),
        F.max(ordinal).alias("max_ordinal"),
        F.count(ordinal).alias("_n_distinct"),
        F.collect_list(F.when(ordinal.isNotNull(), F.struct("first_line", "ordinal"))).alias("firsts"),
    )
    same_key = [lines[k].eqNullSafe(summary[k]) for k in keys]
    rows = lines.join(summary, same_key).select(lines["*"], *[summary[c] for c in summary.columns if c not in keys])
    late = ordinal < prior_max(F.col("firsts"), F.col("line_no"))
    per_key = rows.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("n_lines", "n_unparsed", "max_ordinal", "_n_distinct")],
        F.sum(F.when(late, copies).otherwise(0)).alias("n_out_of_order"),
    )
    return per_key.withColumn("_n_parsed", F.col("n_lines") - F.col("n_unparsed"))


def audit_sequences(
    entries: DataFrame, keys: Sequence[str], weight: str | None = None, bounded_ordinals: bool = True
) -> DataFrame:
    """One row per key: ``n_lines, n_unparsed, max_ordinal, n_missing, n_duplicate, n_out_of_order``.

    ``entries`` needs ``keys``, ``line_no`` and ``ordinal``.  Every row counts;
    pass ``weight`` when rows already stand for several copies.  With
    ``bounded_ordinals`` (ordinals from 1..99) the largest earlier ordinal is
    looked up in a per-key array of first lines, one entry per ordinal; pass
    False when ordinals may take any value, which uses a blocked running
    maximum instead.
    """
    keys = list(keys)
    lines = weighted_lines(entries, keys, weight)
    copies = F.col("copies")
    ordinal = F.col("ordinal")
    if bounded_ordinals:
        per_key = _audit_by_first_lines(lines, keys)
    else:
        per_key = with_prior_max_blocked(lines, keys).groupBy(*keys).agg(
            F.sum(copies).alias("n_lines"),
            F.sum(F.when(ordinal.isNull(), copies).otherwise(0)).alias("n_unparsed"),
            F.sum(F.when(ordinal.isNotNull(), copies).otherwise(0)).alias("_n_parsed"),
            F.sum(F.when(ordinal < F.col("prior_max"), copies).otherwise(0)).alias("n_out_of_order"),
            F.max("max_ordinal").alias("max_ordinal"),
            F.max("n_distinct").alias("_n_distinct"),
        )
    distinct = F.coalesce(F.col("_n_distinct"), F.lit(0))
    return per_key.select(
        *keys,
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_unparsed").cast("bigint").alias("n_unparsed"),
        F.col("max_ordinal").cast("int").alias("max_ordinal"),
        (F.coalesce(F.col("max_ordinal"), F.lit(0)) - distinct).cast("bigint").alias("n_missing"),
        (F.col("_n_parsed") - distinct).cast("bigint").alias("n_duplicate"),
        F.col("n_out_of_order").cast("bigint").alias("n_out_of_order"),
    )


def missing_ordinals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and each ordinal in 1..max absent from the key's rows."""
    keys = list(keys)
    summary = ordinal_summary(weighted_lines(entries, keys), keys)
    present = F.transform(F.col("firsts"), lambda x: x["ordinal"])
    absent = F.array_except(F.sequence(F.lit(1), F.col("max_ordinal")), present)
    exploded = summary.select(*keys, F.explode(absent).alias("ordinal"))
    return exploded.withColumn("ordinal", F.col("ordinal").cast("int"))


def repeated_ordinals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``lines`` (one per key and line_no, with ``copies``) whose ordinal
    is carried by more than one row of the key, with ``rows_with_ordinal``."""
    keys = list(keys)
    counts = (
        lines.where(F.col("ordinal").isNotNull())
        .groupBy(*keys, "ordinal")
        .agg(F.sum("copies").cast("bigint").alias("rows_with_ordinal"))
        .where(F.col("rows_with_ordinal") > 1)
    )
    return lines.join(counts, [*keys, "ordinal"], "inner")


def out_of_order_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``lines`` whose ordinal is below the largest one on an earlier line,
    with ``prior_max``."""
    keys = list(keys)
    summary = ordinal_summary(lines, keys)
    rows = with_prior_max(lines, keys, summary)
    return rows.where(F.col("ordinal") < F.col("prior_max")).drop("max_ordinal", "n_distinct", "firsts")


def complete_sequences(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows carry exactly 1, 2, ..., n in line order, with ``n_entries``.

    That holds exactly when the audit finds nothing unparsed, missing,
    repeated or out of order.
    """
    audit = audit_sequences(entries, keys)
    ok = (
        (F.col("n_unparsed") == 0)
        & (F.col("n_missing") == 0)
        & (F.col("n_duplicate") == 0)
        & (F.col("n_out_of_order") == 0)
        & (F.col("n_lines") > 0)
    )
    return audit.where(ok).select(*keys, F.col("n_lines").alias("n_entries"))


RUN_COLUMNS = ("run_no", "first_line", "last_line")


def audit_runs(entries: DataFrame, keys: Sequence[str], weight: str | None = None, restart: int = 1) -> DataFrame:
    """Audit each run of a key's sequence, a run starting at every line whose
    ordinal is ``restart``.

    Returns ``keys, run_no, first_line, last_line`` and the audit columns.
    ``run_no`` counts the restarts at or before the line, so lines before the
    first restart form run 0.  Each run is audited on its own, as if it were a
    key.  The run number is a running count computed in blocks of line numbers,
    so a very long sequence is never sorted in one task.
    """
    keys = list(keys)
    lines = weighted_lines(entries, keys, weight)
    start = F.when(F.col("ordinal") == restart, 1).otherwise(0)
    flagged = lines.withColumn("_start", start)
    numbered = running_sum_blocked(flagged, keys, "line_no", "_start", "run_no").drop("_start")
    numbered = numbered.withColumn("run_no", F.col("run_no").cast("int"))
    run_keys = [*keys, "run_no"]
    audit = audit_sequences(numbered, run_keys, weight="copies")
    bounds = numbered.groupBy(*run_keys).agg(
        F.min("line_no").cast("int").alias("first_line"), F.max("line_no").cast("int").alias("last_line")
    )
    return audit.join(bounds, run_keys).select(*run_keys, "first_line", "last_line", *AUDIT_COLUMNS)
