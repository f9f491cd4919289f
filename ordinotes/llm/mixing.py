"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates that give
a source its target, the one closest in entropy to taking every document once
tilts exponentially with the document's size: ``rate = exp(tilt * size)``, up
to a cap.  The tilt is the solution of a convex dual problem with one variable
per source, found by Newton steps, each of them a distributed aggregation.
Rates are then rounded into whole copies of each size by running sums, and a few
sizes of each source take up the words still missing or in excess.

A document's rate depends on its source and size only, so after one pass over
the texts all work is on counts per source and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordinotes.llm.store import free_name, stage, word_count

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Leading bits of a document's draw that are counted before documents are ranked.
DRAW_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = 3) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code
    point order, null last, weigh ``weights`` in turn and share the total by weight.  A
    target above ``cap`` times its source's size stops there, and the excess is
    shared by weight among the others.  That fixed point is ``least(cap *
    source_size, level * weight)`` for one common level, which running sums over the
    sources in the order in which they reach their cap give.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = (F.lit(cap) * F.col("source_size")).cast("double")
    s = sizes.select("source", "source_size", weight.cast("double").alias("weight"), full.alias("full"))
    by_full = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest, everything = by_full.rowsBetween(Window.unboundedPreceding, -1), by_full.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    s = s.withColumn("level", level).withColumn("open", F.col("full") / F.col("weight") >= F.col("level"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"]
    return s.select("source", "source_size", F.least("full", F.col("weight") * F.coalesce(common, F.col("level"))).alias("target"))


def _rate(cap: int) -> Column:
    """Rate of a document; the exponent is cut where the cap has long been reached."""
    return F.least(F.lit(float(cap)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("unit"))))


def solve_tilts(counts: DataFrame, targets: DataFrame, cap: int, tolerance: float = 1e-7, steps: int = 40) -> DataFrame:
    """Tilt of each source: ``source, target, unit, tilt``.

    ``counts`` has ``source, size, n_docs``.  Newton steps on the dual are kept inside
    a bracket that each step narrows; where a step leaves it, its middle is taken.
    Stops once every source is within ``tolerance`` of its target.
    """
    unit = counts.groupBy("source").agg(F.greatest(F.lit(1.0), F.sum(F.col("size") * F.col("n_docs")) / F.sum("n_docs")).alias("unit"))
    state = stage(
        targets.join(unit, targets["source"].eqNullSafe(unit["source"])).select(
            targets["source"], "target", "source_size", "unit",
            F.lit(-200.0).alias("low"), F.lit(200.0).alias("high"), F.lit(0.0).alias("tilt"), F.lit(1.0).alias("gap"),
        ),
        "mix-tilts",
    )
    for _ in range(steps):
        joined = counts.join(state, counts["source"].eqNullSafe(state["source"])).select(state["*"], counts["size"], counts["n_docs"])
        words = F.col("n_docs") * F.col("size") * _rate(cap)
        slope = F.when(_rate(cap) < cap, words * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = joined.groupBy("source", "target", "source_size", "unit", "low", "high", "tilt").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        above = F.col("words") > F.col("target")
        sums = sums.withColumn("low", F.when(above, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(above, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        gap = F.abs(F.col("words") - F.col("target")) / F.greatest(F.lit(1.0), F.col("target"))
        done = gap <= tolerance
        step = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stage(sums.select("source", "target", "source_size", "unit", "low", "high", step.alias("tilt"), F.when(done, 0.0).otherwise(gap).alias("gap")), "mix-tilts")
        if not state.where((F.col("gap") > tolerance) & (F.col("high") - F.col("low") > 1e-9)).limit(1).count():
            break
    return state.select("source", "source_size", "target", "unit", "tilt")


def _rounded(counts: DataFrame, tilts: DataFrame, cap: int) -> DataFrame:
    """Whole copies of each ``source, size``: ``source, source_size, target, size, n_docs, copies``.

    Copies follow the rounded running sum of what is wanted, from the largest size
    down, so every size is within one copy of its share.  Documents without words are taken once.
    """
    wanted = F.col("n_docs") * _rate(cap)
    units = counts.join(tilts, "source").select("source", "source_size", "target", "size", "n_docs", wanted.alias("wanted"))
    upto = F.round(F.sum("wanted").over(Window.partitionBy("source").orderBy(F.desc("size")))).cast("long")
    units = units.withColumn("upto", upto)
    before = F.coalesce(F.lag("upto").over(Window.partitionBy("source").orderBy(F.desc("size"))), F.lit(0))
    copies = F.when(F.col("size") == 0, F.col("n_docs")).otherwise(F.least(F.col("upto") - before, F.col("n_docs") * cap))
    return units.select("source", "source_size", "target", "size", "n_docs", copies.alias("copies"))


def _settled(rounded: DataFrame, cap: int) -> DataFrame:
    """``rounded`` with copies added or taken so that each source meets its target.

    Of every doubling of the size, up to four sizes with many documents take part.  From the
    largest down, each takes up as many of the words still owed as whole copies can.
    """
    band = F.struct(F.floor(F.log2("size")).alias("doubling"), (F.col("size") % 4).alias("part"))
    owed = rounded.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("owed"))
    few = rounded.where("size > 0").groupBy("source", band.alias("band")).agg(F.max_by(F.struct("size", "n_docs", "copies"), F.struct("n_docs", "size")).alias("unit"))
    few = few.groupBy("source").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
    start = F.struct(F.col("owed"), F.array().cast("array<struct<size:bigint,more:bigint>>").alias("changes"))

    def settle(state: Column, unit: Column) -> Column:
        room = unit["n_docs"] * cap - unit["copies"]
        more = F.greatest(-unit["copies"], F.least(room, F.round(state["owed"] / unit["size"]).cast("long")))
        change = F.struct(unit["size"].alias("size"), more.alias("more"))
        return F.struct((state["owed"] - more * unit["size"]).alias("owed"), F.concat(state["changes"], F.array(change)).alias("changes"))

    changes = owed.join(few, "source").select("source", F.explode(F.aggregate("units", start, settle)["changes"]).alias("change"))
    copies = F.col("copies") + F.coalesce("more", F.lit(0))
    return rounded.join(changes.select("source", "change.*"), ["source", "size"], "left").withColumn("copies", copies).drop("more")


def _cuts(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Add to ``shares`` the copies ``each`` document gets and the draw up to which one more is due, ``cut``.

    ``rows`` has the ``source, size, draw`` of every document.  Counts by the draws' leading bits
    tell where the last document with one more copy lies, so only its neighbours are ranked.
    """
    shares = shares.withColumns({"each": F.floor(F.col("copies") / F.col("n_docs")), "extra": F.col("copies") % F.col("n_docs")})
    lead = F.shiftright("draw", 64 - DRAW_BITS)
    due = shares.where("extra > 0").select("source", "size", "extra")
    counted = rows.groupBy("source", "size", lead.alias("lead")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source", "size").orderBy("lead"))
    at = counted.withColumn("before", upto - F.col("n")).join(due, ["source", "size"]).where("before < extra and extra <= before + n")
    at = stage(at.select("source", "size", "lead", (F.col("extra") - F.col("before")).alias("place")), "mix-places")
    near = rows.withColumn("lead", lead).join(at, ["source", "size", "lead"])
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy("draw"))
    cut = near.withColumn("rank", rank).where("rank = place").select("source", "size", F.col("draw").alias("cut"))
    return shares.join(cut, ["source", "size"], "left").select("source", "size", "source_size", "target", "each", "cut")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = 3) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document.

    Takes ``doc_id, text, source``; other columns stay, but for those four, which
    are replaced.  ``copies`` (0 to ``cap``) is how often the mix takes the document; a
    document without words is taken once.  A null source is a source of its own, and no rows give none.
    Which documents of equal source and size get one copy more follows from a
    hash of id and text, so reruns agree; repeated rows share that hash and are
    treated alike.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = free_name(docs, "draw")
    keyed = docs.withColumns({"size": word_count(F.col("text")), draw: F.xxhash64("doc_id", "text")})
    # Sources by code point with a name for null, which then joins like any other.
    name = F.coalesce(F.concat(F.lit("="), keyed["source"]), F.lit("null"))
    rows = stage(keyed.select(name.alias("source"), "size", F.col(draw).alias("draw")), "mix-rows")
    counts = stage(rows.groupBy("source", "size").agg(F.count("*").alias("n_docs")), "mix-counts")
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n_docs")).alias("source_size")), weights, cap)
    rounded = stage(_rounded(counts, solve_tilts(counts, targets, cap), cap), "mix-rounded")
    cuts = stage(_cuts(rows, stage(_settled(rounded, cap), "mix-shares")), "mix-cuts")

    out = keyed.join(cuts, (name == cuts["source"]) & (keyed["size"] == cuts["size"]))
    copies = (cuts["each"] + F.coalesce((keyed[draw] <= cuts["cut"]).cast("int"), F.lit(0))).cast("long")
    return out.select(*[keyed[c] for c in docs.columns], keyed["size"], cuts["source_size"], cuts["target"], copies.alias("copies"))


def take_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says."""
    return mixed.where("copies > 0").select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).select(*columns)
