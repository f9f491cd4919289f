"""Benchmark decontamination by winnowing.

Texts become words, and every ``GRAM`` consecutive words a hash.  Of each sliding
window of hashes only the smallest is kept, so two texts that share ``WINDOW``
consecutive words always share a kept hash.  Documents and benchmark items that
do are then compared word by word, which extends a hit to the whole shared span
and drops chance collisions.  Items with fewer words than a window are one
window; all their words make one hash, and every document hash of that length
is kept.

Only DataFrame functions run on the main path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import stage, text_key

#: Consecutive words that make a contaminated window, and those in a hashed gram.
WINDOW, GRAM = 13, 5
#: First words of a window by which it is looked up.
LEAD = 3
#: ASCII digits and letters, and everything outside ASCII, make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text with A to Z lower-cased; none for null."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(WORD), F.lit(0))


def _grams(items: Column | str, n: int) -> Column:
    """A hash for every ``n`` consecutive words."""
    items = F.col(items) if isinstance(items, str) else items
    starts = F.when(F.size(items) >= n, F.sequence(F.lit(1), F.size(items) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(items, i, n)))


def _winnowed(grams: str, window: int) -> Column:
    """The smallest hash of each ``window`` consecutive ones, each once."""
    g = F.col(grams)
    starts = F.when(F.size(g) >= window, F.sequence(F.lit(1), F.size(g) - (window - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(g, i, window))))


def _with_prints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints``: the winnowed hashes, and all hashes of each short length."""
    df = df.withColumn("grams", _grams("words", GRAM))
    whole = [_grams("words", n) for n in lengths]
    return df.withColumn("prints", F.array_distinct(F.concat(_winnowed("grams", WINDOW - GRAM + 1), *whole))).drop("grams")


def contamination(docs: DataFrame, items: DataFrame, share: float = 0.05) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  Returns, for every
    row of ``docs``, ``doc_id, text_key, n_words, n_hit, item_ids, contaminated``:
    ``item_ids`` lists the items with occurring windows as strings, sorted;
    ``contaminated`` is true if some word is hit and the hits make up at least ``share`` of
    the words.  Null texts have no words, and an item without words hits nothing.
    Equal documents are compared once.  An item without an id hits words but is
    not listed.
    """
    benchmark = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    benchmark = stage(benchmark.withColumn("item_key", F.md5(F.array_join("words", " "))), "benchmark-words")
    distinct = benchmark.dropDuplicates(["item_key"]).select("item_key", "words")
    lengths = [r[0] for r in distinct.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    distinct = stage(_item_prints(distinct), "benchmark-prints")

    text = F.col("text")
    prints = docs.select("doc_id", text_key(text).alias("text_key"), words(text).alias("words"))
    prints = _with_prints(prints, sorted(lengths)).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "prints")
    prints = stage(prints, "document-prints")

    item_prints = distinct.select("item_key", F.explode("prints").alias("print"))
    pairs = prints.select("text_key", F.explode("prints").alias("print")).join(item_prints, "print").select("text_key", "item_key").distinct()
    pairs = stage(pairs, "benchmark-candidates")

    # Candidate texts are read again, one row of each, and compared in full.
    # Their number grows with the corpus, so they are not to be broadcast at any size.
    wanted = stage(pairs.select("text_key").distinct(), "benchmark-wanted").hint("merge")
    texts = docs.select(text_key(text).alias("text_key"), "text").join(wanted, "text_key", "left_semi")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", words(F.col("text")).alias("words"))
    spans = distinct.select("item_key", F.least(F.size("words"), F.lit(WINDOW)).alias("span"), F.col("words").alias("item_words"))
    spans = stage(_window_table(spans), "benchmark-windows")
    compared = texts.join(pairs, "text_key").join(spans, "item_key")
    starts = F.when(F.size("words") >= F.col("span"), F.sequence(F.lit(1), F.size("words") - F.col("span") + 1)).otherwise(F.array().cast("array<int>"))

    def occurs(i: Column) -> Column:
        """Whether the item has the window that starts at word ``i``; only few windows are compared in full."""
        alike = F.get("windows", F.pmod(_lead("words", i), F.size("windows")).cast("int"))
        return (F.size(alike) > 0) & F.array_contains(alike, F.array_join(F.slice("words", i, F.col("span")), " "))

    found = F.filter(starts, occurs)
    hits = stage(compared.select("text_key", "item_key", "span", found.alias("starts")).where(F.size("starts") > 0), "benchmark-hits")

    positions = hits.select("text_key", "span", F.explode("starts").alias("start")).select("text_key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)).alias("position"))
    n_hit = positions.distinct().groupBy("text_key").agg(F.count("*").alias("n_hit"))
    ids = hits.join(benchmark.select("item_key", "item_id"), "item_key").groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    out = prints.select("doc_id", "text_key", "n_words").join(n_hit.join(ids, "text_key"), "text_key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share))).alias("contaminated"),
    )


def _item_prints(items: DataFrame) -> DataFrame:
    """Winnowed hashes of long items, one hash of all words for short ones."""
    items = items.withColumn("grams", _grams("words", GRAM))
    short = F.array(F.xxhash64("words"))
    return items.withColumn("prints", F.when(F.size("words") < WINDOW, short).otherwise(_winnowed("grams", WINDOW - GRAM + 1))).drop("grams")


def _lead(items: str, start: Column) -> Column:
    """Hash of the first words of the window that starts at ``start``."""
    return F.xxhash64(F.slice(items, start, F.least(F.col("span"), F.lit(LEAD))))


def _window_table(items: DataFrame) -> DataFrame:
    """``item_key, span, windows``: every item's windows as strings, grouped by the hash of their first words.

    ``windows`` has as many groups as the item has starts, so a group holds about one window
    however long the item is.  An item shorter than a window is one itself.
    """
    n = F.size("item_words") - F.col("span") + 1
    starts = F.sequence(F.lit(1), n)
    slot = lambda i: F.pmod(_lead("item_words", i), n).cast("int")
    filled = F.transform(starts, lambda i: F.struct(slot(i).alias("slot"), F.array_join(F.slice("item_words", i, F.col("span")), " ").alias("window")))
    # A null for every group, which collecting skips, so that groups without a window are there too.
    every = F.transform(starts, lambda i: F.struct((i - 1).alias("slot"), F.lit(None).cast("string").alias("window")))
    slots = items.select("item_key", "span", F.explode(F.concat(filled, every)).alias("at")).groupBy("item_key", "span", "at.slot").agg(F.collect_set("at.window").alias("windows"))
    grouped = slots.groupBy("item_key", "span").agg(F.sort_array(F.collect_list(F.struct("slot", "windows"))).alias("slots"))
    return grouped.select("item_key", "span", F.col("slots.windows").alias("windows"))
