"""The operators of this subpackage over the tables of a folder.

Every function takes the session and the folder and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.llm import (
    alignment, decontaminate, language, minhash, mixing, prefixes, quality, ranking, repeats, shards, simhash, store, topk, warc
)
from ordinotes.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of four words, four differing bits."""
    out = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    out = shards.assign_shards(read_table(spark, tables_dir, "documents"), shards=8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return out.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "tokens")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of every document."""
    out = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a 13-word window of the benchmark."""
    out = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.size("item_ids").cast("long").alias("n_items")
    return out.select("doc_id", "n_words", "n_hit", items, F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids")


def _remainder(column: str, parts: int):
    """CRC-32 of an id's digits modulo ``parts``; a null id counts as an empty string."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts


def labels_to_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, label``: three quarters of the quality labels; the others are for judging the scores."""
    labels = read_table(spark, tables_dir, "labels").where(_remainder("doc_id", 4) != 2)
    return labels.select("doc_id", F.col("quality").cast("int").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    out = quality.score_quality(docs, quality.fit(docs, labels_to_learn(spark, tables_dir)))
    return out.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(_remainder("doc_id", 3) != 1))
    out = language.identify(docs.select("doc_id", "text"), model)
    return out.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    Sizes and digests of responses are taken from the payloads as read.  A revisit has
    no payload; its size and digest come from its headers.
    """
    path = store.folder(spark, "archives")
    warc.archive_pages(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    stored = F.col("record_type") == "response"
    return records.select(
        F.nullif(number("record_id"), F.lit("")).cast("long").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring("payload_digest", 6, 40)).alias("payload_digest"),
        "record_type",
        F.nullif(number("refers_to"), F.lit("")).cast("long").alias("refers_to"),
        "target_uri",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(rows, F.col("vec_id") % 50 == 0, k=5)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in strings of 200 bytes which occur elsewhere."""
    out = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["to"] - s["from"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def without_shared_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has as well."""
    out = alignment.delete_shared_blocks(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_deleted", "kept")


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return ranking.rank(docs, items, k=20)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all conversations, each rebuilt with up to five turns from the first of its hundred."""
    conv = F.col("conv_id")
    trie = prefixes.prefix_trie(read_table(spark, tables_dir, "conversations"), conv - conv % 100, F.crc32(conv.cast("string")) % 6, longest_head=5)
    ends = prefixes.end_digests(trie.ends)
    return trie.nodes.join(ends, ["depth", "node"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of neighbouring words, and the one to keep of each."""
    out = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2, percent=80)
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
