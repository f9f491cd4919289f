"""Stages of the corpus pipeline.

Each takes the session, documents and the folder of tables.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinotes.llm import decontaminate, mixing, quality, shards, simhash
from ordinotes.llm.queries import labels_to_learn
from ordinotes.llm.store import stage
from ordinotes.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject: a score of at least 0.7."""
    model = quality.fit(docs, labels_to_learn(spark, tables_dir))
    return quality.score_quality(docs, model, column="quality_score").where("quality_score >= 0.7").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    bad = stage(found.where("contaminated").select("text_key").distinct(), "contaminated")
    # The verdict depends on the text alone.
    return docs.join(bad, decontaminate.text_key(docs["text"]) == bad["text_key"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(mixing.mix_sources(docs), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of each document in one of eight shards."""
    return shards.assign_shards(docs, shards=8)
