"""Corpus pipeline: from raw documents to balanced shards of a training mix.

Each stage takes the session, the documents that its predecessor kept, and the folder of
tables, and returns documents with the same columns; the last returns shard places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinotes.llm import pipeline
from ordinotes.llm.store import folder
from ordinotes.sources.tables import read_table

STAGES = [
    ("quality", pipeline.keep_good),
    ("near duplicates", pipeline.keep_one_of_each_group),
    ("benchmark", pipeline.keep_uncontaminated),
    ("mix", pipeline.mix),
    ("shards", pipeline.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    path = folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
