"""Session settings the jobs rely on, and the shared folder they write to.

Jobs that write tables or keep streaming checkpoints put them below the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on
a cluster).  Set ``spark.ordinotes.outputDir`` to write elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ordinotes.outputDir"

# Settings recommended for every session that runs these jobs.  Adaptive
# execution re-plans joins at runtime: it broadcasts a side only once its
# materialised size is known to be under the threshold, splits skewed
# partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of each micro-batch to the checkpoint, with
    # periodic full snapshots, instead of uploading state files every batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """Root folder for tables and checkpoints the jobs write."""
    folder = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_folder(spark)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.ordinotes.outputDir) "
            "to a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for one job's output below the shared folder.

    The same name gives the same folder, so reruns overwrite; ``fresh`` adds a
    unique suffix for runs that must start empty.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_folder(spark)}/ordinotes/{name}{suffix}"
