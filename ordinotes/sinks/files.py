"""Write one file per row, or one per value of a column, from the executors.

Spark's writers produce part files; exporting notes needs a file at a chosen
path instead.  They also take long for each file they open, which counts where a table
has very many small partitions.  Each task writes its own rows through ``pyarrow.fs``, which
reaches local, HDFS and object-store folders alike, so nothing passes through
the driver.  Writing the same path again replaces the file, so a retried task
or a rerun leaves one copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordinotes.filesystems import open_filesystem, qualified

if TYPE_CHECKING:
    import pyarrow as pa

WRITTEN_SCHEMA = "path string, length bigint"
#: The folder in which Spark keeps rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: How many tasks list folders at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Rows of a partition held before they are written as a row group.
GROUP_ROWS = 100_000


def write_files(df: DataFrame, folder: str, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Write ``content_col`` (binary) of each row to ``folder/<path_col>``.

    Returns ``path, length`` of every file written; the write happens when the
    result is evaluated, once per row.
    """
    root = qualified(df.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(root)
        made: set[str] = set()
        for batch in batches:
            lengths = []
            for rel, data in zip(batch["path"], batch["content"]):
                target = f"{base}/{rel}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                payload = bytes(data) if data is not None else b""
                with filesystem.open_output_stream(target) as out:
                    out.write(payload)
                lengths.append(len(payload))
            yield pd.DataFrame({"path": batch["path"], "length": pd.Series(lengths, dtype="int64")})

    rows = df.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    return rows.mapInPandas(write, WRITTEN_SCHEMA)


def export_files(df: DataFrame, folder: str, path_col: str = "path", content_col: str = "content") -> int:
    """Write the files and return how many were written."""
    return write_files(df, folder, path_col, content_col).count()


def write_partitions(df: DataFrame, folder: str, key: str) -> int:
    """Write ``df`` as a Parquet table below ``folder`` with a partition for each value of the integer column ``key``.

    The table replaces what ``folder`` held; ``_SUCCESS`` is there once all of it is written.  Returns
    the number of files.  A value has one file for each task that holds rows of it, mostly one.
    """
    spark = df.sparkSession
    # An empty overwrite clears the folder the way Spark's own writer does.
    empty = spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(key)
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    root = qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        filesystem, base = open_filesystem(root)
        # A task that is run again writes the same files again.
        name = f"part-{TaskContext.get().partitionId():05}.parquet"
        value, writer, held, n_files = None, None, [], 0

        def flush() -> None:
            if held:
                writer.write_table(pa.Table.from_batches(held).combine_chunks())
                held.clear()

        for batch in batches:
            ends = pc.run_end_encode(batch[key])
            begin = 0
            for end, at in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()):
                rows = batch.slice(begin, end - begin).drop_columns([key])
                begin = end
                if writer is None or at != value:
                    if writer is not None:
                        flush()
                        writer.close()
                    value, n_files = at, n_files + 1
                    target = f"{base}/{key}={NULL_PARTITION if at is None else at}"
                    filesystem.create_dir(target, recursive=True)
                    writer = pq.ParquetWriter(f"{target}/{name}", rows.schema, filesystem=filesystem, store_schema=False)
                held.append(rows)
                if sum(r.num_rows for r in held) >= GROUP_ROWS:
                    flush()
        if writer is not None:
            flush()
            writer.close()
        yield pa.RecordBatch.from_pydict({"files": [n_files]})

    dealt = df.hint("rebalance", key).sortWithinPartitions(key)
    n_files = dealt.mapInArrow(write, "files bigint").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    filesystem, base = open_filesystem(root)
    with filesystem.open_output_stream(f"{base}/_SUCCESS"):
        return n_files


def read_partitions(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table that ``write_partitions`` wrote.  A few tasks for each core list its many folders, not thousands with a folder or two."""
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).parquet(folder)
    finally:
        spark.conf.set(LISTING_TASKS, tasks)
