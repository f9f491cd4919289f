"""Folders of note files: listing, and reading as lines.

Spark's own file listing leaves out empty files and names that begin with ``_``
or ``.``.  Notes may have such names, and a file that was emptied must replace its old
lines, so executors list the folders themselves.  Each file is read whole, so line
numbers are exact; it must fit in a task's memory, as small note files do.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import BinaryType, StructField, StructType

from ordinotes.filesystems import open_filesystem, qualified
from ordinotes.functions.lines import split_lines, strip_bom

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
# Folders found on the driver before executors list the rest.
LISTED_FOLDERS = 256
# Files whose listing is handed to Spark at once.
LISTED_FILES = 10_000
# Bytes of files handed to Spark at once.
READ_BYTES = 16 << 20


def _folders(root: str) -> list[tuple[str, bool]]:
    """Folders that together hold every file below ``root``, each with whether to list all below it."""
    from pyarrow import fs

    filesystem, base = open_filesystem(root)
    waiting, opened = deque([base]), []
    while waiting and len(waiting) < LISTED_FOLDERS:
        folder = waiting.popleft()
        opened.append((folder, False))
        waiting += [i.path for i in filesystem.get_file_info(fs.FileSelector(folder)) if i.type == fs.FileType.Directory]
    return opened + [(folder, True) for folder in waiting]


def _listing(root: str, folders: Iterable[tuple[str, bool]]) -> Iterator[pd.DataFrame]:
    """The files in ``folders`` of ``root``, those of many small folders in one frame."""
    from pyarrow import fs

    filesystem, base = open_filesystem(root)

    def frame(files: list[fs.FileInfo]) -> pd.DataFrame:
        times = pd.to_datetime([i.mtime_ns // 1000 for i in files], unit="us", utc=True)
        paths = [i.path[len(base):].lstrip("/") for i in files]
        return pd.DataFrame({"path": pd.Series(paths, dtype=object), "modification_time": times, "length": [i.size for i in files]})

    files = []
    for name, deep in folders:
        files += [i for i in filesystem.get_file_info(fs.FileSelector(name, recursive=bool(deep))) if i.is_file]
        if len(files) >= LISTED_FILES:
            yield frame(files)
            files = []
    if files:
        yield frame(files)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, whatever its name or size: ``path`` (relative),
    ``modification_time`` and ``length``.

    The upper folders are opened when the frame is created, the files listed by executors
    whenever it is evaluated.
    """
    root = qualified(spark, folder)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _listing(root, (row for batch in batches for row in zip(batch["folder"], batch["deep"])))

    folders = spark.createDataFrame(_folders(root), "folder string, deep boolean")
    return folders.mapInPandas(found, LISTING_SCHEMA)


class FolderListing(DataSource):
    """Stream source that lists a folder anew for each micro-batch: the ``path`` of every file below it.

    As in ``list_files``, the driver opens the upper folders only and executors list the files.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["path"], int(self.options["tasks"]))


class _ListingReader(DataSourceStreamReader):
    """An offset is the time of a listing: each trigger has a new one, so each lists the folder."""

    def __init__(self, root: str, tasks: int):
        self.root = root
        self.tasks = tasks

    def initialOffset(self) -> dict:
        return {"listed": 0}

    def latestOffset(self) -> dict:
        return {"listed": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        folders = _folders(self.root)
        return [InputPartition(folders[i :: self.tasks]) for i in range(min(self.tasks, len(folders)))]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        from pyarrow import fs

        filesystem, base = open_filesystem(self.root)
        for name, deep in partition.value:
            for i in filesystem.get_file_info(fs.FileSelector(name, recursive=deep)):
                if i.is_file:
                    yield (i.path[len(base):].lstrip("/"),)


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the ``path`` (relative) of every file below ``folder``, all of them again at each trigger."""
    spark.dataSource.register(FolderListing)
    tasks = spark.sparkContext.defaultParallelism
    return spark.readStream.format(FolderListing.name()).option("tasks", tasks).load(qualified(spark, folder))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add ``content``, the bytes of each listed file, to ``path, modification_time, length``."""
    # A stated number of partitions: by their few bytes, the listed rows would be merged into one.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return add_content(files.select("path", "modification_time", "length").repartition(parts, "path"), folder)


def add_content(files: DataFrame, folder: str) -> DataFrame:
    """Add ``content``, the bytes of the file at each ``path`` below ``folder``, in the partitions that ``files`` has."""
    root = qualified(files.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(root)
        for batch in batches:
            begin, held, contents = 0, 0, []
            for at, path in enumerate(batch["path"], 1):
                with filesystem.open_input_stream(f"{base}/{path}", compression=None) as f:
                    contents.append(f.read())
                held += len(contents[-1])
                if held >= READ_BYTES or at == len(batch):
                    yield batch.iloc[begin:at].assign(content=contents)
                    begin, held, contents = at, 0, []

    return files.mapInPandas(read, StructType([*files.schema.fields, StructField("content", BinaryType())]))


def file_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per file and line: the file's other columns, ``line_no`` and ``line``.

    Content is decoded as UTF-8 and one leading byte-order mark dropped; an
    empty or BOM-only file gives no rows.  A file that is not UTF-8 gives one row whose
    ``line`` is NULL, as a lost line has; ``unreadable_files`` finds it.
    """
    text = F.col(content_col).cast("string")
    lines = F.when(F.is_valid_utf8(text), split_lines(strip_bom(text))).when(text.isNotNull(), F.array(F.lit(None).cast("string")))
    others = [F.col(c) for c in files.columns if c != content_col]
    numbered = files.select(*others, F.posexplode(lines).alias("_pos", "line"))
    return numbered.select(*others, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def unreadable_files(lines: DataFrame) -> DataFrame:
    """``path`` of the files among ``lines`` that are not UTF-8, to be mended by hand."""
    return lines.where(F.col("line").isNull()).select("path")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every file below ``folder`` as headerless UTF-8 text: ``path, line_no, line``."""
    return file_lines(read_files(list_files(spark, folder), folder).select("path", "content"))
