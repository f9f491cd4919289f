"""Watch a vault folder and turn each note file that appears into numbered lines.

Executors list the folder at each trigger.  Keyed state in the checkpoint holds the paths
already read, and the Parquet sink commits each micro-batch exactly once, so a restarted
query reads every file once and writes its lines once.  Neither the listing nor the state
passes through the driver, however many files the vault has.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordinotes.sources.files import add_content, file_lines, stream_listings


def stream_file_lines(
    spark: SparkSession,
    folder: str,
    out_folder: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query appending ``path, line_no, line`` of each new file to ``out_folder``.

    With ``available_now`` the query reads what is there and stops; otherwise it
    keeps watching, and a trigger that finds nothing new adds an empty part.  A micro-batch
    takes every file that is new; its tasks hold few of them at once.  After a stop within a
    micro-batch, the next run only completes that one, and later files may wait for the run after it.
    """
    # No watermark: copied files may keep old times, and none is too old to read.
    new = stream_listings(spark, folder).dropDuplicates(["path"])
    # Files are read in the tasks that hold the state, so a path is marked as read only along with its lines.
    lines = file_lines(add_content(new, folder))
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_folder)
