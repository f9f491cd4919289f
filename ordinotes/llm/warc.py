"""WARC archives: written with Spark's text writer, read through a Python data source.

A record is a block of headers, an empty line, the payload, and two line ends.
The text writer separates rows by such a double line end, so each row is one
record, and Spark's commit protocol keeps failed tasks' files out.

The reader plans one partition per stretch of files.  Conditions on the record type
and on other headers are pushed down: headers are parsed first, and the payload of
an unwanted record, or of any record when no payload is asked for, is skipped
without being decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import IO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from ordinotes.llm.store import stage

END = "\r\n"
#: Columns of the reader and the headers they come from.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
#: Bytes of files that one task reads.
PART_BYTES = 64 << 20


def record(headers: dict[str, Column], payload: Column) -> Column:
    """A record as text, without its closing line ends; headers that are null are left out.

    Line ends and other control characters in a header become spaces.
    """
    clean = lambda v: F.regexp_replace(v.cast("string"), r"[\x00-\x1F\x7F]", " ")
    lines = [F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), clean(v)) for k, v in headers.items()]]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string"))
    return F.concat(F.array_join(F.array(*lines, length), END), F.lit(END + END), payload)


def write_archives(records: DataFrame, path: str) -> None:
    """Write a DataFrame with one string column, one record per row, as archive files below ``path``."""
    records.write.option("lineSep", END + END).text(path)


def _filesystem(path: str):
    """The file system of a path and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    for scheme in ("s3a://", "s3n://"):
        path = path.replace(scheme, "s3://", 1) if path.startswith(scheme) else path
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(paths)
        self.paths = paths


class ArchiveReader(DataSourceReader):
    """Reads records, headers first."""

    def __init__(self, path: str, payloads: bool) -> None:
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over conditions that compare a header with given values."""
        for f in filters:
            known = isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS
            if not known:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            header = HEADERS[f.attribute[0]]
            self.wanted[header] = values & self.wanted.get(header, values)

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, inside = _filesystem(self.path)
        found = system.get_file_info(fs.FileSelector(inside, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", ".")))
        parts, room = [], 0
        for path, size in files:
            if size > room:
                parts.append([])
                room = PART_BYTES
            parts[-1].append(path)
            room -= size
        return [Files(p) for p in parts] or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = _filesystem(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                import io

                with io.BufferedReader(raw, 1 << 20) as f:
                    yield from self.records(f)

    def records(self, f: IO[bytes]) -> Iterator[tuple]:
        while line := f.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            headers = {}
            while (line := f.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = int(headers["content-length"])
            if any(headers.get(h.lower()) not in values for h, values in self.wanted.items()) or not self.payloads:
                f.seek(length, 1)
                payload = None
            else:
                payload = f.read(length)
                if len(payload) < length:
                    raise ValueError("a record's payload ends early")
            if all(headers.get(h.lower()) in values for h, values in self.wanted.items()):
                yield (*[headers.get(h.lower()) for h in HEADERS.values()], payload)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payloads=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records below ``path``: the columns of ``HEADERS`` as strings, and ``payload``.

    A header that a record lacks is null, and so is ``payload`` if not asked for.
    Turns on the session's setting for filters on Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def archive_pages(pages: DataFrame, path: str, smallest: int = 1000) -> None:
    """Archive ``pages(page_id, url, html)`` below ``path``, one record per row.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    largest id is a ``response``; the others are ``revisit`` records without a payload that
    refer to it.  All other pages are responses.  A null html is an empty payload.
    Equal payloads are told by SHA-1 and length.  Of rows that repeat a page, one is
    the response.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("n"), F.sha1(html).alias("digest"))
    copies = sized.where(F.col("n") >= smallest).groupBy("digest", "n").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Written first, a small table of copies is joined without moving the pages.
    copies = stage(copies, "archive-copies")
    joined = sized.join(copies, ["digest", "n"], "left")
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": F.lit("1970-01-01T00:00:00Z"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, name("kept")),
        "X-Payload-Length": F.col("n"),
    }
    write_archives(joined.select(record(headers, F.when(revisit, "").otherwise(F.col("html"))).alias("value")), path)
