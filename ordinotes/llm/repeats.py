"""Removal of passages that occur more than once, by suffix arrays.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere
else.  A suffix array shows such strings as neighbours that agree that far.  One array over
a corpus would not fit anywhere, so equal strings are first brought together:

* Of all ``ANCHOR`` bytes in a row within a string, the stretch with the smallest hash
  is its anchor.  Equal strings have equal anchors at equal places.  Consecutive
  strings with the same anchor form a passage.
* Different passages that meet at one anchor are laid out in a row, anchor after anchor, and cut into
  pieces of bounded size.  A suffix array is built over each piece, with each anchor written as a single symbol.
* An anchor at either end of a piece may go on in the next.  Its strings, each once for a piece, are
  matched with those of other pieces by their content.

A first pass with short anchors finds the texts that share anything with another text or
within themselves.  Of equal texts one takes part for all: every string of them is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import batch_rows, stage
from ordinotes.llm.suffixes import suffix_array

#: Bytes of a repeated string, of its anchor, and of the first pass's anchors.
LENGTH, ANCHOR, SHORT_ANCHOR = 200, 160, 64
#: Symbols of a string whose anchor counts as one.
SYMBOLS = LENGTH - ANCHOR + 1
#: Bytes of a text looked at together, and symbols of one suffix array.
SEGMENT, SORTED = 1 << 16, 60_000
#: Rows that a Python worker holds at once.
ROWS = 1_000

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.array([1] + [_BASE] * SEGMENT, dtype=np.uint64))
_INVERSE = np.multiply.accumulate(np.array([1] + [pow(_BASE, -1, 1 << 64)] * SEGMENT, dtype=np.uint64))
_PLACE = np.uint64((1 << 20) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def passages(text: bytes, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages of a text: first string, number of strings, place of the anchor and its hash."""
    found = []
    for at in range(0, max(0, len(text) - LENGTH + 1), SEGMENT - LENGTH):
        data = np.frombuffer(text, dtype=np.uint8, count=min(SEGMENT - 1, len(text) - at), offset=at)
        n = len(data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * _INVERSE[:n], out=sums[1:])
        hashes = (sums[anchor:] - sums[:-anchor]) * _POWERS[:n - anchor + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(29)
        # The low bits hold the place, so the first of equal hashes is the smallest.
        chosen = _lowest((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), LENGTH - anchor + 1)
        chosen = (chosen & _PLACE).astype(np.int64)[:SEGMENT - LENGTH]
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        count = np.diff(np.append(first, len(chosen)))
        found.append((first + at, count, chosen[first] + at, hashes[chosen[first]].view(np.int64)))
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    return tuple(np.concatenate(c) for c in zip(*found))


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _short_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different anchors of each text, and how often each occurs there."""
    for b in batches:
        found = [np.unique(passages(_utf8(t), SHORT_ANCHOR)[3], return_counts=True) for t in b["text"]]
        if found:
            short, n = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"content": np.repeat(b["content"].to_numpy(), [len(a) for a, _ in found]), "short": short, "n": n})


def _shared_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The passages that touch a string with an anchor in ``shared``, without their anchors' bytes."""
    for b in batches:
        parts, around = [], []
        for row, value, shared in zip(b["row"].to_numpy(), b["text"], b["shared"]):
            text = _utf8(value)
            first, count, _, short = passages(text, SHORT_ANCHOR)
            # Strings of a text are dealt into consecutive passages by either kind of anchor.
            wanted = np.concatenate(([0], np.cumsum(np.isin(short, shared))))
            after, count_short = first + count, len(first)
            first, count, place, anchor = passages(text, ANCHOR)
            begin = np.searchsorted(after, first, side="right")
            end = np.searchsorted(after, first + count, side="left") + 1
            some = np.flatnonzero(wanted[np.minimum(end, count_short)] > wanted[begin])
            first, place = first[some], place[some]
            around += [text[a:p] + text[p + ANCHOR:b] for a, b, p in zip(first.tolist(), (first + count[some] + (LENGTH - 1)).tolist(), place.tolist())]
            parts.append((np.full(len(some), row), np.full(len(some), len(text)), first, anchor[some], place - first))
        if parts:
            yield pd.DataFrame(dict(zip(("row", "size", "first", "anchor", "ahead"), map(np.concatenate, zip(*parts))))).assign(around=around)


def repeated_strings(ahead: list[int], around: list[bytes], anchors: list[int]) -> list[np.ndarray]:
    """For each of some different passages, which of its strings occur in another one.

    A passage is given by its bytes around the anchor, the number of those ahead of it, and the anchor.
    """
    text: list[int] = []
    starts = []
    names = {a: i for i, a in enumerate(dict.fromkeys(anchors))}
    for i, (a, b, name) in enumerate(zip(ahead, around, anchors)):
        starts.append(len(text))
        text += b[:a]
        text.append(256 + names[name])
        text += b[a:]
        # Each passage ends in a symbol of its own, lower than all before it.
        text.append(-1 - i)
    order = np.array(suffix_array(text))
    symbols = np.array(text + [0] * SYMBOLS, dtype=np.int32)
    full = np.zeros(len(text), dtype=bool)
    for s, b in zip(starts, around):
        full[s:s + len(b) + 2 - SYMBOLS] = True
    # Only suffixes that begin a whole string count.
    close = full[order[:-1]] & full[order[1:]]
    for k in range(SYMBOLS):
        at = np.flatnonzero(close)
        close[at] = symbols[order[at] + k] == symbols[order[at + 1] + k]
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[:-1][close]] = True
    repeated[order[1:][close]] = True
    return [repeated[s:s + len(b) + 2 - SYMBOLS] for s, b in zip(starts, around)]


def _sort_meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings of passages that arrive ordered by anchor, and all strings at the anchors where a piece ends.

    Only the latter have ``content``: the string without its anchor, after the number of bytes ahead of that.
    """

    def sort(piece: pd.DataFrame) -> pd.DataFrame:
        anchor, ahead, around = piece["anchor"].to_numpy(), piece["ahead"].tolist(), piece["around"].tolist()
        found = repeated_strings(ahead, around, anchor.tolist())
        rows: list[tuple[int, int, int, bytes | None]] = []
        for i in np.flatnonzero((piece["n"] == 1).to_numpy() & np.array([f.any() for f in found])).tolist():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], found[i].view(np.int8), [0]))))
            rows += [(i, a, b, None) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        seen = set()
        for i in np.flatnonzero((anchor == anchor[0]) | (anchor == anchor[-1])).tolist():
            for at in range(len(found[i])):
                content = bytes([ahead[i] - at]) + around[i][at:at + SYMBOLS - 1]
                if (anchor[i], content) not in seen:
                    seen.add((anchor[i], content))
                    rows.append((i, at, at + 1, content))
        of = [r[0] for r in rows]
        places = pd.DataFrame({"from": [r[1] for r in rows], "to": [r[2] for r in rows], "content": [r[3] for r in rows]})
        return pd.concat([piece[["anchor", "passage", "n"]].iloc[of].reset_index(drop=True), places], axis=1)

    kept = None
    for batch in batches:
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        edges = [0, *(np.flatnonzero(np.diff(batch["around"].str.len().cumsum().to_numpy() // SORTED)) + 1).tolist()]
        for begin, end in zip(edges, edges[1:]):
            yield sort(batch.iloc[begin:end])
        kept = batch.iloc[edges[-1]:]
    if kept is not None and len(kept):
        yield sort(kept)


def _repeats(found: DataFrame) -> DataFrame:
    """``anchor, passage, from, to``: the strings of each passage that occur more than once."""
    different = stage(found.groupBy("anchor", "ahead", "around").agg(F.count("*").alias("n")), "repeats-different")
    different = different.withColumn("passage", F.xxhash64("ahead", "around"))
    meeting = stage(different.groupBy("anchor").agg(F.count("*").alias("meeting")).where("meeting > 1").select("anchor"), "repeats-meetings")
    strings = F.octet_length("around") + (2 - SYMBOLS)
    whole = different.where("n > 1").select("anchor", "passage", F.lit(0).alias("from"), strings.alias("to"))

    # Ranges are drawn from a sample of the rows, so those are written first.
    met = stage(different.join(meeting.hint("merge"), "anchor").select("anchor", "ahead", "around", "n", "passage"), "repeats-met")
    pieces = met.repartitionByRange("anchor", "passage").sortWithinPartitions("anchor", "passage")
    pieces = pieces.mapInPandas(_sort_meetings, "anchor long, passage long, n long, from int, to int, content binary")
    content = F.when(F.col("content").isNotNull(), F.xxhash64("content")).alias("content")
    pieces = stage(pieces.select("anchor", "passage", "n", "from", "to", content), "repeats-pieces")
    spans = ["anchor", "passage", "from", "to"]
    strings_at_ends = pieces.where("content is not null")
    common = strings_at_ends.groupBy("anchor", "content").agg(F.count("*").alias("pieces")).where("pieces > 1").drop("pieces")
    # Strings of a passage that occurs several times are in ``whole``.
    across = strings_at_ends.where("n = 1").join(common, ["anchor", "content"]).select(spans)
    return whole.union(pieces.where("content is null").select(spans)).union(across)


def _span(start: Column, end: Column) -> Column:
    """A span as one number, which is a quarter of a struct's size in a shuffle."""
    return F.shiftleft(start.cast("long"), 32).bitwiseOR(end.cast("long"))


def _merge(spans: np.ndarray) -> list[dict]:
    """Maximal spans that cover the given ones."""
    spans = np.sort(spans)
    start, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return [{"from": a, "to": b} for a, b in zip(start[np.append(0, new)].tolist(), end[np.append(new - 1, -1)].tolist())]


def _kept(text: str | None, spans) -> bytes:
    """The bytes outside the spans."""
    data = _utf8(text)
    edges = [0, *[e for s in (spans if spans is not None else ()) for e in (s["from"], s["to"])], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Repeated bytes of every text as maximal spans: ``row, size, spans``, one row per text that has any.

    ``row`` and ``size`` are as ``keyed`` adds them.
    """
    with batch_rows(docs.sparkSession, ROWS):
        return _find_repeats(keyed(docs))


def _find_repeats(docs: DataFrame) -> DataFrame:
    anchors = docs.select("content", "text").mapInPandas(_short_anchors, "content long, short long, n int")
    of_short = anchors.groupBy("short").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.max("n").alias("n"))
    shared = stage(of_short.where("low < high or n > 1").select("short"), "repeats-shared")
    texts = stage(docs.groupBy("content", "size").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "repeats-texts")
    by_text = anchors.select("content", "short").join(shared, "short").groupBy("content").agg(F.collect_set("short").alias("shared"))
    by_row = stage(by_text.join(texts.select("content", "row"), "content").select("row", "shared"), "repeats-rows")
    # Both sides of these joins grow with the corpus, so neither is to be broadcast at any size.
    found = docs.select("row", "text").join(by_row.hint("merge"), "row")
    found = stage(found.mapInPandas(_shared_passages, "row long, size int, first int, anchor long, ahead int, around binary"), "repeats-passages")
    repeats = stage(_repeats(found), "repeats-found")
    places = found.select("row", "size", "first", "anchor", F.xxhash64("ahead", "around").alias("passage")).join(repeats.hint("merge"), ["anchor", "passage"])
    places = places.select("row", "size", _span(F.col("first") + F.col("from"), F.col("first") + F.col("to") + (LENGTH - 1)).alias("span"))
    copied = texts.where((F.col("copies") > 1) & (F.col("size") >= LENGTH)).select("content", "size")
    copies = docs.select("row", "content", "size").join(copied, ["content", "size"]).select("row", "size", _span(F.lit(0), F.col("size")).alias("span"))

    @F.pandas_udf("array<struct<from: int, to: int>>")
    def merge(spans: pd.Series) -> pd.Series:
        return spans.map(_merge)

    spans = places.union(copies).groupBy("row", "size").agg(F.collect_set("span").alias("spans"))
    return stage(spans.select("row", "size", merge("spans").alias("spans")), "repeats-spans")


def keyed(docs: DataFrame) -> DataFrame:
    """Add hashes and the size of each text.

    ``size`` is the text's bytes.  With it ``row``, a hash of id and text, names a row, and
    ``content``, a hash of the text, names all rows with equal texts.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text", F.xxhash64("doc_id", text).alias("row"), F.xxhash64(text).alias("content"), F.octet_length(text).alias("size"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated string of ``LENGTH`` bytes out of the texts.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, for each row,
    ``doc_id, n_bytes, spans, kept, kept_sha256``: ``spans`` are the maximal removed runs as byte offsets, ``kept``
    the remaining UTF-8 bytes.  Matches never cross texts, but may overlap within one; all are
    judged on the input, so the first occurrence goes as well.  A null text counts as empty.
    """

    @F.pandas_udf("kept binary, kept_sha256 string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept = [_kept(t, s) for t, s in zip(text, spans)]
        return pd.DataFrame({"kept": kept, "kept_sha256": [sha256(k).hexdigest() for k in kept]})

    rows = keyed(docs).join(find_repeats(docs).hint("merge"), ["row", "size"], "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<from: int, to: int>>")).alias("spans")
    return rows.select("doc_id", F.col("size").cast("long").alias("n_bytes"), spans, cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "spans", "cut.*")
