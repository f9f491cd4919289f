"""Quality classifier: a factorisation machine over words, structure and metadata.

A document becomes a sparse vector: its words hashed to ``BUCKETS`` places, and
levels of statistics such as the share of its most common word, of symbols or of
repeated lines.  The machine adds a weight per feature and the product of each
pair of features' short factors.  With ``s`` the sum of the active factors, all
pairs together are ``(s * s - sum of squares) / 2``, so a score takes time linear
in the number of features.

The model is fitted on a bounded sample of labelled documents; scoring covers
every whole text and runs where the data lie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places for hashed words, and for the levels of each statistic.
BUCKETS, LEVELS = 1 << 15, 12
SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
STATISTICS = 9


def _levels(words: list[str], counts: Counter, text: str, metadata: list[float]) -> list[int]:
    """Level of each statistic of the text, then of each metadata value."""
    n, chars = max(1, len(words)), max(1, len(text))
    lines = text.split("\n")
    letters = text.lower()
    shares = (
        counts.most_common(1)[0][1] / n if counts else 1.0,
        len(counts) / n,
        len(SYMBOL.findall(text)) / n,
        sum(map(str.isdigit, text)) / chars if any(d in text for d in "0123456789") else 0.0,
        sum(a != b for a, b in zip(text, letters)) / chars if len(letters) == len(text) else 0.0,
        1 - len(set(lines)) / len(lines),
        sum(map(len, words)) / n / 20,
    )
    levels = [min(LEVELS - 1, int(np.sqrt(min(1.0, s)) * LEVELS)) for s in shares]
    levels += [min(LEVELS - 1, int(np.log2(1 + v) * 0.7)) for v in (n, len(lines))]
    return levels + [min(LEVELS - 1, int(np.log2(1 + max(0.0, v)) * 0.6)) if v == v else 0 for v in metadata]


def features(text: str | None, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    hashed = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in counts), dtype=np.int32, count=len(counts))
    levels = _levels(words, counts, text, metadata)
    places = np.concatenate((hashed, BUCKETS + LEVELS * np.arange(len(levels), dtype=np.int32) + np.array(levels, dtype=np.int32)))
    values = np.full(len(places), 0.5 / np.sqrt(max(1, len(hashed))), dtype=np.float32)
    values[len(hashed):] = 1.0
    return places.astype(np.int32), values


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature and a row of factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, places: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[places] * values[:, None]
        total = scaled.sum(axis=0)
        return float(self.bias + self.weights[places] @ values + (total @ total - (scaled * scaled).sum()) / 2)

    def score(self, text: str | None, metadata: list[float]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text, metadata)), -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, rank: int = 4, epochs: int = 12, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss, in a fixed random order."""
    random = np.random.default_rng(7)
    weights, factors = np.zeros(size), random.normal(0, 0.02, (size, rank))
    seen_w, seen_f = np.full(size, 1e-3), np.full((size, rank), 1e-3)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            places, values = rows[i]
            v = factors[places]
            scaled = v * values[:, None]
            total = scaled.sum(axis=0)
            margin = bias + weights[places] @ values + (total @ total - (scaled * scaled).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            slope_w = error * values + decay * weights[places]
            slope_f = error * values[:, None] * (total - scaled) + decay * v
            # Hashed words may share a place; adding in place by index keeps one of them, which is harmless here.
            seen_w[places] += slope_w**2
            seen_f[places] += slope_f**2
            weights[places] -= rate * slope_w / np.sqrt(seen_w[places])
            factors[places] -= rate * slope_f / np.sqrt(seen_f[places])
            bias -= 0.005 * error
    return FactorisationMachine(bias, weights.astype(np.float32), factors.astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), sample: int = 5_000) -> FactorisationMachine:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, label`` (0 or 1); null labels are left out, and of
    conflicting ones the lower counts.  Without any label every score is 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    names = list(metadata)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [features(t, list(m)) for t, m in zip(b["text"], b[names].astype(float).to_numpy())]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "places": [p for p, _ in found], "values": [v for _, v in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.select("doc_id", "text", *names).join(F.broadcast(chosen), "doc_id").mapInPandas(run, f"doc_id {kind}, label int, places array<int>, values array<float>")
    # Repeated rows could exceed the sample, so the bound holds again.
    got = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    rows = [(np.asarray(p, dtype=np.int32), np.asarray(v, dtype=np.float32)) for p, v in zip(got["places"], got["values"])]
    size = BUCKETS + LEVELS * (STATISTICS + len(names))
    if not rows:
        return FactorisationMachine(0.0, np.zeros(size, dtype=np.float32), np.zeros((size, 1), dtype=np.float32))
    return train(rows, got["label"].to_numpy(dtype=float), size)


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",), column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1, higher for better texts, in ``column``.

    A null text counts as empty, and null metadata as absent; both still get a score.  A column that
    already has that name is replaced.
    """
    names = list(metadata)
    docs = docs.drop(column)

    @F.pandas_udf("double")
    def score(text: pd.Series, *more: pd.Series) -> pd.Series:
        known = np.column_stack([m.astype(float) for m in more]) if more else np.zeros((len(text), 0))
        return pd.Series([model.score(t, list(m)) for t, m in zip(text, known)], dtype=float)

    return docs.withColumn(column, score("text", *names))
