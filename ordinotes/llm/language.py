"""Language identification by unigram pieces, summed over all segmentations.

A public tokenizer's vocabulary supplies the pieces.  Each language has its own
piece probabilities.  A word can be cut into pieces in many ways; its probability
is the sum over all of them, which a forward pass over the word's characters
gives without listing any.  A text's score is the product over its words.

Piece probabilities are learned by expectation maximisation from the word counts
of a bounded sample of documents per language.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import free_name, stage

#: A letter, then letters and the marks that combine with them, such as vowel signs.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
#: Characters of the parts in which words are learned from, and after which a running sum is rescaled.
SPAN = 20
#: Characters of the words that are scored at once, each counted as long as the longest.
TOGETHER = 40_000
#: Probability of a character that no piece covers.
UNKNOWN = 1e-7
#: Odd multipliers of the pieces' polynomial hash.
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Words whose scores a task keeps.
KEPT = 200_000


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of letters, with the mark of a word's start, from a SentencePiece model file.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor()
    model.Load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.IdToPiece(i).lower() for i in range(model.GetPieceSize())}
    return sorted(p for p in pieces if p and regex.fullmatch(r"▁?[\p{L}\p{M}]*", p))


def words(text: str | None) -> list[str]:
    """Runs of letters and their combining marks in lower case, each with the mark of a word's start."""
    return ["▁" + w for w in LETTERS.findall((text or "").lower())]


def parts(word: str) -> list[str]:
    """``word`` cut into consecutive parts of at most ``SPAN`` characters."""
    return [word[a:a + SPAN] for a in range(0, len(word), SPAN)]


def _codes(text: str) -> np.ndarray:
    """Code points, from 1; spread over all bits so that a polynomial of them is a usable hash."""
    return (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)) * SPREAD


@dataclass
class PieceModel:
    """``probabilities[piece, language]``; one row more stands for no piece."""

    languages: list[str]
    pieces: dict[str, int]
    probabilities: np.ndarray
    kept: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        """Sorted hashes of the pieces, and which leading bits occur among them."""
        hashes = np.zeros(len(self.pieces), dtype=np.uint64)
        for i, piece in enumerate(self.pieces):
            codes = _codes(piece)
            hashes[i] = (codes * BASE ** np.arange(len(codes), dtype=np.uint64)[::-1]).sum()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[hashes >> np.uint64(44)] = True
        self.longest = max(map(len, self.pieces), default=1)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": {}}

    def lattice(self, parts: list[str]) -> np.ndarray:
        """Piece that ends at each character with each length: ``[part, end, length - 1]``, -1 if none."""
        ends = np.array([len(p) for p in parts])
        longest = int(ends.max())
        chars = np.zeros((len(parts), longest), dtype=np.uint64)
        chars[np.arange(longest) < ends[:, None]] = _codes("".join(parts))
        ids = np.full((len(parts), longest, self.longest), -1, dtype=np.int32)
        if not len(self.hashes):
            return ids
        hashed = np.zeros_like(chars)
        for length in range(min(self.longest, longest)):
            hashed = chars[:, length:] + (hashed[:, :-1] if length else hashed) * BASE
            # Most parts of a word are no piece, which a small table tells before the search.
            row, start = np.nonzero(self.present[hashed >> np.uint64(44)])
            value = hashed[row, start]
            at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            same = self.hashes[at] == value
            ids[row[same], start[same] + length, length] = self.order[at[same]]
        return ids

    def forward(self, ids: np.ndarray) -> np.ndarray:
        """Probability of each part's first characters, summed over their segmentations."""
        sums = np.zeros((ids.shape[1] + 1, ids.shape[0], len(self.languages)))
        sums[0] = 1
        for end in range(ids.shape[1]):
            for length in range(min(self.longest, end + 1)):
                piece = ids[:, end, length]
                if length == 0:
                    sums[end + 1] += sums[end] * np.where(piece[:, None] >= 0, self.probabilities[piece], UNKNOWN)
                elif (some := np.flatnonzero(piece >= 0)).size:
                    sums[end + 1, some] += sums[end - length, some] * self.probabilities[piece[some]]
        return sums

    def log_sums(self, found: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over its segmentations.

        Only the sums that a piece can still reach back to are kept.  They are rescaled
        on the way, so a word of any length neither vanishes nor needs to be cut.
        """
        ids, ends = self.lattice(found), np.array([len(w) for w in found])
        scale, out = np.zeros((2, len(found), len(self.languages)))
        back = [np.ones_like(scale)]
        for end in range(ids.shape[1]):
            piece = ids[:, end, 0]
            now = back[0] * np.where(piece[:, None] >= 0, self.probabilities[piece], UNKNOWN)
            for length in range(1, len(back)):
                piece = ids[:, end, length]
                if (some := np.flatnonzero(piece >= 0)).size:
                    now[some] += back[length][some] * self.probabilities[piece[some]]
            back = [now, *back[:self.longest - 1]]
            if (end + 1) % SPAN == 0:
                scale += np.log(now)
                back = [b / now for b in back]
            if (done := np.flatnonzero(ends == end + 1)).size:
                out[done] = np.log(back[0][done]) + scale[done]
        return out

    def word_scores(self, found: list[str]) -> np.ndarray:
        """``log_sums`` of words of any lengths, remembering those seen before."""
        new = [w for w in found if w not in self.kept]
        if len(self.kept) + len(new) > KEPT:
            self.kept.clear()
            new = found
        new = sorted(new, key=len)
        start = 0
        while start < len(new):
            some = new[start:start + 2_000]
            some = some[:max(1, TOGETHER // len(some[-1]))]
            self.kept.update(zip(some, self.log_sums(some)))
            start += len(some)
        return np.array([self.kept[w] for w in found]).reshape(len(found), len(self.languages))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share; ``und`` and 0 without a letter."""
        counts = [Counter(words(t)) for t in texts]
        found = list(dict.fromkeys(w for c in counts for w in c))
        place = {w: i for i, w in enumerate(found)}
        out = []
        scores = np.concatenate([self.word_scores(found[a:a + KEPT // 2]) for a in range(0, len(found), KEPT // 2)]) if found else None
        for c in counts:
            if not c or not self.languages:
                out.append(("und", 0.0))
                continue
            total = np.array(list(c.values())) @ scores[[place[w] for w in c]]
            share = np.exp(total - total.max())
            best = int(np.argmax(share))
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def train(counts: dict[tuple[str, str], int], pieces: list[str], rounds: int = 4, smoothing: float = 0.05) -> PieceModel:
    """Expectation maximisation over ``counts`` of (language, word)."""
    languages = sorted({lang for lang, _ in counts})
    n = len(languages)
    model = PieceModel(languages, {p: i for i, p in enumerate(pieces)}, np.vstack((np.full((len(pieces), n), 1 / max(1, len(pieces))), np.zeros((1, n)))))
    found = sorted({p for _, w in counts for p in parts(w)}, key=lambda w: (len(w), w))
    place = {w: i for i, w in enumerate(found)}
    weight = np.zeros((len(found), n))
    for (lang, w), c in counts.items():
        for p in parts(w):
            weight[place[p], languages.index(lang)] += c
    batches = [(model.lattice(found[a:a + 5_000]), np.array([len(w) for w in found[a:a + 5_000]]), weight[a:a + 5_000]) for a in range(0, len(found), 5_000)]
    for _ in range(rounds):
        expected = np.full((len(pieces), n), smoothing)
        for ids, ends, w in batches:
            ahead = model.forward(ids)
            total = ahead[ends, np.arange(len(ends))]
            behind = np.zeros_like(ahead)
            behind[ends, np.arange(len(ends))] = w / total
            for end in range(ids.shape[1] - 1, -1, -1):
                for length in range(min(model.longest, end + 1)):
                    some = np.flatnonzero(ids[:, end, length] >= 0)
                    piece = ids[some, end, length]
                    flow = behind[end + 1, some] * model.probabilities[piece]
                    np.add.at(expected, piece, flow * ahead[end - length, some])
                    behind[end - length, some] += flow
                    if length == 0:
                        none = np.flatnonzero(ids[:, end, 0] < 0)
                        behind[end, none] += behind[end + 1, none] * UNKNOWN
        model.probabilities[:-1] = expected / expected.sum(axis=0)
    return model


def fit(docs: DataFrame, language: Column | str = "lang", pieces: list[str] | None = None, sample: int = 400) -> PieceModel:
    """Learn from about ``sample`` different texts of each language, chosen by their hash.

    Copies of a text count once, so they neither crowd out a language's other texts nor add to the sample.
    Words are counted in parts of ``SPAN`` characters; when scored, they are whole.  Of each language the
    ``200 * sample`` most frequent parts are used, so what reaches the driver grows with the languages only.
    Rows with a null language are left out.  Without any, the model has no language and
    predicts ``und``.
    """
    language = F.col(language) if isinstance(language, str) else language
    known = docs.select(language.cast("string").alias("language"), "text", F.xxhash64("text").alias("key")).where("language is not null and text is not null")
    sizes = known.groupBy("language").agg(F.countDistinct("key").alias("texts"))
    draw = F.pmod("key", F.lit(1_000_000)) / 1e6
    chosen = known.join(F.broadcast(sizes), "language").where(draw * F.col("texts") < sample)
    chosen = chosen.dropDuplicates(["language", "key"]).select("language", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts: Counter = Counter()
            for lang, text in zip(b["language"], b["text"]):
                counts.update((lang, p) for w in words(text) for p in parts(w))
            yield pd.DataFrame([(lang, w, c) for (lang, w), c in counts.items()], columns=["language", "word", "n"])

    counted = chosen.mapInPandas(run, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))
    counted = stage(counted, "language-words")
    # Common words teach most; the bound keeps what reaches the driver small.
    got = []
    for r in counted.select("language").distinct().collect():
        got += counted.where(F.col("language") == r.language).orderBy(F.desc("n"), "word").limit(200 * sample).collect()
    return train({(r.language, r.word): r.n for r in got}, pieces if pieces is not None else vocabulary())


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the predicted language and its share of the probability.

    A null text or one without a letter gives ``und`` and 0.  Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        out = [p for a in range(0, len(text), 500) for p in model.predict(text.iloc[a:a + 500].tolist())]
        return pd.DataFrame(out, columns=["lang_pred", "lang_score"])

    result = free_name(docs, "predicted")
    return docs.withColumn(result, predict("text")).select(*docs.columns, f"{result}.*")
