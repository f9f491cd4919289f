"""Language identification against a sum over every segmentation, on small invented words."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordinotes.llm import language
from ordinotes.llm.language import UNKNOWN, PieceModel


def segmentations(word: str) -> list[list[str]]:
    return [[word[:i], *rest] for i in range(1, len(word) + 1) for rest in segmentations(word[i:])] if word else [[]]


@pytest.fixture(scope="module")
def model():
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "▁a", "abbaabbaabba"]
    rng = np.random.default_rng(3)
    return PieceModel(["x", "y"], {p: i for i, p in enumerate(pieces)}, np.vstack((rng.random((len(pieces), 2)) / 9, np.zeros((1, 2)))))


def test_scores_sum_all_segmentations(model):
    def probability(piece: str, lang: int) -> float:
        if piece in model.pieces:
            return model.probabilities[model.pieces[piece], lang]
        return UNKNOWN if len(piece) == 1 else 0.0

    found = ["▁", "▁a", "▁abba", "▁czab", "▁abbaabbaabba", "aabaab"]
    expected = [[math.log(sum(math.prod(probability(p, lang) for p in cut) for cut in segmentations(w))) for lang in (0, 1)] for w in found]
    assert np.allclose(model.word_scores(found), expected)


def test_long_words_are_scored_whole(model):
    # Only a and ab cover the word, so a plain recursion over its characters gives the sum.
    few = PieceModel(["x"], {"a": 0, "ab": 1, "b": 2}, np.array([[0.2], [0.3], [0.1], [0.0]]))
    word = "aab" * 5_000
    one, two = 1.0, 0.0
    logs = 0.0
    for before, c in zip(" " + word, word):
        now = one * (0.2 if c == "a" else 0.1) + (two * 0.3 if before + c == "ab" else 0.0)
        logs += math.log(now)
        one, two = 1.0, one / now
    assert np.allclose(few.word_scores([word, "a"]), [[logs], [math.log(0.2)]])


def test_words_hold_letters_and_their_marks_only():
    assert language.words("½ ² Ⅷ 12 _ ́") == []
    assert language.words("हिन्दी में Café") == ["▁हिन्दी", "▁में", "▁café"]


def test_columns_of_any_name_stay(spark, model):
    docs = spark.createDataFrame([("½", 1, 2, "z"), ("ab", 3, 4, "z"), (None, 5, 6, None), ("", 7, 8, None)], "text string, predicted int, PREDICTED_ int, lang_pred string")
    got = language.identify(docs, model)
    assert got.columns == ["text", "predicted", "PREDICTED_", "lang_pred", "lang_score"]
    assert [(r.predicted, r.lang_pred == "und", r.lang_score > 0) for r in got.collect()] == [(1, True, False), (3, False, True), (5, True, False), (7, True, False)]
    assert language.identify(docs.limit(0), model).collect() == []


def test_without_labelled_texts_all_are_undetermined(spark):
    docs = spark.createDataFrame([("ab", None), (None, "x")], "text string, lang string")
    assert [r.lang_pred for r in language.identify(docs, language.fit(docs, pieces=["a"])).collect()] == ["und", "und"]
