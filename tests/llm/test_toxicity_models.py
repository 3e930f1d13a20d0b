"""The class-conditional word models against a plain version, and what they can learn."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grocerlens.llm.toxicity import DISCOUNT, PAIR, WORD, _fit_logistic, count_expressions, likelihoods, score_toxicity
from grocerlens.llm.words import letter_word_hashes


def _hash(word: str) -> int:
    return int(letter_word_hashes(word).view(np.int64)[0])


def plain_likelihoods(texts: list[tuple[str, int]]) -> dict[tuple[int, int, int], tuple[float, float]]:
    """Probabilities of every word, alone and after another, in ordinary and in toxic text."""
    pairs, words = (Counter(), Counter()), (Counter(), Counter())
    for text, toxic in texts:
        own = text.split()
        pairs[toxic].update(set(zip(own, own[1:], strict=False)))
        words[toxic].update(set(own))
    before = defaultdict(set)
    for first, second in [*pairs[0], *pairs[1]]:
        before[second].add(first)
    vocabulary = set(words[0]) | set(words[1])
    places = {word: len(before[word]) + 0.5 for word in vocabulary}

    def single(word, kind):
        taken = sum(min(count, DISCOUNT) for count in words[kind].values())
        left = max(words[kind][word] - DISCOUNT, 0)
        return (left + taken * places[word] / sum(places.values())) / sum(words[kind].values())

    def after(first, second, kind):
        counts = [count for (one, _), count in pairs[kind].items() if one == first]
        if not counts:
            return single(second, kind)
        taken = sum(min(count, DISCOUNT) for count in counts)
        return (max(pairs[kind][first, second] - DISCOUNT, 0) + taken * single(second, kind)) / sum(counts)

    # what a model says of all words, after any word, adds up to one
    assert sum(after("w1", word, 0) for word in vocabulary) == pytest.approx(1)
    found = {(WORD, 0, _hash(word)): (single(word, 0), single(word, 1)) for word in vocabulary if words[1][word] > DISCOUNT}
    for (first, second), count in pairs[1].items():
        if count > DISCOUNT:
            found[PAIR, _hash(first), _hash(second)] = (after(first, second, 0), after(first, second, 1))
    return found


def test_likelihoods_equal_a_plain_version(spark):
    random = np.random.default_rng(5)
    texts = [(" ".join(f"w{i}" for i in random.zipf(1.5, 30) % 40), int(i % 3 == 0)) for i in range(60)]
    labelled = spark.createDataFrame([(text, toxic, i % 2) for i, (text, toxic) in enumerate(texts)], "text string, toxic int, half int")
    expected = plain_likelihoods(texts)
    rows = likelihoods(count_expressions(labelled)).where(F.col("level").isin(PAIR, WORD)).collect()
    found = {(row.level, row.context, row.unit): (row.ordinary_all, row.toxic_all) for row in rows}
    assert found.keys() == expected.keys() and any(level == PAIR for level, _, _ in found)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_ordinary_words_abusive_side_by_side_are_learned(spark):
    # made-up abuse: "soft" and "pear" are harmless alone, in every text, and abusive together
    random = np.random.default_rng(6)
    rows = []
    for i in range(600):
        words = [f"word{n}" for n in random.integers(0, 300, 60)]
        if i % 4:
            words[10], words[40] = "soft", "pear"
        else:
            words[20:22] = ["soft", "pear"]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {row.doc_id: row.score for row in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600))


def test_curve_fits_classes_that_lie_far_apart():
    random = np.random.default_rng(0)
    labels = (np.arange(20_000) % 100 == 0).astype(float)
    features = np.abs(random.normal(0, 0.5, (20_000, 3))) + labels[:, None] * random.uniform(5, 30, (20_000, 3))
    *weights, start = _fit_logistic(features, labels)
    level = features @ weights + start
    assert level[labels == 1].min() > 0 > level[labels == 0].max()


def test_odd_rows_keep_their_columns_and_score_alike(spark):
    # made-up rows: repeated ones, null ids and texts, and columns named like those used inside
    rows = [(1, "same text", 7, "a"), (1, "same text", 7, "a"), (None, "no id", 8, None), (None, None, 9, "b"), (2, "", 9, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, own_id int, text_hash string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (5, 3)], "doc_id bigint, toxic int")
    found = score_toxicity(docs, labels)
    assert found.columns == [*docs.columns, "score"]
    assert sorted(map(str, found.drop("score").collect())) == sorted(map(str, docs.collect()))
    assert found.where("doc_id = 1").select("score").distinct().count() == 1
    assert score_toxicity(docs.limit(0), labels).count() == 0
