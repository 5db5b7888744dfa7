"""Text scores against a plain Python model with counted n-grams."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import language_model

# Made up for the test: repeated and odd texts.
TEXTS = [
    "the cat sat on the mat",
    "The cat\tSAT on the  mat ",
    "the cat ate the rat",
    "the cat ate the rat",
    "",
    None,
    " \n ",
    "Ärger   ärger x y",
    "unseen words only here",
    "cat " * 3000 + "mat",
]


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [" "]


def expected(texts, learned, order, prior):
    counts = Counter()
    for text, used in zip(texts, learned):
        run = [" ", *tokens(text)]
        for size in range(1, order + 1):
            for end in range(max(size, 2), len(run) + 1):
                counts[tuple(run[end - size : end])] += bool(used)
    known = {gram: n for gram, n in counts.items() if len(gram) == 1 and n}
    total = sum(known.values())

    def chance(history, word):
        if not history:
            return (counts[word,] + 1) / (total + len(known) + 1)
        seen = counts[history]
        return (counts[*history, word] + prior * chance(history[1:], word)) / (seen + prior)

    for text in texts:
        run = [" ", *tokens(text)]
        base = sum(math.log10(chance((), word)) for word in run[1:])
        score = sum(math.log10(chance(tuple(run[max(0, at - order + 1) : at]), run[at])) for at in range(1, len(run)))
        yield len(run) - 1, sum((word,) in known for word in run[1:]), total, base, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counted_ngrams(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 60)
    monkeypatch.setattr(language_model, "PART_GRAMS", 500)
    learned = [at != 8 for at in range(len(TEXTS))]
    rows = spark.createDataFrame(
        [(at, text, used, "x") for at, (text, used) in enumerate(zip(TEXTS, learned))], "id long, text string, used boolean, score string"
    )
    found = language_model.score_texts(spark, rows.repartition(3), "id", "text", F.col("used"), order, prior=2.5)
    got = np.array([row[1:] for row in found.orderBy("id").collect()], float)
    assert np.allclose(got, list(expected(TEXTS, learned, order, 2.5)), rtol=1e-9)


def test_chances_of_all_continuations_add_up_to_one(spark):
    texts = ["a b a c", "a b b", "", "c"]
    asked = ["a a", "a b", "a c", "a unknown", "a"]
    rows = spark.createDataFrame([(at, text, at < len(texts)) for at, text in enumerate(texts + asked + ["a"])], "id int, text string, used boolean")
    scores = {r["id"]: r["score"] for r in language_model.score_texts(spark, rows, "id", "text", F.col("used")).collect()}
    # Every text's end follows its last word, so take its chance out again by the model's own rule.
    n = {"a": 3, "b": 3, "c": 2}
    ends = {"a": 0, "b": 1, "c": 2, "unknown": 0}
    single_end = 5 / 17
    after = {word: (ends[word] + 10 * single_end) / (n.get(word, 0) + 10) for word in ends}
    start_a = 10 ** scores[8] / after["a"]
    total = sum(10 ** scores[4 + at] / after[word] for at, word in enumerate(["a", "b", "c", "unknown"])) + 10 ** scores[8]
    assert math.isclose(total, start_a, rel_tol=1e-9)


def test_nothing_to_learn_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", None)], "id int, text string, used boolean")
    found = language_model.score_texts(spark, rows, "id", "text", F.col("used")).first()
    assert tuple(found) == (1, 3, 0, 0, 0.0, 0.0)
    assert language_model.score_texts(spark, rows.limit(0), "id", "text", F.col("used")).count() == 0
