"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripscope.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[:at] + longer[at + 1 :] == shorter for at in range(len(longer)))


def expected(words, least_length, least_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, n, len(near[word]), counts.get(form)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_variants_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(spelling, "PART_WORDS", 40)
    draw = random.Random(seed)
    kinds = ["".join(draw.choices("aabé", k=draw.randint(2, 6))) for _ in range(300)] + [None]
    words = [w for w in kinds for _ in range(draw.choice([1, 2, 3, 40, 900]))]
    # Made-up long runs, one letter apart.
    words += ["a" * 3000] * 2 + ["a" * 2999 + "b"] * 50 + ["\U0001f600" + "b" * 70] * 3 + ["b" * 70] * 40
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling.group_spellings(spark, rows, "word", least_length=3, ratio=3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(words, 3, 2, 3), key=str)


def test_no_words(spark):
    assert spelling.group_spellings(spark, spark.createDataFrame([(None,)], "w string"), "w").count() == 0


def test_letter_runs(spark):
    row = spark.createDataFrame([("AbÉx, y_zİQ1",)], "t string").select(spelling.letter_runs(F.col("t")).alias("r")).first()
    assert row["r"] == ["abÉx", "y", "z", "q"]
