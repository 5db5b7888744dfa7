"""Toxicity by multiple-instance learning: a document is toxic if any of its sentences is.

Only documents carry labels.  Sentence scores combine by noisy-or into the
document's score, so training on document labels teaches the model which
sentences offend.  A word counts through the one of its features (itself or
its beginnings) that marks toxic documents most clearly, so unseen forms of a
known word are recognised too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.memory import frees_memory
from tripscope.llm.samples import sample_rows
from tripscope.sources.workspace import new_run_dir

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = ".,;:!?\"'()[]{}<>*_-"
FEATURE_BITS = 24
#: Least log-likelihood ratio of a feature that marks toxic documents.
LEAST_EVIDENCE = 9.0
#: About 30 MB of remembered words in each task.
WORDS_KEPT = 100_000


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its first four to six letters."""
    word = word.strip(EDGES).lower()
    if not word:
        return []
    parts = ["=" + word] + [word[:n] for n in (4, 5, 6) if len(word) >= n]
    return [crc32(part.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for part in parts]


class WordTable(dict):
    """Remembers what ``make`` gives for each word, for a bounded number of words."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = self.make(word)
        return value


def fit_sentences(
    features: np.ndarray,
    sentences: np.ndarray,
    documents: np.ndarray,
    plain: np.ndarray,
    labels: np.ndarray,
    size: int,
    steps: int = 300,
) -> tuple[float, np.ndarray]:
    """Bias and feature weights of the sentence model, learned from document labels.

    ``features[i]`` occurs in sentence ``sentences[i]``; ``documents`` gives
    each sentence's document and ``plain`` each document's number of further
    sentences without any feature.
    """
    count, bias, weights = len(documents), -6.0, np.zeros(size)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = np.clip(bias + np.bincount(sentences, weights[features], count), -30, 30)
        # Noisy-or: a document is clean if all its sentences are.
        clean = np.bincount(documents, np.logaddexp(0, logits), len(labels)) + plain * np.logaddexp(0, bias)
        pull = np.where(labels == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) / len(labels)
        slope = pull[documents] / (1 + np.exp(-logits))
        grad = np.r_[slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias)), np.bincount(features, slope[sentences], size)]
        first += 0.1 * (grad - first)
        second += 0.01 * (grad**2 - second)
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        bias, weights = bias - move[0], weights - move[1:]
    return float(bias), weights


def _associated(labelled: DataFrame, most: int) -> dict[int, int]:
    """Features found more often in toxic documents, strongest evidence first, numbered from 0."""

    @frees_memory
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTable(word_features)
        for frame in frames:
            seen = [[], []]
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].extend(set().union(*map(known.__getitem__, set(text.split()))))
            for toxic, found in enumerate(seen):
                ids, n = np.unique(np.array(found, np.int64), return_counts=True)
                yield pd.DataFrame({"feature": ids, "toxic": n * toxic, "clean": n * (1 - toxic)})

    total = labelled.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    toxic_rows, clean_rows = float(total.get(1, 0)), float(total.get(0, 0))
    if not toxic_rows:
        return {}
    counts = labelled.select("text", "toxic").mapInPandas(count, "feature long, toxic long, clean long").groupBy("feature")
    rate = toxic_rows / (toxic_rows + clean_rows)
    t, n = F.sum("toxic"), F.sum("toxic") + F.sum("clean")
    rest = n - t
    evidence = t * F.log(t / (n * rate)) + F.when(rest > 0, rest * F.log(rest / (n * max(1 - rate, 1e-9)))).otherwise(0)
    best = counts.agg(t.alias("t"), n.alias("n"), evidence.alias("evidence")).filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("t") > F.col("n") * rate))
    chosen = best.orderBy(F.desc("evidence"), "feature").limit(most).select("feature").toPandas()["feature"]
    return {int(feature): place for place, feature in enumerate(chosen)}


def fit_toxicity(spark: SparkSession, labelled: DataFrame, most_documents: int = 30_000, most_features: int = 16_384, id_column: str = "doc_id") -> tuple[float, dict[int, float]]:
    """Learn the sentence model from ``(id, text, toxic)`` rows; returns its bias and feature weights, strongest evidence first.

    At most about ``most_documents`` labelled rows are used, drawn by a hash
    of id and text; features come from the same rows.  Rows without a label
    or text are left out.  Without toxic examples the model finds nothing.
    """
    rows = labelled.filter("text IS NOT NULL AND toxic IN (0, 1)")
    path = f"{new_run_dir(spark, 'toxicity')}/labelled"
    sample_rows(rows, id_column, "text", most_documents).select("text", F.col("toxic").cast("int")).write.parquet(path)
    rows = spark.read.parquet(path)
    places = _associated(rows, most_features)
    if not places:
        return -20.0, {}

    @frees_memory
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTable(lambda word: sorted(places[f] for f in word_features(word) if f in places)[:1])
        for frame in frames:
            found = [[[f for word in s.split() for f in known[word]] for s in SENTENCE.findall(text)] for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "toxic": frame["toxic"],
                    "plain": [sum(not s for s in document) for document in found],
                    "lengths": [[len(s) for s in document if s] for document in found],
                    "features": [[f for s in document for f in s] for document in found],
                }
            )

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = [np.array(own, int) for own in frame["lengths"]]
        each = np.concatenate(lengths)
        bias, weights = fit_sentences(
            np.concatenate([np.array(own, int) for own in frame["features"]]),
            np.repeat(np.arange(len(each)), each),
            np.repeat(np.arange(len(frame)), [len(own) for own in lengths]),
            frame["plain"].to_numpy(),
            frame["toxic"].to_numpy(),
            len(places),
        )
        return pd.DataFrame({"place": np.arange(-1, len(weights)), "weight": np.r_[bias, weights]})

    described = rows.mapInPandas(describe, "toxic int, plain int, lengths array<int>, features array<int>")
    fitted = described.groupBy().applyInPandas(train, "place int, weight double").toPandas()
    weights = dict(zip(fitted["place"], fitted["weight"]))
    return float(weights[-1]), {feature: float(weights[place]) for feature, place in places.items()}


def score_toxicity(documents: DataFrame, text_column: str, model: tuple[float, dict[int, float]], offending: float = 0.3) -> DataFrame:
    """Documents with ``toxic_score`` (0 to 1) and their offending sentences.

    ``toxic_sentences`` lists (start, length, score), in code points, of each
    sentence scored at least ``offending``.  All columns stay; existing ones
    of the two new names are replaced.  A NULL or empty text scores 0.
    """
    bias, weights = model
    places = {feature: place for place, feature in enumerate(weights)}

    def weigh(word: str) -> float:
        found = [f for f in word_features(word) if f in places]
        return weights[min(found, key=places.__getitem__)] if found else 0.0

    @frees_memory
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordTable(weigh)
        quiet = np.logaddexp(0, bias)
        for texts in columns:
            scores, found = [], []
            for text in texts:
                clean, own = 0.0, []
                for sentence in SENTENCE.finditer(text or ""):
                    if weight := sum(map(known.__getitem__, sentence[0].split())):
                        nothing = np.logaddexp(0, bias + weight)
                        clean -= nothing
                        if (chance := -np.expm1(-nothing)) >= offending:
                            own.append((sentence.start(), sentence.end() - sentence.start(), float(chance)))
                    else:
                        clean -= quiet
                scores.append(float(-np.expm1(clean)))
                found.append(own)
            yield pd.DataFrame({"score": scores, "sentences": [[dict(zip(("start", "length", "score"), s)) for s in own] for own in found]})

    kind = "score double, sentences array<struct<start:int,length:int,score:double>>"
    scored = F.pandas_udf(score, kind)(F.col(f"`{text_column}`").cast("string"))
    return documents.withColumn("toxic_score", scored).withColumns(
        {"toxic_sentences": F.col("toxic_score.sentences"), "toxic_score": F.col("toxic_score.score")}
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
