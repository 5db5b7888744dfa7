"""Log-probabilities of whole texts under an n-gram model learned from the corpus.

The model is a weighted backoff automaton.  Its states are the histories (up
to ``order`` - 1 tokens) seen in learning; a seen continuation is an arc with
the continuation's log-probability, and every history has a failure arc to
the history without its oldest token.  A text is read once from left to
right: follow failure arcs until the next token has an arc, take it, go on.

Probabilities are smoothed towards the shorter history,
``P(w|h) = (count(hw) + prior * P(w|shorter h)) / (count(h) + prior)``, which
needs nothing but counts, and end in ``(count(w) + 1) / (tokens + words + 1)``.

The whole model is larger than any one task may hold.  Texts are dealt with
in blocks of bounded size; each block asks for the counts of just those
n-grams that occur in it.  N-grams are known by 64-bit hashes and counted in
parts of the hash range, so a frequent n-gram adds one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.workspace import new_run_dir

BLOCK_BYTES = 4_000_000
PART_GRAMS = 1_000_000
#: The token behind every text, which is also the history of its first word; no word holds a space.
END = " "
#: Columns of a stored block and the kind of their numbers.
STORED = {"learned": "?", "lengths": "<i8", "words": "<i4", "hashes": "<u8"}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, the number (from 1) of every word, and hashes by number (0: the end)."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten()
    real = pc.not_equal(words, "")
    lengths = np.bincount(pc.list_parent_indices(split).filter(real), minlength=len(texts))
    coded = words.filter(real).dictionary_encode()
    spellings = np.array([END, *coded.dictionary.to_pylist()], object)
    return lengths, coded.indices.to_numpy() + 1, pd.util.hash_array(spellings, categorize=False)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of pairs of hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _pack(numbers: np.ndarray, kind: str) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses far better."""
    return np.ascontiguousarray(numbers.astype(kind, copy=False)).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


class Block:
    """The n-grams of some texts, numbered for each length.

    Every text is laid out as the end token, its words and the end token
    again.  ``grams[k - 1]`` holds the number of the k-gram that ends at each
    position (-1: it would begin before the text) and the hashes by number.
    """

    def __init__(self, lengths: np.ndarray, words: np.ndarray, hashes: np.ndarray, order: int) -> None:
        text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        tokens = np.zeros(len(words) + 2 * len(lengths), np.int64)
        tokens[np.arange(len(words)) + 2 * text + 1] = words
        self.bounds = np.r_[0, np.cumsum(lengths + 2)]
        self.text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 2)
        self.place = (np.arange(len(tokens)) - self.bounds[self.text]).astype(np.int32)
        self.grams = [(tokens, hashes)]
        for size in range(2, order + 1):
            shorter, known = self.grams[-1]
            ends = np.flatnonzero(self.place >= size - 1)
            _, first, inverse = np.unique(
                shorter[ends - 1] * len(hashes) + tokens[ends], return_index=True, return_inverse=True
            )
            numbers = np.full(len(tokens), -1)
            numbers[ends] = inverse
            at = ends[first]
            self.grams.append((numbers, _pair_hashes(known[shorter[at - 1]], hashes[tokens[at]])))

    def counts(self, size: int, learned: np.ndarray) -> np.ndarray:
        """How often each n-gram of ``size`` tokens occurs in the learned texts."""
        numbers, hashes = self.grams[size - 1]
        inside = learned[self.text] & (self.place >= max(1, size - 1))
        return np.bincount(numbers[inside], minlength=len(hashes))

    def scores(self, counts: list[np.ndarray], tokens: int, kinds: int, prior: float) -> tuple[np.ndarray, ...]:
        """Known tokens, sum of single-token log-probabilities and model log-probability of every text.

        ``counts[k - 1]`` holds the corpus counts of the k-grams by number.
        """
        seen = [count[numbers] for count, (numbers, _) in zip(counts, self.grams)]
        inside = self.place > 0
        chance = (seen[0] + 1) / (tokens + kinds + 1)
        arcs, failures = [np.log10(chance)], [np.zeros(len(chance))]
        known = np.bincount(self.text[inside & (seen[0] > 0)], minlength=len(self.bounds) - 1)
        base = np.bincount(self.text[inside], arcs[0][inside], len(self.bounds) - 1)
        for shorter, longer in zip(seen, seen[1:]):
            history = np.r_[0, shorter[:-1]]
            chance = (longer + prior * chance) / (history + prior)
            # A positive weight, which no log-probability has, marks a missing arc.
            arcs.append(np.where(longer > 0, np.log10(chance), 1.0))
            failures.append(np.log10(prior / (history + prior)))
        score = [
            _walk([a[begin:end].tolist() for a in arcs], [f[begin:end].tolist() for f in failures])
            for begin, end in zip(self.bounds, self.bounds[1:])
        ]
        return known, base, np.array(score, float)


def _walk(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Log-probability of one text, read from left to right.

    The state is the length of the known history before the token.
    """
    total, state, longest = 0.0, min(1, len(arcs) - 1), len(arcs) - 1
    for at in range(1, len(arcs[0])):
        while (weight := arcs[state][at]) > 0:
            total += failures[state][at]
            state -= 1
        total += weight
        if state < longest:
            state += 1
    return total


def _text_runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Begin and length of consecutive runs of texts of about ``BLOCK_BYTES`` each."""
    run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
    begins = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(texts)]
    return ((int(a), int(b - a)) for a, b in zip(begins, begins[1:]) if b > a)


def _read_blocks(texts: DataFrame) -> DataFrame:
    """Texts as blocks of word numbers with the hashes of their words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, length in _text_runs(batch.column(1)):
                ids, text, learned = batch.slice(begin, length).columns
                lengths, words, hashes = _words(text)
                row = [learned.to_numpy(zero_copy_only=False), lengths, words, hashes]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.ListArray.from_arrays(pa.array([0, length], pa.int32()), pa.concat_arrays([ids])),
                        *[pa.array([_pack(part, kind)], pa.binary()) for part, kind in zip(row, STORED.values())],
                        pa.array([len(words) + length]),
                    ],
                    ["block", "ids", "learned", "lengths", "words", "hashes", "tokens"],
                )
                block += 1

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        read, f"block long, ids array<{kind}>, learned binary, lengths binary, words binary, hashes binary, tokens long"
    )


def _load(block: dict, order: int) -> tuple[np.ndarray, Block]:
    """Which texts of a stored block are learned from, and its n-grams."""
    learned, *rest = (_unpack(block[name], kind) for name, kind in STORED.items())
    return learned, Block(*rest, order)


def _ask_for_counts(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """Each block's n-grams in hash order with their counts in the block, cut at the parts of the hash range."""
    cuts = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                learned, block = _load(row, order)
                for size, (_, hashes) in enumerate(block.grams, 1):
                    turn = np.argsort(hashes)
                    hashes, counts = hashes[turn], block.counts(size, learned)[turn]
                    ends = [*np.searchsorted(hashes, cuts).tolist(), len(hashes)]
                    rows = [
                        (row["block"], size, part, _pack(hashes[begin:end], "<u8"), _pack(counts[begin:end], "<i8"))
                        for part, (begin, end) in enumerate(zip([0, *ends], ends))
                        if begin < end
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    names = ["block", "size", "part", "grams", "counts"]
    wanted = blocks.select("block", "learned", "lengths", "words", "hashes")
    return wanted.mapInArrow(ask, "block long, size long, part long, grams binary, counts binary")


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts for every block that asks in one part of the hash range."""
    grams = np.concatenate([_unpack(packed, "<u8") for packed in asked["grams"].to_pylist()])
    counts = np.concatenate([_unpack(packed, "<i8") for packed in asked["counts"].to_pylist()])
    kinds, inverse = np.unique(grams, return_inverse=True)
    total = np.zeros(len(kinds), np.int64)
    np.add.at(total, inverse, counts)
    ends = np.cumsum(pc.binary_length(asked["grams"]).to_numpy()) // 8
    answers = [_pack(total[inverse[begin:end]], "<i8") for begin, end in zip([0, *ends], ends)]
    once = np.arange(len(asked)) == 0
    return pa.table(
        {
            "block": asked["block"],
            "size": asked["size"],
            "part": asked["part"],
            "counts": pa.array(answers, pa.binary()),
            "tokens": once * total.sum(),
            "kinds": once * np.count_nonzero(total),
        }
    )


def score_texts(
    spark: SparkSession,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    learn: Column,
    order: int = 2,
    prior: float = 10.0,
) -> DataFrame:
    """Log10-probability of every text under a model of the texts for which ``learn`` is true.

    Tokens are the words between white space, with A-Z in lower case, and one
    end per text.  Returns the id column, ``n_tokens``, ``n_known`` (tokens
    seen in learning), ``train_tokens`` (all tokens learned from),
    ``base_score`` (the sum of the tokens' own log-probabilities) and
    ``score`` (the model's log-probability of the text).

    A NULL text is an empty one, which is its end only; a NULL ``learn`` is
    false.  Repeated rows count and return each time.  With nothing to learn
    from all tokens are unknown and every score is 0; an empty table gives an
    empty table.  Other columns are not read.
    """
    folder = new_run_dir(spark, "language-model")
    texts = documents.select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
    )
    read = _read_blocks(texts)
    read.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(read.schema).parquet(f"{folder}/blocks")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    parts = -(-tokens // PART_GRAMS) or 1

    shape = "block long, size long, part long, counts binary, tokens long, kinds long"
    _ask_for_counts(blocks, order, parts).groupBy("size", "part").applyInArrow(_answer, shape).write.parquet(f"{folder}/counts")
    answers = spark.read.schema(shape).parquet(f"{folder}/counts")
    known = answers.filter("size = 1").agg(F.sum("tokens"), F.sum("kinds")).first()
    train_tokens, kinds = (value or 0 for value in known)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, grams = _load(block.select(["learned", "lengths", "words", "hashes"]).to_pylist()[0], order)
        counts = []
        for size, (_, hashes) in enumerate(grams.grams, 1):
            own = answers.filter(pc.equal(answers["size"], size)).sort_by("part")
            by_number = np.empty(len(hashes), np.int64)
            by_number[np.argsort(hashes)] = np.concatenate([_unpack(packed, "<i8") for packed in own["counts"].to_pylist()])
            counts.append(by_number)
        n_known, base, total = grams.scores(counts, train_tokens, kinds, prior)
        n_tokens = np.diff(grams.bounds) - 1
        ids = block["ids"].combine_chunks().flatten()
        columns = [ids, n_tokens, n_known, np.full(len(ids), train_tokens), base, total]
        return pa.table(dict(zip(["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"], columns)))

    kind = texts.schema["id"].dataType.simpleString()
    result = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    wanted = blocks.select("block", "ids", "learned", "lengths", "words", "hashes")
    scored = wanted.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)
    return scored.withColumnRenamed("id", id_column)
