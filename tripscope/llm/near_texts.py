"""Near-duplicate texts by probability-Jaccard minhashing of weighted word shingles.

A shingle is a run of five words and weighs as often as it occurs.  Each
shingle sends arrivals of a Poisson process with its weight as rate to
random places of the signature; a place keeps its first arrival.  A process
ends as soon as its next arrival is later than all places' first ones.  Two
signatures agree in a place with a chance equal to the texts' probability
Jaccard similarity, which for texts without repeated shingles is the plain
Jaccard similarity.  Texts with repeated shingles get a second signature in
which every shingle weighs 1, so that texts alike by either measure meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.components import connected_components, lowest_reachable
from tripscope.llm.encoding import text_groups
from tripscope.llm.memory import frees_memory, release_unused
from tripscope.sources.workspace import new_run_dir

SHINGLE = 5
BANDS, BAND_ROWS = 25, 4
#: Texts of one band on each side of a full comparison, and shingles compared at once.
BLOCK = 1024
COLUMNS = 1024
#: Characters whose shingles are made at once; more take more memory and no less time.
CHARS = 1_000_000
#: About 20 MB of remembered words in each task.
WORDS_KEPT = 120_000
#: Ids up to this number may be broadcast to pick the texts to compare.
BROADCAST_IDS = 2_000_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly (a fixed bijection)."""
    values = values + GOLDEN
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Remembered 64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def weighted_shingles(texts: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number, hash and count, by text and hash; and a hash of each text's words.

    A text with fewer words than a shingle is one shingle.  Upper and lower
    case are the same, and any white space parts words.
    """
    words = [text.lower().split() for text in texts]
    lengths = np.array([len(own) for own in words])
    hashes = np.fromiter((known[word] for own in words for word in own), np.uint64, int(lengths.sum()))
    ends = np.cumsum(lengths)
    begins = ends - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(hashes)) - begins[text]
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        runs = mix(runs)
        reach = np.minimum(lengths[text] - 1, place + k) - place
        runs += hashes[np.arange(len(hashes)) + reach] * (place + k < lengths[text])
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, text, mix(hashes ^ mix(place.astype(np.uint64))))
    first = (place <= lengths[text] - SHINGLE) | (place == 0)
    text, runs = text[first], runs[first]
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])][: len(runs)]
    at = np.flatnonzero(new)
    return text[at], runs[at], np.diff(np.r_[at, len(runs)]), mix(whole ^ lengths.astype(np.uint64))


def signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Probability-minhash signatures (texts x size) of weighted shingles."""
    first = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    state, time = mix(shingles), np.zeros(len(shingles))
    while len(text):
        state = mix(state)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        place = text * size + (mix(state ^ GOLDEN) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingles[won]
        going = time < first.reshape(texts, size).max(axis=1)[text]
        text, shingles, weights, state, time = text[going], shingles[going], weights[going], state[going], time[going]
    return winner.reshape(texts, size)


def signature_bands(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Hashes (texts x bands) of the bands of all signatures."""
    signed = signatures(text, shingles, weights, texts, BANDS * BAND_ROWS).reshape(texts, BANDS, BAND_ROWS)
    bands = np.zeros((texts, BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands ^ signed[:, :, k])
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact Jaccard similarity of two texts' (shingles, weights): the probability or the plain one, whichever is larger.

    They differ only where texts repeat shingles: a passage repeated more
    often in one of two copies lowers the probability similarity alone.
    """
    common, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    only_a, only_b = a[1].sum() - a[1][i].sum(), b[1].sum() - b[1][j].sum()
    pairs, n = np.unique(np.stack([a[1][i], b[1][j]], 1), axis=0, return_counts=True)
    x, y = pairs[:, 0].astype(float), pairs[:, 1].astype(float)
    total = (np.maximum(x / x[:, None], y / y[:, None]) * n).sum(axis=1) + only_a / x + only_b / y
    plain = len(common) / (len(a[0]) + len(b[0]) - len(common))
    return max(plain, float((n / total).sum()))


def text_sets(texts: list[str], known: WordHashes) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (shingles, weights) of every text."""
    text, shingles, weights, _ = weighted_shingles(texts, known)
    at = np.searchsorted(text, np.arange(len(texts) + 1))
    return [(shingles[b:e], weights[b:e]) for b, e in zip(at[:-1], at[1:])]


def products(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For all pairs of ``left`` and ``right`` texts, the left text's weight of the shingles they share."""
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column = (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column)
    text, weights, column = text[shared][order], weights[shared][order], column[order]
    out = np.zeros((len(left), len(right)))
    for begin in range(0, int((seen > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        has = np.zeros((texts, column[part][-1] - begin + 1), np.float32)
        has[text[part], column[part] - begin] = 1
        other = has[right].T
        has[text[part], column[part] - begin] = weights[part]
        out += has[left] @ other
    return out


def compare_all(
    sets: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of ``left`` and ``right`` texts: whether their plain Jaccard similarity reaches ``threshold``, and whether the probability one can.

    Products of text-by-shingle matrices count the common shingles exactly.
    The probability similarity is at most the sum of the common shingles'
    larger weights over that of all shingles' larger weights.  Larger weights
    are both weights less the smaller one, which is the number of common
    repeats when a shingle's first, second and later ones are told apart.
    """
    sizes = np.array([len(own) for own, _ in sets])
    text, weights = np.repeat(np.arange(len(sets)), sizes), np.concatenate([own for _, own in sets])
    shingles, totals = np.concatenate([own for own, _ in sets]), np.bincount(text, weights, len(sets))
    common = products(text, shingles, np.ones(len(text)), len(sets), left, right)
    plain = common / (sizes[left][:, None] + sizes[right] - common) >= threshold
    again = weights > 1
    if not again.any():
        return plain, plain
    extra = weights[again] - 1
    turn = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra)
    repeats = np.repeat(shingles[again], extra) ^ mix(turn.astype(np.uint64))
    smaller = common + products(np.repeat(text[again], extra), repeats, np.ones(len(turn)), len(sets), left, right)
    both = products(text, shingles, weights, len(sets), left, right) + products(text, shingles, weights, len(sets), right, left).T
    return plain, (both - smaller) / (totals[left][:, None] + totals[right] - smaller) >= threshold - 1e-9


def link_components(
    sets: list[tuple[np.ndarray, np.ndarray]], components: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the components of all similar ``left`` and ``right`` texts, at most one for each component."""
    plain, possible = compare_all(sets, left, right, threshold)
    kinds, of = np.unique(components, return_inverse=True)
    apart = of[left][:, None] != of[right]
    a, b = np.nonzero(plain & apart)
    labels = lowest_reachable(np.arange(len(kinds)), of[left][a], of[right][b])
    for a, b in zip(*np.nonzero(possible & ~plain & apart)):
        low, high = sorted((labels[of[left[a]]], labels[of[right[b]]]))
        if low != high and similarity(sets[left[a]], sets[right[b]]) >= threshold:
            labels[labels == high] = low
    moved = np.flatnonzero(labels != np.arange(len(kinds)))
    return kinds[labels[moved]], kinds[moved]


def near_duplicate_texts(
    spark: SparkSession, documents: DataFrame, id_column: str, text_column: str, threshold: float = 0.8
) -> DataFrame:
    """Groups of texts linked by a similarity of at least ``threshold``.

    Returns one row per document: ``doc_id, component_id`` (smallest id of
    its group) and ``kept`` (whether it is that document).

    Texts with the same words form one class, of which only the smallest id
    goes on.  Signatures are cut into bands; texts that share a band are
    candidates.  First each is compared with the smallest and the largest id
    of its band, which joins most groups.  Where a band's members are in
    different groups afterwards, all its pairs are compared, except those
    within its largest group; a large band is cut into blocks, and each pair
    of blocks is compared on its own.  All comparisons use the whole texts.

    A NULL text, or one without words, is like no other and is kept.  Rows
    without an id are kept, each in no group; a repeated id counts once per
    row.  An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "near-texts")
    source = documents.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text")
    )

    @frees_memory
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            ids, texts = frame["doc_id"], frame["text"].fillna("").tolist()
            for part in text_groups(texts, CHARS):
                text, shingles, weights, words = weighted_shingles(texts[part], known)
                count = len(words)
                bands = list(signature_bands(text, shingles, weights, count))
                repeating = np.unique(text[weights > 1])
                again = np.isin(text, repeating)
                plain = signature_bands(np.searchsorted(repeating, text[again]), shingles[again], np.ones(again.sum()), len(repeating))
                for k, own in zip(repeating, plain):
                    bands[k] = np.union1d(bands[k], own)
                filled = np.bincount(text, minlength=count) > 0
                yield pd.DataFrame(
                    {
                        "doc_id": ids.iloc[part].to_numpy(),
                        "words": pd.array(words.view(np.int64), "Int64").copy() if filled.all() else pd.Series(words.view(np.int64), dtype="Int64").where(filled),
                        "bands": bands,
                    }
                )

    source.mapInPandas(sketch, "doc_id long, words long, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.filter("doc_id IS NOT NULL AND words IS NOT NULL")
    classes = usable.groupBy("words", "bands").agg(F.min("doc_id").alias("first"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    placed = classes.select("first", F.explode("bands").alias("band"))
    ends = placed.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high")).filter("low < high")
    placed.join(ends, "band").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    wanted = shared.select(F.col("first").alias("doc_id")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    source.join(wanted, "doc_id").write.parquet(f"{folder}/texts")
    texts = spark.read.schema("doc_id long, text string").parquet(f"{folder}/texts")

    @frees_memory
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            for part in text_groups((frame["first"] + frame["second"]).tolist(), CHARS):
                own = frame.iloc[part]
                sets = text_sets(pd.concat([own["first"], own["second"]]).tolist(), known)
                alike = np.array([similarity(sets[k], sets[k + len(own)]) for k in range(len(own))])
                yield own.loc[alike >= threshold, ["a", "b"]]

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("first"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("second"))

    ends = shared.select("first", F.explode(F.array("low", "high")).alias("end")).filter("first != end")
    pairs = ends.select(F.least("first", "end").alias("a"), F.greatest("first", "end").alias("b")).distinct()
    links = pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInPandas(verify, "a long, b long")
    links.write.parquet(f"{folder}/links/turn=0")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links/turn=0")
    groups = connected_components(spark, links).withColumnRenamed("node", "first")

    # Bands of up to three texts are fully compared by now.
    grouped = shared.join(groups, "first", "left").select("band", "first", F.coalesce("component", "first").alias("component"))
    parts = grouped.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
    split = parts.agg(F.max_by("component", "n").alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n")).filter("n > inside AND n > 3")
    grouped.join(split, "band").write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    lots = split.count() // BLOCK + 1

    # Blocks of the largest group come last and are not compared with each other.
    whole, main = F.col("n") <= BLOCK, F.col("component") == F.col("main")
    others, mains = F.ceil((F.col("n") - F.col("inside")) / BLOCK), F.ceil(F.col("inside") / BLOCK)
    block = F.when(whole, 0).when(main, others + F.pmod(F.xxhash64("first"), mains)).otherwise(F.pmod(F.xxhash64("first"), others))
    partners = F.when(whole, 1).when(main, others).otherwise(others + mains)
    blocks = split.select(
        "band",
        "first",
        "component",
        F.when(whole, F.pmod("band", F.lit(lots))).otherwise(F.col("band")).alias("lot"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), partners.cast("long") - 1)).alias("partner"),
    )
    blocks = blocks.withColumns({"i": F.least("block", "partner"), "j": F.greatest("block", "partner")}).drop("partner")

    def link_blocks(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = frame.drop_duplicates("first")
        texts, known = own["text"].tolist(), WordHashes()
        sets = [one for part in text_groups(texts, CHARS) for one in text_sets(texts[part], known)]
        place = pd.Series(np.arange(len(own)), own["first"].to_numpy())
        found = []
        for _, band in frame.groupby("band"):
            members, block = place[band["first"]].to_numpy(), band["block"].to_numpy()
            left, right = np.flatnonzero(block == key[1]), np.flatnonzero(block == key[2])
            if len(left) and len(right):
                found.append(link_components([sets[k] for k in members], band["component"].to_numpy(), left, right, threshold))
        release_unused()
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pd.DataFrame({"a": a, "b": b})

    texts = texts.withColumnRenamed("doc_id", "first")
    blocks.join(texts, "first").groupBy("lot", "i", "j").applyInPandas(link_blocks, "a long, b long").write.parquet(f"{folder}/links/turn=1")
    groups = connected_components(spark, spark.read.schema("a long, b long").parquet(f"{folder}/links")).withColumnRenamed("node", "first")

    members = usable.join(classes, ["words", "bands"]).select("doc_id", "first")
    members = members.join(groups, "first", "left")
    members = members.select("doc_id", F.coalesce("component", "first").alias("component_id"))
    alone = sketches.filter("doc_id IS NULL OR words IS NULL").select("doc_id", F.col("doc_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
