"""Spelling variants: words one letter apart, and the frequent form each stands for.

All words are entered into a trie, and all reversed words into another.  The
nodes are numbered, so a beginning of a word and an end of a word are each
one integer.  A word with one letter left out is then a pair of integers
(node before the letter, node behind it), and

* two words that leave out a letter and have the same pair differ in that letter;
* a word that leaves out a letter and has the pair of a cut through a whole
  word has one letter more than it.

So equal pairs are exactly the words one letter apart, and no word is
compared with another.  As many words share a pair as there are letters that
can stand in the gap, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.sources.workspace import new_run_dir

#: Words that one task numbers at a time.
PART_WORDS = 500_000


def letter_runs(text: Column) -> Column:
    """The longest runs of letters (A-Z, a-z and U+00C0 to U+00FF) of a text, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))


def _shared(a: str, b: str) -> int:
    """Length of the common beginning of two strings."""
    most = min(len(a), len(b))
    return next((at for at in range(most) if a[at] != b[at]), most)


def number_part(words: list[str], part: int, before: str, nodes: list[int]) -> Iterator[list[int]]:
    """Trie nodes, from the first letter on, of sorted distinct words.

    ``before`` is the last word of the part before, and ``nodes`` are its
    nodes.  Nodes on the path to this part's last word are numbered by depth,
    so that the parts behind can tell them without reading this one.
    """
    first, last = part << 40, words[-1]
    free = first + len(last) + 1
    for word in words:
        known = _shared(before, word)
        to_last = max(known, _shared(last, word))
        nodes = [
            *nodes[:known],
            *range(first + known + 1, first + to_last + 1),
            *range(free, free + len(word) - to_last),
        ]
        free += len(word) - to_last
        before = word
        yield nodes


def _number_nodes(spark: SparkSession, words: DataFrame, letters: Column, parts: int, folder: str) -> DataFrame:
    """``word_id`` and trie nodes of every word, entered by ``letters``."""
    sorted_words = words.select("word_id", letters.alias("letters")).repartitionByRange(parts, "letters")
    sorted_words.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.schema("word_id long, letters string, part int").parquet(folder)

    # The last word of each part: one row for PART_WORDS words.
    opened, before, nodes = {}, "", []
    for part, last in stored.groupBy("part").agg(F.max("letters")).orderBy("part").collect():
        opened[part] = (before, nodes)
        known = _shared(before, last)
        nodes = [*nodes[:known], *range((part << 40) + known + 1, (part << 40) + len(last) + 1)]
        before = last

    def number(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("letters")
        part = int(frame["part"].iloc[0])
        found = list(number_part(frame["letters"].tolist(), part, *opened[part]))
        return pd.DataFrame({"word_id": frame["word_id"], "nodes": found})

    return stored.groupBy("part").applyInPandas(number, "word_id long, nodes array<long>")


def _neighbours(words: DataFrame, forward: DataFrame, backward: DataFrame) -> DataFrame:
    """``word_id``, its number of words one letter apart, and the most frequent of them."""
    tries = (
        words.join(forward.withColumnRenamed("nodes", "begins"), "word_id")
        .join(backward.withColumnRenamed("nodes", "ends"), "word_id")
        .withColumn("begins", F.concat(F.array(F.lit(0).cast("long")), "begins"))
        .withColumn("ends", F.concat(F.array(F.lit(0).cast("long")), "ends"))
    )
    length = F.size("begins") - 1

    def cut(at: Column, gap: int) -> Column:
        # A letter left out of a run of equal ones gives the same word each time: only the first counts.
        begins_run = (at == 0) | (F.col("word").substr(at + 1, F.lit(1)) != F.col("word").substr(at, F.lit(1)))
        return F.struct(
            F.get("begins", at).alias("begin"),
            F.get("ends", length - at - gap).alias("end"),
            F.lit(gap == 0).alias("whole"),
            (F.lit(gap == 1) & begins_run).alias("shortens"),
        )

    gaps = F.transform(F.sequence(F.lit(0), length - 1), lambda at: cut(at, 1))
    wholes = F.transform(F.sequence(F.lit(0), length), lambda at: cut(at, 0))
    pairs = tries.select("word_id", "n", F.inline(F.concat(gaps, wholes)))

    # Word ids ascend with the words, so the smallest pair (-n, id) is the most frequent word, ties by spelling.
    rank = F.struct((-F.col("n")).alias("less"), F.col("word_id").alias("id"))
    same = Window.partitionBy("begin", "end")
    ordered = same.orderBy("whole", F.desc("n"), "word_id")
    gap = ~F.col("whole")
    seen = pairs.select(
        "word_id",
        "whole",
        "shortens",
        F.count_if(gap).over(same).alias("gaps"),
        F.count_if("shortens").over(same).alias("longer"),
        F.min(F.when(F.col("whole"), rank)).over(same).alias("shorter_word"),
        F.min(F.when(F.col("shortens"), rank)).over(same).alias("longer_word"),
        F.min(F.when(gap, rank)).over(same).alias("first"),
        F.lead(F.when(gap, rank)).over(ordered).alias("next"),
    )
    other = F.when(F.col("first")["id"] == F.col("word_id"), F.col("next")).otherwise(F.col("first"))
    shorter = F.when(F.col("shortens"), F.col("shorter_word"))
    near = seen.select(
        "word_id",
        F.when(F.col("whole"), F.col("longer")).otherwise(F.col("gaps") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer_word")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return near.filter("n_near > 0").groupBy("word_id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _follow(spark: SparkSession, forms: DataFrame, folder: str) -> DataFrame:
    """``word_id`` and the last form that a chain of forms leads to.

    Each step is at least ``ratio`` times as frequent as the one before, so
    chains are short; their length halves in every round.
    """
    step = 0
    while True:
        forms.write.parquet(path := f"{folder}/{step}")
        now = spark.read.schema("word_id long, root_id long").parquet(path)
        further = now.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next_id"))
        if now.join(further, "root_id", "left_semi").isEmpty():
            return now
        forms = now.join(further, "root_id", "left").select("word_id", F.coalesce("next_id", "root_id").alias("root_id"))
        step += 1


def group_spellings(
    spark: SparkSession, occurrences: DataFrame, word_column: str, least_length: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Every word with the much more frequent word that it is probably a misspelling of.

    ``occurrences`` holds one row per occurrence of a word.  Words of
    ``least_length`` characters or more and at least ``least_count``
    occurrences are compared.  Two are near if they differ by exactly one
    inserted, deleted or replaced character.  A word's form is the most
    frequent near word (ties: the smallest in code-point order) if that occurs
    ``ratio`` times as often or more.  Returns ``word``, ``form`` (NULL if
    there is none), ``root`` (the last of the forms that follow each other,
    else the word), ``n``, ``n_near`` and ``form_n``.

    NULL words are left out; repeated rows are occurrences; other columns are
    not read.  Words may be of any length and hold any characters.  An empty
    table gives an empty table.
    """
    folder = new_run_dir(spark, "spellings")
    word = F.col(f"`{word_column}`")
    counts = occurrences.filter(F.length(word) >= least_length).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    counts.filter(F.col("n") >= least_count).write.parquet(f"{folder}/counts")
    counted = spark.read.schema("word string, n long").parquet(f"{folder}/counts")
    parts = -(-counted.count() // PART_WORDS) or 1

    # Stored once, so the ids stay; they ascend with the words.
    ordered = counted.repartitionByRange(parts, "word").sortWithinPartitions("word")
    ordered.withColumn("word_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long, word_id long").parquet(f"{folder}/words")

    forward = _number_nodes(spark, words, F.col("word"), parts, f"{folder}/forward")
    backward = _number_nodes(spark, words, F.reverse("word"), parts, f"{folder}/backward")
    _neighbours(words, forward, backward).write.parquet(f"{folder}/near")
    near = spark.read.schema("word_id long, n_near long, best struct<less: long, id: long>").parquet(f"{folder}/near")

    found = words.join(near, "word_id", "left").withColumn("form_id", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.id")))
    with_form = found.filter("form_id IS NOT NULL")
    roots = _follow(spark, with_form.select("word_id", F.col("form_id").alias("root_id")), f"{folder}/roots")
    names = words.select(F.col("word_id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root_names = words.select(F.col("word_id").alias("root_id"), F.col("word").alias("root"))
    return (
        found.join(roots, "word_id", "left")
        .join(names, "form_id", "left")
        .join(root_names, "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
