"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with all their columns; the last one returns the packed pieces.
Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import jobs, near_texts, packing, personal_data, toxicity
from tripscope.llm.encoding import tokenizer_path
from tripscope.sources.workspace import new_run_dir, table_path


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents under column names that no operator adds."""
    return docs.toDF(*(f"own_{name}" for name in docs.columns))


def _restored(docs: DataFrame, names: list[str]) -> DataFrame:
    """Only the columns that were set apart, under their own names."""
    return docs.select(*(F.col(f"`own_{name}`").alias(name) for name in names))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those scored as toxic (0.3 or more).

    A NULL or empty text is never toxic.  Every row is judged by its text
    alone, so repeated rows stay or go alike.
    """
    model = jobs.fit_toxicity_model(spark, docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = toxicity.score_toxicity(_set_apart(docs), "own_text", model)
    return _restored(scored.filter("toxic_score < 0.3"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id, a text or any word stay.  So do all rows that share
    an id, since it does not tell which of their texts is the copy.
    """
    groups = near_texts.near_duplicate_texts(spark, docs, "doc_id", "text")
    gone = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept")).filter("rows = 1 AND NOT kept")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date.

    A NULL text stays NULL, and so does its length.
    """
    found = personal_data.find_personal_data(_set_apart(docs), "own_text", personal_data.fit_personal_data(docs, "text"))
    # Stored first: a task that both finds and masks needs two Python workers, and all of them stay in memory for the next stage.
    found.write.parquet(path := f"{new_run_dir(spark, 'personal-data')}/found")
    found = spark.read.schema(found.schema).parquet(path)
    masked = found.withColumn("own_text", personal_data.mask_personal_data(F.col("own_text"), F.col("personal_data")))
    return _restored(masked.withColumn("own_n_chars", F.length("own_text").cast("long")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 1,024; a NULL text is packed as an empty one."""
    return packing.pack_documents(spark, docs, "doc_id", "text", tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
