"""Jobs over a folder of stored tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import clusters, embedding_dedup, language_model, near_texts, neighbours, packing, personal_data, pieces, sharding, token_files, toxicity
from tripscope.llm.encoding import tokenizer_path
from tripscope.sources.workspace import new_run_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with cosine >= 0.98: link counts, components and the row to keep."""
    rows = _table(spark, data_dir, "embeddings")
    found = embedding_dedup.near_duplicate_vectors(spark, rows, "vec_id", "embedding", "label", 0.98)
    return found.withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    rows = _table(spark, data_dir, "embeddings")
    found = neighbours.nearest_vectors(spark, rows, rows.filter("vec_id % 20 = 0"), "vec_id", "embedding", 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids packed into sequences of at most 1,024."""
    rows = _table(spark, data_dir, "documents")
    return packing.pack_documents(
        spark, rows, "doc_id", "text", tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024, digest_only=True
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes plus 16 for its record.
    """
    text = F.coalesce("text", F.lit(""))
    found = sharding.shard_documents(
        spark,
        _table(spark, data_dir, "documents"),
        "doc_id",
        F.octet_length(text).cast("long") + 16,
        text,
        shards,
        text_crc32=F.crc32(text.cast("binary")),
    )
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files in id order and read back: starts, lengths and checksums."""
    folder = f"{new_run_dir(spark, 'token-store')}/tokens"
    manifest = token_files.write_token_files(
        spark,
        _table(spark, data_dir, "documents"),
        "doc_id",
        "text",
        folder,
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        drops_spaces=True,
    )
    read = token_files.read_token_files(folder, manifest)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def fit_toxicity_model(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> tuple[float, dict[int, float]]:
    """The toxicity model of labelled documents that are not held out."""
    known = labels.select("doc_id", "toxic").filter(~toxicity.held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    return toxicity.fit_toxicity(spark, documents.select("doc_id", "text").join(known, "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from those that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = fit_toxicity_model(spark, documents, _table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), "text", model)
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.3).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans as text."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, "text", personal_data.fit_personal_data(documents, "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal_data", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are similar by 0.8 or more, and the one to keep."""
    return near_texts.near_duplicate_texts(spark, _table(spark, data_dir, "documents"), "doc_id", "text", 0.8)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every whole document, and whether decoding them restores the text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), "text", model)
    decoded = pieces.decode_pieces(encoded, "piece_ids", model)
    return decoded.select("doc_id", "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def score_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-probability of every document under a model that six documents in seven are learned from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language_model.score_texts(spark, documents, "doc_id", "text", ~held_out)
    return found.withColumn("held_out", held_out)


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings with 64 finite components."""
    found = clusters.cluster_vectors(spark, _table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("centroid_sha256", clusters.components_digest(F.col("centroid"))).drop("centroid")
