"""Approximate nearest neighbours: robust-pruned directed graphs, searched shard by shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.graph_index import beam_search, link_points, pack_arrays, unpack_arrays
from tripscope.llm.vectors import is_usable, spread, with_all_parts
from tripscope.sources.workspace import new_run_dir

QUERY_STEP = 1024


def longest_of(vectors: np.ndarray) -> float:
    """Length of the longest vector; components of any size are allowed."""
    largest = np.abs(vectors).max()
    return float(largest * np.sqrt(np.einsum("ij,ij->i", vectors / largest, vectors / largest).max()))


def length_class(vector: Column) -> Column:
    """The power of two nearest to a vector's length."""
    largest = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x / largest, 2))
    return F.round(F.log2(largest) + F.log2(squares) / 2).cast("int")


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors given one more component so that all have the length of the longest.

    Between such vectors the nearest by distance is also the one with the
    largest inner product with a query whose extra component is 0.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.concatenate([scaled, rest[:, None]], axis=1).astype(np.float32)


def build_graph(points: np.ndarray, degree: int, width: int, relax: float) -> tuple[int, np.ndarray]:
    """The most central point and a pruned neighbour graph searched from it."""
    middle = int(np.argmax(points @ points.mean(axis=0)))
    members = np.random.default_rng(7).permutation(len(points)).astype(np.int32)
    members = np.concatenate([[middle], members[members != middle]]).astype(np.int32)
    starts = np.full((len(points), 1), middle, np.int32)
    return middle, link_points(points, members, starts, degree, width, relax)


def nearest_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str,
    vector_column: str,
    k: int = 20,
    shard_rows: int = 8192,
    block_rows: int = 16384,
    degree: int = 32,
    width: int = 128,
    relax: float = 1.2,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``vectors`` and ``queries`` share their column names; a vector is no
    neighbour of the query with its own id.  Returns ``query_id, rank, id,
    score``: rank from 1, nearest first, ties to the smaller id; the score is
    the inner product of the original vectors in double precision.

    Vectors of about the same length (within a factor of two) are dealt by a
    hash of their id into shards of about ``shard_rows``, so that a few long
    vectors do not make all others look alike.  A shard's graph links each distinct vector to up to
    ``degree`` near but diverse others; beams of ``width`` search every shard
    for every query, and the best ``k`` of all shards remain.  Equal vectors
    share one place in a graph and are listed by their smallest ids, which
    are the only ones that can rank.

    Vectors without an id and those that are NULL, zero or hold NULL or
    non-finite components take no part.  Vectors of different lengths are
    not compared.  Repeated rows count once.  With fewer than ``k``
    candidates all are returned; an empty table gives an empty result.
    """
    folder = new_run_dir(spark, "neighbours")

    def prepared(table: DataFrame) -> DataFrame:
        named = table.select(
            F.col(f"`{id_column}`").cast("long").alias("id"),
            F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
        )
        usable = named.filter(F.col("id").isNotNull() & is_usable(F.col("vector")))
        return usable.dropDuplicates(["id", "vector"]).withColumn("dims", F.size("vector"))

    rows, asked = prepared(vectors), prepared(queries)
    rows = rows.withColumn("length", length_class(F.col("vector")))
    shards = rows.groupBy("dims", "length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    blocks = asked.groupBy("dims").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    sizes = shards.join(blocks, "dims")

    def index_shard(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(frame["vector"].to_numpy()).astype(np.float64) + 0.0
        kinds, of = np.unique(values, axis=0, return_inverse=True)
        of, ids = of.ravel(), frame["id"].to_numpy()
        order = np.lexsort((ids, of))
        begins = np.searchsorted(of[order], np.arange(len(kinds) + 1))
        longest = longest_of(kinds)
        middle, links = build_graph(lift(kinds, longest), degree, width // 2, relax)
        out = frame[["dims", "length", "shard", "blocks"]].head(1).copy()
        return out.assign(
            graph=[pack_arrays(kinds=kinds, ids=ids[order], begins=begins, links=links, middle=np.array([middle]), longest=np.array([longest]))]
        )

    graphs = f"{folder}/graphs"
    own = ["dims", "length", "shard"]
    # One task for each graph: left alone, Spark would put many small shards into one.
    tasks = shards.agg(F.sum("shards")).first()[0] or 1
    rows.join(sizes, ["dims", "length"]).withColumn("shard", spread("id", "shards", 1)).repartition(tasks, *own).groupBy(own).applyInPandas(
        index_shard, "dims int, length int, shard int, blocks long, graph binary"
    ).write.parquet(graphs)

    def search_shard(index: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})]
        if not index.empty and not frame.empty:
            graph = unpack_arrays(index["graph"].iloc[0])
            kinds, ids, begins = graph["kinds"], graph["ids"], graph["begins"]
            points = lift(kinds, float(graph["longest"][0]))
            for at in range(0, len(frame), QUERY_STEP):
                own = frame["id"].to_numpy()[at : at + QUERY_STEP]
                exact = np.stack(frame["vector"].to_numpy()[at : at + QUERY_STEP]).astype(np.float64)
                flat = np.pad(exact / np.abs(exact).max(axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
                starts = np.full((len(flat), 1), graph["middle"][0], np.int32)
                found, _ = beam_search(points, graph["links"], flat, starts, width)
                row, col = np.nonzero(found >= 0)
                kind = found[row, col]
                score = np.einsum("ij,ij->i", exact[row], kinds[kind])
                # One more than k copies: the query itself may be among them.
                copies = np.minimum(np.diff(begins)[kind], k + 1)
                each = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                near = pd.DataFrame(
                    {
                        "query_id": np.repeat(own[row], copies),
                        "id": ids[np.repeat(begins[kind], copies) + each],
                        "score": np.repeat(score, copies),
                    }
                )
                near = near[near["query_id"] != near["id"]]
                near = near.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                parts.append(near.groupby("query_id").head(k))
        return pd.concat(parts)

    keys = [*own, "block"]
    stored = with_all_parts(spark.read.parquet(graphs), "block", "blocks")
    asking = with_all_parts(asked.join(sizes, "dims").withColumn("block", spread("id", "blocks", 2)), "shard", "shards")
    found = (
        stored.groupBy(keys)
        .cogroup(asking.select(*keys, "id", "vector").groupBy(keys))
        .applyInPandas(search_shard, "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
