"""Near-duplicate embeddings: navigable small-world graphs per shard, verified by cosine."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.components import connected_components, lowest_reachable
from tripscope.llm.graph_index import beam_search, link_points, pack_arrays, unpack_arrays
from tripscope.llm.vectors import is_usable, spread, with_all_parts
from tripscope.sources.workspace import new_run_dir

QUERY_STEP = 1024
AUDITED = 16
PROBED = 32


def build_layers(points: np.ndarray, degree: int, width: int, seed: int = 7) -> tuple[np.ndarray, list[np.ndarray]]:
    """Layered graph over unit vectors: each layer holds 1/``degree`` of the one below it.

    Returns the insertion order and the neighbour lists, top layer first.
    """
    order = np.random.default_rng(seed).permutation(len(points)).astype(np.int32)
    sizes = [len(points)]
    while sizes[-1] > degree * 4:
        sizes.append(sizes[-1] // degree)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        members = order[:size]
        starts = descend(points, order, layers, points[members])
        layers.append(link_points(points, members, starts, degree, width))
    return order, layers


def descend(points: np.ndarray, order: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Entry points for the next layer: the nearest point found above it, and the top one."""
    top = np.full((len(queries), 1), order[0], np.int32)
    starts = top
    for links in layers:
        starts, _ = beam_search(points, links, queries, starts, 1)
    return np.concatenate([starts, top], axis=1)


def _distinct(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct vectors, ids sorted by vector, and where each vector's ids begin."""
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64) + 0.0
    kinds, of = np.unique(vectors, axis=0, return_inverse=True)
    of = of.ravel()
    ids = frame["id"].to_numpy()
    order = np.lexsort((ids, of))
    return kinds, ids[order], np.searchsorted(of[order], np.arange(len(kinds) + 1))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaling by the largest component first keeps extreme ones finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def changed_copies(units: np.ndarray, threshold: float, count: int, seed: int) -> np.ndarray:
    """Changed copies of up to ``count`` unit vectors, with cosines to them between ``threshold`` and 1."""
    rng = np.random.default_rng(seed)
    own = units[rng.choice(len(units), min(count, len(units)), replace=False)]
    aside = rng.normal(size=own.shape)
    aside -= np.einsum("ij,ij->i", aside, own)[:, None] * own
    aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-9)[:, None]
    cosines = np.linspace(threshold, 1, len(own) + 2)[1:-1, None]
    return cosines * own + np.sqrt(1 - cosines**2) * aside


def links_in_shard(
    units: np.ndarray, order: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, threshold: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) of unit vectors whose cosine is at least ``threshold``.

    A query that is itself a point also starts from its own place.  The
    beam is widened for queries that fill it with links, and for all
    queries when an audit (a full comparison of a few of them) finds a link
    that the search missed.  Changed copies of points are searched and
    audited too, since most queries may have no link that could be missed.
    A beam as wide as the shard becomes a full comparison.
    """
    asking = len(queries)
    queries = np.concatenate([queries, changed_copies(units, threshold, PROBED, crc32(queries.tobytes()))])
    points, asked = units.astype(np.float32), queries.astype(np.float32)
    place = {point.tobytes(): k for k, point in enumerate(units)}
    own = np.array([[place.get(query.tobytes(), -1)] for query in queries], np.int32)
    slack = threshold - 1e-4
    audited = np.r_[np.linspace(0, asking - 1, min(AUDITED, asking)).astype(int), asking : len(queries)]
    truth = (queries[audited] @ units.T >= threshold).sum(axis=1)
    starts = np.concatenate([descend(points, order, layers[:-1], asked), own], axis=1)
    todo, pairs = np.arange(len(queries)), []
    while len(todo):
        if width >= len(points):
            at, to = np.nonzero(asked[todo] @ points.T >= slack)
            full = np.zeros(len(todo), bool)
        else:
            ids, scores = beam_search(points, layers[-1], asked[todo], starts[todo], width, max(4, width // 16))
            full = scores[:, -1] >= slack
            at, col = np.nonzero((scores >= slack) & ~full[:, None])
            to = ids[at, col]
        at = todo[at]
        exact = np.einsum("ij,ij->i", queries[at], units[to]) >= threshold
        at, to = at[exact], to[exact]
        finished = np.zeros(len(queries), bool)
        finished[todo[~full]] = True
        counts = np.bincount(at, minlength=len(queries))
        checked = finished[audited]
        if width < len(points) and (counts[audited][checked] < truth[checked]).any():
            width *= 2
            continue
        pairs.append((at, to))
        todo, width = todo[full], width * 4
    at, to = np.concatenate(pairs, axis=1)
    return at[at < asking], to[at < asking]


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    label_column: str,
    threshold: float = 0.98,
    shard_rows: int = 8192,
    block_rows: int = 16384,
    degree: int = 24,
    width: int = 64,
) -> DataFrame:
    """Links between vectors of equal label with cosine >= ``threshold``, and their components.

    Returns one row per distinct id: ``id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (the id is its component's smallest).

    The vectors of a label are dealt by a hash of their id into shards of
    about ``shard_rows``; each shard gets a layered graph over its distinct
    vectors, and blocks of about ``block_rows`` vectors query every shard of
    their label.  Links found are verified in double precision.  A task
    returns counts and one link per vector, never all pairs.

    Vectors that are NULL, zero or hold NULL or non-finite components, and
    those without a label or id, link with nothing but keep their row.
    Vectors of different lengths are not compared.  A repeated row counts
    once.  An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "embedding-dedup")
    source = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{label_column}`").alias("label"),
        F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
    )
    usable = (
        source.filter(is_usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
        .withColumn("dims", F.size("vector"))
        .dropDuplicates(["id", "label", "vector"])
    )
    sizes = usable.groupBy("label", "dims").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"), F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    dealt = usable.join(sizes, ["label", "dims"])

    def index_shard(frame: pd.DataFrame) -> pd.DataFrame:
        kinds, ids, begins = _distinct(frame)
        order, layers = build_layers(_units(kinds).astype(np.float32), degree, width)
        stored = {f"layer{k:02d}": links for k, links in enumerate(layers)}
        out = frame[["label", "dims", "shard", "blocks"]].head(1).copy()
        return out.assign(graph=[pack_arrays(kinds=kinds, ids=ids, begins=begins, order=order, **stored)])

    label = usable.schema["label"].dataType.simpleString()
    graphs = f"{folder}/graphs"
    dealt.withColumn("shard", spread("id", "shards", 1)).groupBy("label", "dims", "shard").applyInPandas(
        index_shard, f"label {label}, dims int, shard int, blocks long, graph binary"
    ).write.parquet(graphs)

    def link_block(index: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        if index.empty or frame.empty:
            return pd.DataFrame({"id": [], "n": [], "low": []}).astype("int64")
        graph = unpack_arrays(index["graph"].iloc[0])
        layers = [graph[name] for name in sorted(graph) if name.startswith("layer")]
        units, begins = _units(graph["kinds"]), graph["begins"]
        asked, asked_ids, asked_begins = _distinct(frame)
        asked = _units(asked)
        labels = np.concatenate([graph["ids"][begins[:-1]], asked_ids[asked_begins[:-1]]])
        links, touched = np.zeros(len(asked), np.int64), np.zeros(len(units), bool)
        for at in range(0, len(asked), QUERY_STEP):
            a, b = links_in_shard(units, graph["order"], layers, asked[at : at + QUERY_STEP], threshold, width)
            a = a + at
            np.add.at(links, a, np.diff(begins)[b])
            touched[b] = True
            labels = lowest_reachable(labels, a + len(units), b)
        copies, own = np.diff(begins), np.diff(asked_begins)
        low = np.repeat(labels[: len(units)], copies)[np.repeat(touched, copies)]
        ids = graph["ids"][np.repeat(touched, copies)]
        return pd.DataFrame(
            {
                "id": np.concatenate([asked_ids, ids]),
                "n": np.concatenate([np.repeat(links, own), np.zeros(len(ids), np.int64)]),
                "low": np.concatenate([np.repeat(labels[len(units) :], own), low]),
            }
        )

    keys = ["label", "dims", "shard", "block"]
    shards = with_all_parts(spark.read.parquet(graphs), "block", "blocks")
    asking = with_all_parts(dealt.withColumn("block", spread("id", "blocks", 2)), "shard", "shards")
    found = f"{folder}/links"
    shards.groupBy(keys).cogroup(asking.select(*keys, "id", "vector").groupBy(keys)).applyInPandas(
        link_block, "id long, n long, low long"
    ).write.parquet(found)
    links = spark.read.parquet(found)
    groups = connected_components(spark, links.select("id", "low"))
    # Each vector finds itself in its own shard, which is no link.
    counts = links.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    result = source.select("id").distinct().join(counts, "id", "left")
    result = result.join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        "id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
