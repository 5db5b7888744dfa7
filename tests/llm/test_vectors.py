"""Vector operators against full comparisons on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tripscope.llm.embedding_dedup import build_layers, links_in_shard, near_duplicate_vectors
from tripscope.llm.neighbours import nearest_vectors

KIND = "id long, v array<double>, label int, graph string, n long"


def _rows(count=700, dims=12):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(count, dims))
    base[200:260] = base[0] * rng.uniform(0.5, 2, (60, 1)) + rng.normal(size=(60, dims)) * 0.02
    base[300:330] = base[1]
    rows = [(i, v.tolist(), i % 2, "x", 1) for i, v in enumerate(base)]
    odd = [None, [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [float("inf")] * dims, [], [1.0]]
    rows += [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)]
    return base, rows + [(2000, base[0].tolist(), None, "x", 1), (5, base[5].tolist(), 1, "again", 2)]


def test_links_and_components(spark):
    base, rows = _rows()
    out = {r["id"]: r for r in near_duplicate_vectors(spark, spark.createDataFrame(rows, KIND), "id", "v", "label", 0.98, 200, 300).collect()}
    assert len(out) == len({r[0] for r in rows})
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    label = np.arange(len(base)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    low = np.arange(len(base))
    for _ in range(len(base)):
        low = np.where(linked, low, len(base)).min(axis=1)
    for i in range(len(base)):
        assert (out[i]["n_links"], out[i]["component_id"], out[i]["kept"]) == (linked[i].sum() - 1, low[i], low[i] == i)
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in [*range(1000, 1007), 2000])


def test_rare_links_that_the_graph_misses_are_found():
    rng = np.random.default_rng(3)
    units = rng.normal(size=(800, 24))
    units /= np.linalg.norm(units, axis=1)[:, None]
    order, layers = build_layers(units.astype(np.float32), 24, 64)
    # No way leads to a quarter of the points.
    lost = order[600:]
    layers[-1][np.isin(layers[-1], lost)] = -1
    queries = rng.normal(size=(1000, 24))
    queries[7] = units[lost[0]] + 0.001 * queries[7]
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    found = links_in_shard(units, order, layers, queries, 0.98, 64)
    assert [own.tolist() for own in found] == [[7], [lost[0]]]


def test_nearest(spark):
    base, rows = _rows()
    table = spark.createDataFrame(rows, KIND)
    out = nearest_vectors(spark, table, table.filter("id % 20 = 0"), "id", "v", 10, 200, 15).collect()
    found: dict[int, list] = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    ids = np.r_[np.arange(len(base)), 2000]
    scores = np.concatenate([base, base[:1]]) @ base.T
    hits = []
    for q in range(0, len(base), 20):
        best = [i for i in np.lexsort((ids, -scores[:, q])) if ids[i] != q][:10]
        hits.append(len({i for i, _ in found[q]} & set(ids[best].tolist())) / 10)
        assert [s for _, s in found[q]] == pytest.approx([base[0 if i == 2000 else i] @ base[q] for i, _ in found[q]])
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
    assert np.mean(hits) >= 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], KIND)
    assert near_duplicate_vectors(spark, empty, "id", "v", "label").count() == 0
    assert nearest_vectors(spark, empty, empty, "id", "v").count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e-170])
def test_a_few_long_vectors_hide_no_neighbours(spark, scale):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(2000, 16)) * np.sqrt(scale)
    base[7] *= 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "id long, v array<double>")
    found = nearest_vectors(spark, table, table.filter("id % 50 = 0"), "id", "v", 20).groupBy("query_id").agg({"id": "collect_set"}).collect()
    scores = base @ base.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(ids) & set(np.argsort(-scores[query])[:20].tolist())) / 20 for query, ids in found]
    assert len(found) == 40 and np.mean(hits) >= 0.9
