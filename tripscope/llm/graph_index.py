"""Neighbour graphs over one shard of vectors, searched for many queries at once.

All functions work on numpy arrays inside a Spark task.  Vectors of a shard
have equal length, so a larger inner product always means a smaller
distance.  Many searches advance together, one round at a time, which keeps
the work in array operations.
"""

from __future__ import annotations

import io

import numpy as np

FIRST_BATCH = 256
BATCH = 1024


def beam_search(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    width: int,
    expand: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of every query, keeping the ``width`` best points seen.

    ``links`` lists each point's neighbours (-1: none); ``starts`` gives each
    query's entry points (-1: none).  Returns ids and inner products, best
    first, padded with -1 and -inf.
    """
    n, many = len(points), len(queries)
    width = max(1, min(width, n))
    ids = np.full((many, width), -1, np.int32)
    scores = np.full((many, width), -np.inf, np.float32)
    fresh = np.zeros((many, width), bool)
    seen = np.zeros((many, n), bool)
    rows, found = np.arange(many), starts
    while len(rows):
        found = np.sort(found, axis=1)
        new = found >= 0
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        new &= ~seen[rows[:, None], found]
        at, col = np.nonzero(new)
        hit = found[at, col]
        seen[rows[at], hit] = True
        got = np.full(found.shape, -np.inf, np.float32)
        got[at, col] = np.einsum("ij,ij->i", points[hit], queries[rows[at]])
        all_scores = np.concatenate([scores[rows], got], axis=1)
        all_ids = np.concatenate([ids[rows], found], axis=1)
        all_fresh = np.concatenate([fresh[rows], new], axis=1)
        best = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        top_scores = np.take_along_axis(all_scores, best, 1)
        top_ids = np.where(np.isfinite(top_scores), np.take_along_axis(all_ids, best, 1), -1)
        top_fresh = np.take_along_axis(all_fresh, best, 1) & (top_ids >= 0)
        open_scores = np.where(top_fresh, top_scores, -np.inf)
        k = min(expand, width)
        pick = np.argpartition(-open_scores, k - 1, axis=1)[:, :k]
        picked = np.take_along_axis(top_fresh, pick, 1)
        np.put_along_axis(top_fresh, pick, False, 1)
        ids[rows], scores[rows], fresh[rows] = top_ids, top_scores, top_fresh
        going = picked.any(axis=1)
        chosen = np.where(picked, np.take_along_axis(top_ids, pick, 1), -1)[going]
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(chosen), k * links.shape[1])
        rows = rows[going]
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def choose_diverse(points: np.ndarray, owners: np.ndarray, cands: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Pick up to ``degree`` near but diverse neighbours for each owner.

    Candidates are taken nearest first; one is pruned when a chosen neighbour
    lies closer to it, by the factor ``relax`` (1: strict), than the owner
    does.  Free places go to the nearest pruned candidates.
    """
    size = float(np.einsum("i,i->", points[0], points[0])) if len(points) else 1.0
    cands = np.sort(cands, axis=1)
    valid = (cands >= 0) & (cands != owners[:, None])
    valid[:, 1:] &= cands[:, 1:] != cands[:, :-1]
    vectors = points[cands]
    near = np.where(valid, np.einsum("bcd,bd->bc", vectors, points[owners]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * degree]
    cands, near = np.take_along_axis(cands, order, 1), np.take_along_axis(near, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = np.maximum(size - vectors @ vectors.transpose(0, 2, 1), 0) * relax**2
    away = np.where(np.isfinite(near), np.maximum(size - near, 0), np.inf)
    closest = np.full(cands.shape, np.inf, np.float32)
    taken = np.zeros(cands.shape, bool)
    count = np.zeros(len(cands), int)
    for j in range(cands.shape[1]):
        keep = np.isfinite(away[:, j]) & (closest[:, j] > away[:, j]) & (count < degree)
        taken[:, j] = keep
        count += keep
        closest[keep] = np.minimum(closest[keep], between[keep, j])
    rank = np.where(taken, 0, np.where(np.isfinite(away), 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(cands, order, 1), -1)
    if out.shape[1] < degree:
        out = np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)
    return out.astype(np.int32)


def _add_back_links(points: np.ndarray, links: np.ndarray, sources: np.ndarray, relax: float) -> None:
    """Let every neighbour of ``sources`` link back, pruning lists that overflow."""
    degree = links.shape[1]
    target, source = links[sources].ravel(), np.repeat(sources, degree)
    target, source = target[target >= 0], source[target >= 0]
    if not len(target):
        return
    near = np.einsum("ij,ij->i", points[target], points[source])
    order = np.lexsort((-near, target))
    target, source = target[order], source[order]
    first = np.r_[True, target[1:] != target[:-1]]
    begin = np.flatnonzero(first)
    place = np.arange(len(target)) - np.repeat(begin, np.diff(np.r_[begin, len(target)]))
    nodes, within = target[begin], place < 2 * degree
    added = np.full((len(nodes), 2 * degree), -1, np.int32)
    added[(np.cumsum(first) - 1)[within], place[within]] = source[within]
    links[nodes] = choose_diverse(points, nodes, np.concatenate([links[nodes], added], 1), degree, relax)


def link_points(
    points: np.ndarray, members: np.ndarray, starts: np.ndarray, degree: int, width: int, relax: float = 1.0, passes: int = 1
) -> np.ndarray:
    """A neighbour graph over ``members``, grown in batches.

    Each batch searches the graph built so far from its ``starts`` (one row
    of entry points per member); what it finds, and its nearest companions
    in the batch, are the candidate neighbours.  Later passes search the
    whole graph again and replace the neighbours.
    """
    links = np.full((len(points), degree), -1, np.int32)
    for again in range(passes):
        done = 0
        while done < len(members):
            size = FIRST_BATCH if done == 0 and not again else min(BATCH, max(done, BATCH * again))
            batch = members[done : done + size]
            near = points[batch] @ points[batch].T
            np.fill_diagonal(near, -np.inf)
            k = min(degree, len(batch) - 1)
            cands = batch[np.argpartition(-near, k - 1, axis=1)[:, :k]] if k > 0 else np.full((len(batch), 1), -1)
            if done or again:
                found, _ = beam_search(points, links, points[batch], starts[done : done + size], width)
                cands = np.concatenate([cands, found, links[batch]], axis=1)
            links[batch] = choose_diverse(points, batch, cands, degree, relax)
            _add_back_links(points, links, batch, relax)
            done += len(batch)
    return links


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Arrays as one binary value."""
    np.savez(out := io.BytesIO(), **arrays)
    return out.getvalue()


def unpack_arrays(value: bytes) -> dict[str, np.ndarray]:
    """The arrays of :func:`pack_arrays`."""
    with np.load(io.BytesIO(value)) as stored:
        return {name: stored[name] for name in stored.files}
