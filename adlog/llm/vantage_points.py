"""Nearest vectors by cosine, from a vantage-point tree per shard.

Vectors are dealt evenly to shards. A tree splits its shard again and again by the distance to a
vantage point: the nearer half goes one way, the others the other. By the triangle inequality, a
query's distance to the vantage points bounds its distance to everything in a leaf. A leaf is
passed over if that bound, times a factor, exceeds the distance of the nearest vectors found so
far. With factor 1 no nearer vector is missed; larger factors pass over more leaves. Embeddings with
many independent components lie at much the same distance from one another, which leaves the
bounds far below the distances, and a large factor misses little. Near a subspace of few dimensions
the bounds are close, and it misses much. So each search tries factors on a sample of its queries,
and takes the largest that finds ``LEAST_RECALL`` of what factor 1 finds.

A shard's tree is built once, and all queries pass through it. On vectors scaled to length 1, nearest by distance is nearest by cosine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlog.llm.vector_shards import search_shards

FACTOR = 5.0
LEAST_RECALL = 0.95
TRIAL_QUERIES = 128
SHARD_ROWS = 16_384
LEAF_ROWS = 128
# Cosines of the same two directions differ beyond these digits, by the vectors' lengths.
DIGITS = 13


class Tree(NamedTuple):
    """Rows in order of leaves; for each inner node its vantage point, its children, and the distances in each.

    A child below 0 is a leaf: ``-1 - child`` is its number.
    """

    order: np.ndarray
    leaf_start: np.ndarray
    points: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def build(units: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """The tree over these rows of length 1."""
    points, children, nearest, farthest, leaves = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            return -len(leaves)
        node = len(points)
        # The row farthest from the first one: from the rim, distances differ most.
        point = rows[_distances(units[rows[:1]], units[rows])[0].argmax()]
        away = _distances(units[point : point + 1], units[rows])[0]
        split = np.argpartition(away, len(rows) // 2)
        halves = split[: len(rows) // 2], split[len(rows) // 2 :]
        points.append(point)
        nearest.append([away[h].min() for h in halves])
        farthest.append([away[h].max() for h in halves])
        children.append([0, 0])
        children[node] = [grow(rows[h]) for h in halves]
        return node

    grow(np.arange(len(units)))
    start = np.cumsum([0, *map(len, leaves)])
    return Tree(np.concatenate(leaves), start, np.array(points, int), *(np.array(x).reshape(-1, 2) for x in (children, nearest, farthest)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _bounds(tree: Tree, units: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The least distance that each query can have to each leaf."""
    out = np.zeros((len(queries), len(tree.leaf_start) - 1))
    if not len(tree.points):
        return out
    away = _distances(queries, units[tree.points])
    least = np.zeros_like(away)
    for node, pair in enumerate(tree.children):  # parents come before their children
        for side, child in enumerate(pair):
            d = away[:, node]
            bound = np.maximum(least[:, node], np.maximum(tree.nearest[node, side] - d, d - tree.farthest[node, side]))
            if child < 0:
                out[:, -1 - child] = bound
            else:
                least[:, child] = bound
    return out


def nearest_rows(tree: Tree, units: np.ndarray, queries: np.ndarray, k: int, factor: float = FACTOR) -> np.ndarray:
    """For each query the ``k`` nearest rows found, nearest first and of equals the first ones; -1 where there are fewer."""
    bounds = _bounds(tree, units, queries)
    rows, cosines = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)

    def visit(leaf: int, who: np.ndarray) -> None:
        own = tree.order[tree.leaf_start[leaf] : tree.leaf_start[leaf + 1]]
        both = np.concatenate((cosines[who], np.round(queries[who] @ units[own].T, DIGITS)), 1)
        named = np.concatenate((rows[who], np.broadcast_to(own, (len(who), len(own)))), 1)
        best = np.lexsort((named, -both))[:, :k]
        cosines[who], rows[who] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)

    first = bounds.argmin(1)
    for leaf in np.unique(first):
        visit(leaf, np.flatnonzero(first == leaf))
    for leaf in range(bounds.shape[1]):
        # Close to 0, a distance is only known to about half the digits of a cosine.
        farthest = np.sqrt(np.maximum(0, 2 - 2 * cosines[:, -1])) + 1e-6
        who = np.flatnonzero((bounds[:, leaf] * factor <= farthest) & (first != leaf))
        if len(who):
            visit(leaf, who)
    return rows


def fitting_factor(tree: Tree, units: np.ndarray, queries: np.ndarray, k: int) -> float:
    """The largest factor, from ``FACTOR`` down, that finds enough of the true neighbours of a sample of ``queries``."""
    sample = queries[np.unique(np.linspace(0, len(queries) - 1, TRIAL_QUERIES).astype(int))]
    exact, factor = nearest_rows(tree, units, sample, k, 1), FACTOR
    while factor > 1:
        found = nearest_rows(tree, units, sample, k, factor)
        if (exact[:, :, None] == found[:, None, :]).any(2)[exact >= 0].mean() >= LEAST_RECALL:
            return factor
        factor *= 0.75
    return 1.0


class Shard(NamedTuple):
    """The different vectors of a shard in order of their smallest ids, their tree, and all ids.

    Ids of equal vectors stand together in ascending order, vector ``i`` having ``ids[first[i]:first[i + 1]]``.
    """

    vectors: np.ndarray
    units: np.ndarray
    tree: Tree
    ids: np.ndarray
    first: np.ndarray


def _shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """``ids`` are in ascending order."""
    wide = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    _, at, same = np.unique(wide, return_index=True, return_inverse=True)
    order = np.argsort(at)
    place = np.argsort(order)[same]
    distinct = vectors[at[order]]
    units = distinct / np.linalg.norm(distinct, axis=1)[:, None]
    return Shard(distinct, units, build(units), ids[np.argsort(place, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(place)))))


def _search(k: int, factor: float | None, shard: Shard, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and cosines of the ``k`` nearest vectors of the shard for each query, other than itself."""
    length = np.linalg.norm(queries, axis=1)
    asked = queries / length[:, None]
    used, found = factor or fitting_factor(shard.tree, shard.units, asked, k + 1), []
    for at in range(0, len(queries), 512):
        # Of the ids that share a vector, and of vectors equally near, no query needs more than the k + 1 smallest.
        near = nearest_rows(shard.tree, shard.units, asked[at : at + 512], k + 1, used)
        query, column = np.nonzero(near >= 0)
        row = near[query, column]
        number = np.minimum(shard.first[row + 1] - shard.first[row], k + 1)
        own = np.repeat(shard.first[row], number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        query, row, own = np.repeat(query, number) + at, np.repeat(row, number), shard.ids[own]
        score = (shard.vectors[row] * queries[query]).sum(1) / (np.linalg.norm(shard.vectors[row], axis=1) * length[query])
        other = own != ids[query]
        query, own, score = query[other], own[other], score[other]
        best = np.lexsort((own, -np.round(score, DIGITS), query))
        rank = np.arange(len(best)) - np.searchsorted(query[best], query[best])
        best = best[rank < k]
        found.append((ids[query[best]], own[best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``; a vector with the query's own id is no candidate.
    Without a ``factor``, each search picks its own; factor 1 makes the result exact.
    Scores that agree in ``DIGITS`` digits are equal, and go by the smaller id. Rows without id or usable vector take no
    part, and vectors meet only queries of their length. A vector row repeated exactly counts once; of query rows
    that share an id, the smallest vector counts.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    ready = lambda df: df.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    asked = ready(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_shards(ready(vectors), asked, shards, _shard, lambda *given: _search(k, factor, *given), "double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
