"""Exact highest inner products of integer vectors, from an index that is read in order of impact.

Each component is a term, and each vector has a posting for it. A component's postings lie in segments
of about equal value. What a segment adds to a query's scores, over the least that its component
can add, is its impact there. A query reads the segments of all components in descending impact and adds
them up per vector. At any time, the impacts still to come bound what each vector can reach. Reading stops
as soon as the vectors that can still be among the best are proven to be few; these are scored exactly.
So the result is that of comparing all pairs, ties included.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlog.llm.vector_shards import search_shards

SHARD_ROWS = 32_768
LEVELS = 24
SCALE = 1024
# How often a query checks whether it can stop.
CHECKS = 16
# Components beyond this, either way, could make an inner product pass 64 bits.
LARGEST = 2**22


class Index(NamedTuple):
    """The distinct vectors with their ids, and the postings: rows in order of segments.

    Ids of equal vectors stand together in ascending order, vector ``i`` having ``ids[first[i]:first[i + 1]]``.
    """

    vectors: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    postings: np.ndarray
    start: np.ndarray
    component: np.ndarray
    value: np.ndarray
    spread: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, levels: int = LEVELS) -> Index:
    """The index of one shard's vectors, rows of integers."""
    wide = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, at, same = np.unique(wide, return_index=True, return_inverse=True)
    distinct = vectors[at]
    low = distinct.min(0)
    width = (distinct.max(0) - low) // levels + 1
    level = (distinct - low) // width
    count = np.stack([np.bincount(x, minlength=levels) for x in level.T])
    component, segment = np.nonzero(count)
    return Index(
        distinct,
        ids[np.lexsort((ids, same))],
        np.concatenate(([0], np.cumsum(np.bincount(same)))),
        np.argsort(level, 0, kind="stable").T.ravel(),
        np.concatenate(([0], np.cumsum(count[component, segment]))),
        component,
        low[component] + segment * width[component] + width[component] // 2,
        width // 2,
    )


def candidates(index: Index, query: np.ndarray, k: int) -> np.ndarray:
    """The distinct vectors that can be among the ``k`` with the highest inner product, none of which is missing."""
    rows, size = index.vectors.shape
    adds = query[index.component] * index.value
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, index.component, adds)
    impact = adds - least[index.component]
    error = int((np.abs(query) * index.spread).sum())
    order = np.argsort(-impact, kind="stable")
    read = np.cumsum((index.start[1:] - index.start[:-1])[order])
    checks = np.searchsorted(read, np.linspace(0, read[-1], CHECKS + 1)[1:]) + 1
    # One number per vector holds its sum and, as remainder, how many components it was read for.
    step, sums, at = size + 1, np.zeros(rows, np.int64), 0
    steps = (impact[order] * step + 1).tolist()
    spans = list(zip(index.start[:-1][order].tolist(), index.start[1:][order].tolist(), strict=True))
    able = np.arange(rows)
    for end in checks:
        for (start, stop), add in zip(spans[at:end], steps[at:end], strict=True):
            sums[index.postings[start:stop]] += add
        at = end
        known, seen = np.divmod(sums, step)
        coming = int(impact[order[end]]) if end < len(order) else 0
        if rows > k:
            border = np.partition(known, rows - k)[rows - k] - 2 * error
            able = np.flatnonzero(known + (size - seen) * coming >= border)
        if len(able) * size <= read[-1] - read[end - 1]:
            break
    return able


def search(k: int, index: Index, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products of the ``k`` best vectors per query, other than itself."""
    found = []
    for own, query in zip(ids, queries, strict=True):
        able = candidates(index, query, k + 1)
        scores = index.vectors[able] @ query
        # Of the ids that share a vector, no query needs more than the k + 1 smallest.
        number = np.minimum(index.first[able + 1] - index.first[able], k + 1)
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        near, scores = index.ids[np.repeat(index.first[able], number) + place], np.repeat(scores, number)
        near, scores = near[near != own], scores[near != own]
        best = np.lexsort((near, -scores))[:k]
        found.append((np.full(len(best), own), near[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that can't take part."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``, whose components are turned into whole numbers by
    ``whole_numbers``. Equal scores go by the smaller id, and a vector with the query's own id is no
    candidate. Left out are rows without id, and vectors that are null or empty or have a component that is null, not finite
    or beyond 4096 either way, for which sums could pass 64 bits. Vectors meet only queries of their length. A vector row repeated
    exactly counts once; of query rows that share an id, the smallest vector counts.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    ready = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), whole_numbers(F.col("embedding")).alias("vector")).where("id is not null and vector is not null")
    asked = ready(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_shards(ready(vectors), asked, shards, build, lambda *given: search(k, *given), "long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
