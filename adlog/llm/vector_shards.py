"""Searching vectors shard by shard: each shard is indexed once, and every query visits every shard.

Vectors are dealt to shards by a hash, so that all shards have much the same size whatever the
vectors are. Each shard's rows reach its task before the queries do. The task indexes them, and then
answers the queries as they stream in, so it holds one shard and one batch of queries at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score"


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return vectors.reshape(batch.num_rows, -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows in pieces of one vector length that are all vectors or all queries."""
    for batch in batches:
        size, asked = batch.column("size").to_numpy(), batch.column("asked").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((size[1:] != size[:-1]) | (asked[1:] != asked[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield int(size[start]), bool(asked[start]), batch.slice(start, end - start)


def _first_copies(ids: np.ndarray, rows: np.ndarray, last_id: np.ndarray, last_row: np.ndarray) -> np.ndarray:
    """False for every row that equals the one before it; ``last_*`` hold the row before the first, if any."""
    ids, rows = np.concatenate((last_id, ids)), np.concatenate((last_row, rows))
    changed = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]).any(1)
    return np.concatenate((np.ones(1 - len(last_id), bool), changed))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    shards: int,
    build: Callable[[np.ndarray, np.ndarray], Any],
    search: Callable[[Any, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score: str,
) -> DataFrame:
    """``(query_id, vec_id, score)``: what ``search`` finds for each query in each shard.

    Both tables are ``(id long, vector array)``, without nulls. ``build`` gets the ids and vectors of
    a shard that have one length, in order of their ids, and ``search`` its result with the ids and
    vectors of some queries of that length. A row that is repeated exactly reaches ``build`` once.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    own = F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")
    rows = vectors.select("id", "vector", F.lit(False).alias("asked"), own.alias("shard"))
    asked = queries.select("id", "vector", F.lit(True).alias("asked"), every.alias("shard"))
    dealt = rows.unionAll(asked).repartitionById(shards, "shard").select("id", "vector", "asked", F.size("vector").alias("size"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        length, index = -1, None
        for size, is_query, rows in _runs(batches):
            if size != length:
                held, length, index = [], size, None
            ids, matrix = rows.column("id").to_numpy(), _matrix(rows)
            if not is_query:
                new = _first_copies(ids, matrix, *(x[-1:] for x in held[-1])) if held else _first_copies(ids, matrix, ids[:0], matrix[:0])
                if new.any():
                    held.append((ids[new], matrix[new]))
            elif held or index is not None:
                if index is None:
                    index = build(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))
                    held = []
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in search(index, ids, matrix)], ["query_id", "vec_id", "score"])

    ordered = dealt.sortWithinPartitions("size", "asked", "id", F.xxhash64("vector"))
    return ordered.mapInArrow(of, f"{FOUND} {score}")
