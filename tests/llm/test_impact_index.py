"""Highest inner products against all pairs compared."""

import numpy as np

from adlog.llm.impact_index import highest_products

VECTORS = "vec_id long, embedding array<float>"


def by_hand(rows, queries, k=10):
    whole = np.floor(1024 * rows.astype(np.float64)).astype(np.int64)
    out = []
    for q in queries:
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:k]
        out += [(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)]
    return out


def found(spark, rows, every, **settings):
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], VECTORS).repartition(3)
    return sorted(tuple(r) for r in highest_products(table, table.where(f"vec_id % {every} = 0"), **settings).collect())


def test_same_as_all_pairs_over_several_shards(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(3000, 24)).astype(np.float32)
    rows[draw.random(3000) < 0.33] = rows[0]  # a third are copies of one vector
    assert found(spark, rows, 100, shard_rows=700) == by_hand(rows, range(0, 3000, 100))


def test_ties_go_to_the_smaller_ids(spark):
    rows = np.eye(40, dtype=np.float32)
    assert found(spark, rows, 10, shard_rows=15) == by_hand(rows, range(0, 40, 10))
    scaled = np.outer(np.arange(1, 101) % 7, np.ones(3)).astype(np.float32)
    assert found(spark, scaled, 25) == by_hand(scaled, range(0, 100, 25))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1e30, 1.0], [1.0]]
    rows = [(0, [1.0, 0.5]), (1, [0.0, 0.0]), (2, [-1.0, 0.0]), (2, [-1.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([*rows, *((9 + i, x) for i, x in enumerate(odd))], VECTORS)
    got = [tuple(r) for r in highest_products(table, table.where("vec_id in (0, 9, 10, 15)")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 0), (0, 2, 2, -(1024**2))]
    assert highest_products(table.limit(0), table.limit(0)).count() == 0
