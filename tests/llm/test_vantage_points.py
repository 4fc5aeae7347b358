"""Nearest vectors against all pairs compared."""

import numpy as np
import pyarrow as pa

from adlog.llm import vantage_points
from adlog.llm.vantage_points import build, nearest, nearest_rows

VECTORS = "vec_id long, embedding array<float>"


def made_up_vectors(count, size=16):
    """Vectors around a few centres, a third of them copies of one."""
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(8, size))[draw.integers(0, 8, count)] + 0.7 * draw.normal(size=(count, size))
    rows[draw.random(count) < 0.33] = rows[0]
    return rows.astype(np.float32)


def by_hand(rows, queries, k):
    wide = rows.astype(np.float64)
    out = []
    for q in queries:
        score = (wide * wide[q]).sum(1) / (np.sqrt((wide**2).sum(1)) * np.sqrt((wide[q] ** 2).sum()))
        best = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:k]
        out += [(q, rank + 1, int(i), float(score[i])) for rank, i in enumerate(best)]
    return out


def test_factor_one_finds_the_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vantage_points, "SHARD_ROWS", 400)
    rows = made_up_vectors(1500)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], VECTORS).repartition(3)
    got = sorted(tuple(r) for r in nearest(table, table.where("vec_id % 50 = 0"), factor=1).collect())
    assert got == by_hand(rows, range(0, 1500, 50), 5)


def test_ties_go_to_the_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(vantage_points, "SHARD_ROWS", 30)
    monkeypatch.setattr(vantage_points, "LEAF_ROWS", 8)
    apart = np.eye(40)
    one_way = np.outer(np.random.default_rng(1).permutation(np.arange(1, 101)), [0.3, 0.1, 0.7])
    for rows in (apart, one_way):
        table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], VECTORS)
        found = nearest(table, table.where("vec_id in (2, 39)"), factor=1).orderBy("query_id", "rank").collect()
        assert [r.vec_id for r in found] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_recall_of_the_standard_factor():
    rows = made_up_vectors(8000, 64)
    units = np.unique(rows / np.linalg.norm(rows, axis=1)[:, None], axis=0).astype(np.float64)
    tree, queries = build(units), units[::40]
    exact, found = (nearest_rows(tree, units, queries, 6, f) for f in (1, vantage_points.FACTOR))
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(exact, found, strict=True)]) >= 0.9


def test_recall_near_a_subspace_of_few_dimensions(spark):
    draw = np.random.default_rng(7)
    rows = (draw.normal(size=(16_000, 8)) @ draw.normal(size=(8, 64)) + 0.05 * draw.normal(size=(16_000, 64))).astype(np.float32)
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float32()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(16_000), "embedding": vectors}))
    found = {(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id % 50 = 0")).collect()}
    exact = {(q, i) for q, _, i, _ in by_hand(rows, range(0, 16_000, 50), 5)}
    assert len(found & exact) >= 0.9 * len(exact)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [2.0, 0.0]), (7, [1.0]), (None, [1.0, 0.0]), (8, [])]
    table = spark.createDataFrame(rows, VECTORS)
    assert [tuple(r) for r in nearest(table, table.where("vec_id in (0, 1, 7)")).collect()] == [(0, 1, 6, 1.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
