"""Segments of users, against plain k-means on dense vectors."""

from __future__ import annotations

import random
import statistics

import numpy as np

from adlog.operators import segments
from adlog.plans.profiles import user_tags

SCHEMA = "user_key string, tag string, weight long"


def dense(rows):
    users, tags = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(users), len(tags)))
    for user, tag, weight in rows:
        x[users.index(user), tags.index(tag)] = weight
    return users, x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(x, centres):
    return ((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T).clip(0)


def means(x, found, k):
    return np.stack([x[found == j].mean(0) if (found == j).any() else np.full(x.shape[1], 9.0) for j in range(k)])


def plain_loss(x, k, seed):
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    found = None
    while found is None or (distances(x, centres).argmin(1) != found).any():
        found = distances(x, centres).argmin(1)
        centres = means(x, found, k)
    return distances(x, centres).min(1).mean()


def check(rows, result, k):
    users, x = dense(rows)
    got = dict(map(tuple, result.collect()))
    assert sorted(got) == users and set(got.values()) <= set(range(k))
    found = np.array([got[u] for u in users])
    gaps = distances(x, means(x, found, k))
    own = gaps[np.arange(len(x)), found]
    assert (own > gaps.min(1) + 1e-9).mean() <= 0.01
    assert own.mean() <= 1.05 * statistics.median(plain_loss(x, k, seed) for seed in range(9))
    return got


def test_as_good_as_plain_k_means(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(segments, "SAMPLE_USERS", 200)  # fewer than there are
    weights = user_tags(spark, small_dir)
    rows = [tuple(r) for r in weights.collect()]
    result = segments.find_segments(weights, f"{scratch_dir}/centres")
    got = check(rows, result, 10)
    assert dict(map(tuple, segments.assign_segments(weights, f"{scratch_dir}/centres").collect())) == got
    assert dict(map(tuple, segments.find_segments(weights, f"{scratch_dir}/again").collect())) == got


def test_equal_profiles_share_a_segment(spark, scratch_dir):
    draw, rows = random.Random(3), []
    for user in range(120):
        kind, times = user % 6, draw.choice([1, 2, 3, 7])
        rows += [(f"u{user}", f"t{kind}", times), (f"u{user}", f"t{kind + 1}", 2 * times), (f"u{user}", "all", 3 * times)]
    got = check(rows, segments.find_segments(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/few", k=3), 3)
    assert all(got[f"u{user}"] == got[f"u{user % 6}"] for user in range(120))
    got = dict(map(tuple, segments.find_segments(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/many", k=10).collect()))
    assert len(set(got.values())) == 6


def test_rare_tags_count_as_common_ones_do(spark, small_dir, scratch_dir, monkeypatch):
    weights = user_tags(spark, small_dir)
    whole = sorted(map(tuple, segments.find_segments(weights, f"{scratch_dir}/whole").collect()))
    monkeypatch.setattr(segments, "COMMON_TAGS", 20)
    assert sorted(map(tuple, segments.find_segments(weights, f"{scratch_dir}/split").collect())) == whole


def test_passes_leave_profiles_where_they_are(spark):
    """Only the segments, one row per user, may be dealt anew to find centres."""
    rows = [(f"u{i % 50}", f"t{i % 7}", 1) for i in range(400)]
    users = segments.by_user(spark.createDataFrame(rows, SCHEMA), 5)
    users.count()
    plan = segments.nearest_segments(users, spark.createDataFrame([("t1", [0.5, 0.1])], "tag string, centre array<double>"))
    text = plan._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Exchange hashpartitioning" not in text


def test_no_users(spark, scratch_dir):
    assert segments.find_segments(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none").collect() == []
