"""Dividing users into a few segments with similar tags.

A user's profile is the vector of their tag weights, scaled to length 1. Segments come from k-means: a search on a
sample of users finds where to start, then passes over all users and all tags move the centres until hardly any user
changes segment. Centres are a table with one row per tag, so their number of tags has no limit.

Profiles are dealt to tasks by user once, and each pass reads them where they are. Tasks hold the centres of the most
common tags; only users' rare tags travel to meet theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlog.sources.workspace import WorkTables

# The search for starting points reads this many users, if possible ones with few tags.
SAMPLE_USERS = 5000
SAMPLE_TAGS = 1000
STARTS = 8
# Passes end when at most this share of the users changes segment.
SETTLED = 0.002
# The centres of so many tags are sent to all tasks (about 130 bytes each).
COMMON_TAGS = 50_000
WEIGHTS_PER_TASK = 1_000_000


def profiles(weights: DataFrame) -> DataFrame:
    """``(user_key, tag, x)``: each user's weights, scaled so that their squares add up to 1."""
    square = F.col("weight").cast("double") * F.col("weight")
    length = F.sum(square).over(Window.partitionBy("user_key"))
    return weights.select("user_key", "tag", F.sqrt(square / length).alias("x"))


def centres_of(users: DataFrame, segments: DataFrame, k: int) -> DataFrame:
    """``(tag, centre)``: the mean profile of each of the ``k`` segments, as one array per tag. Without users it is 0."""
    sizes = dict(segments.groupBy("segment").count().collect())
    part = lambda j: F.sum(F.when(F.col("segment") == j, F.col("x")).otherwise(0.0)) / float(sizes.get(j, 1))
    return users.join(segments, "user_key").groupBy("tag").agg(F.array(*[part(j) for j in range(k)]).alias("centre"))


def nearest_segments(users: DataFrame, centres: DataFrame) -> DataFrame:
    """``(user_key, segment)``: the segment whose centre is nearest to each profile, the first of equally near ones."""
    first = centres.select(F.size("centre")).first()
    k = first[0] if first else 1
    squares = centres.agg(*[F.sum(F.get("centre", F.lit(j)) ** 2) for j in range(k)]).first()
    # Distances leave out the profile's own square, which is the same for all centres. Rounding makes equal profiles
    # agree whatever the order of their sums.
    def products(rows: DataFrame, name: str) -> DataFrame:
        product = lambda j: F.sum(F.col("x") * F.coalesce(F.get("centre", F.lit(j)), F.lit(0.0)))
        return rows.groupBy("user_key").agg(F.array(*[product(j) for j in range(k)]).alias(name))

    if centres.count() <= COMMON_TAGS:
        found = products(users.join(F.broadcast(centres), "tag", "left"), "common").withColumn("rare", F.lit(None).cast("array<double>"))
    else:
        common = F.broadcast(centres.orderBy(F.desc(F.aggregate("centre", F.lit(0.0), lambda total, x: total + x)), "tag").limit(COMMON_TAGS))
        rare = users.join(common, "tag", "left_anti").join(centres, "tag")
        found = products(users.join(common, "tag", "left"), "common").join(products(rare, "rare"), "user_key", "left")
    product = lambda j: F.get("common", F.lit(j)) + F.coalesce(F.get("rare", F.lit(j)), F.lit(0.0))
    gaps = found.select("user_key", F.array(*[F.round(F.lit(squares[j] or 0.0) - 2 * product(j), 9) for j in range(k)]).alias("gaps"))
    return gaps.select("user_key", (F.array_position("gaps", F.array_min("gaps")) - 1).cast("int").alias("segment"))


def _search(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """``(user_key, segment)`` for the users of a sample: the best of several k-means runs from spread starting points."""
    rows = rows.sort_values(["user_key", "tag"])
    user, keys = pd.factorize(rows["user_key"])
    tag, tags = pd.factorize(rows["tag"])
    x, n, m = rows["x"].to_numpy(), len(keys), len(tags)
    draw, best, least = np.random.default_rng(0), np.zeros(n, dtype=np.int64), np.inf

    def gaps(centre: np.ndarray) -> np.ndarray:
        return np.maximum(1 + centre @ centre - 2 * np.bincount(user, x * centre[tag], n), 0)

    for _ in range(STARTS if n else 0):
        centres, far = [], np.ones(n)
        while len(centres) < k and far.sum() > 1e-6:
            own = user == draw.choice(n, p=far / far.sum())
            centres.append(np.bincount(tag[own], x[own], m))
            far = np.minimum(far, gaps(centres[-1]))
        found = None
        while True:
            distances = np.stack([gaps(c) for c in centres])
            now = distances.argmin(0)
            if found is not None and (now == found).all():
                break
            found = now
            sizes = np.maximum(np.bincount(found, minlength=len(centres)), 1)
            centres = np.bincount(found[user] * m + tag, x, len(centres) * m).reshape(-1, m) / sizes[:, None]
        if distances.min(0).sum() < least:
            best, least = found, distances.min(0).sum()
    return pd.DataFrame({"user_key": keys, "segment": best.astype(np.int32)})


def by_user(weights: DataFrame, tasks: int) -> DataFrame:
    """:func:`profiles`, kept on the disks of ``tasks`` tasks, each with whole users."""
    return profiles(weights.repartition(tasks, "user_key")).persist(StorageLevel.DISK_ONLY)


def find_segments(weights: DataFrame, centres_path: str, k: int = 10) -> DataFrame:
    """``(user_key, segment)`` for every user of ``weights``, in at most ``k`` segments numbered from 0.

    Users with equal profiles share a segment. The centres are stored at ``centres_path``, which must not exist;
    :func:`assign_segments` finds the segments of other users with them.
    """
    spark = weights.sparkSession
    work = WorkTables(spark, "segments")
    kept = work.store(weights)
    tasks = max(spark.sparkContext.defaultParallelism, -(-kept.count() // WEIGHTS_PER_TASK))
    users = by_user(kept, tasks)
    sizes = users.groupBy("user_key").agg(F.count("tag").alias("tags"))
    order = [F.col("tags") > SAMPLE_TAGS, F.xxhash64("user_key"), F.col("user_key")]
    sample = users.join(sizes.orderBy(*order).limit(SAMPLE_USERS), "user_key", "left_semi")
    segments = spark.createDataFrame(_search(sample.toPandas(), k), "user_key string, segment int")
    n_users, moved = users.select("user_key").distinct().count(), None
    while moved is None or moved > SETTLED * n_users:
        centres = work.store(centres_of(users, segments, k))
        now = work.store(nearest_segments(users, centres))
        moved = now.join(segments, ["user_key", "segment"], "left_anti").count()
        segments = now
    users.unpersist()
    centres.write.mode("errorifexists").parquet(centres_path)
    work.discard()
    return segments


def assign_segments(weights: DataFrame, centres_path: str) -> DataFrame:
    """``(user_key, segment)`` for the users of another log, by stored centres."""
    return nearest_segments(profiles(weights), weights.sparkSession.read.parquet(centres_path))
