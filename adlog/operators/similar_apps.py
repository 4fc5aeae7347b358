"""Which apps share their users, so that a campaign can go beyond one app.

Pairs of apps are counted in two ways, by how many apps a user has. Most users have few: each of their apps gets
the list of all of them, and is counted and ranked where its lists meet. Devices that share an id can look like one
user with thousands of apps, whose pairs would outnumber all others. Such users are dealt to blocks of users and apps,
and a matrix product counts each block. There, each app of a user meets every block, so this is less work only for
users with several times more apps than there are blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlog.functions.text import non_empty
from adlog.operators.identity import with_user_key
from adlog.sources.workspace import WorkTables

MANY_APPS = 100
BLOCK = 1024
# Users with up to so many times more apps than there are blocks have their pairs listed.
APPS_PER_BLOCK = 8
PAIRS = "app long, other long, shared long"


def _listed_pairs(sets: DataFrame) -> DataFrame:
    """``(app, users, other, other_users, shared)`` for both orders of each pair, from each user's ``apps`` and their ``sizes``.

    All rows of an app are in one partition, so that ranking them moves nothing.
    """
    size = F.col("sizes")[F.col("at")]
    lists = sets.select("apps", "sizes", F.posexplode("apps").alias("at", "app")).select("app", size.alias("users"), "apps", "sizes").repartition("app")
    pairs = lists.select("app", "users", "sizes", F.posexplode("apps").alias("at", "other")).where("app != other")
    return pairs.groupBy("app", "users", "other", size.alias("other_users")).agg(F.count(F.lit(1)).alias("shared"))


def _count_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Shared users of the apps of one block with those of another, or with each other."""
    _, left, right = key
    users, _ = pd.factorize(rows["user"])
    apps, numbers = np.unique(rows["app"], return_inverse=True)
    has = np.zeros((users.max() + 1, len(apps)), dtype=np.float32)
    has[users, numbers] = 1
    block = np.zeros(len(apps), dtype=np.int64)
    block[numbers] = rows["block"]
    one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
    shared = has[:, one].T @ has[:, two]
    if left == right:
        shared = np.triu(shared, 1)
    a, b = np.nonzero(shared)
    first, second = apps[one[a]], apps[two[b]]
    return pd.DataFrame({"app": np.minimum(first, second), "other": np.maximum(first, second), "shared": shared[a, b].astype(np.int64)})


def _multiplied_pairs(sets: DataFrame, n_apps: int, size: int) -> DataFrame:
    """``(app, other, shared)`` with app < other, by matrix products over about ``size`` users and twice as many apps each."""
    n_blocks, n_parts = -(-n_apps // size), -(-sets.count() // size)
    rows = sets.select(F.xxhash64("user_key").alias("part"), F.col("number").alias("user"), F.explode("apps").alias("app"))
    rows = rows.select(F.pmod("part", F.lit(n_parts)).alias("part"), "user", "app", F.pmod(F.xxhash64("app"), F.lit(n_blocks)).alias("block"))
    met = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    met = met.select("part", F.least("block", "met").alias("left"), F.greatest("block", "met").alias("right"), "user", "app", "block")
    return met.groupBy("part", "left", "right").applyInPandas(_count_block, PAIRS)


def similar_apps(log: DataFrame, k: int = 10, many: int | None = None, block: int = BLOCK) -> DataFrame:
    """``(appid, rank, other_appid, shared_users, similarity)``: for each app the ``k`` apps with the most similar users.

    Similarity is the number of users of both apps divided by the number of users of either; ties go to more shared
    users, then to the smaller app id. Rows without a device id or app id don't count, and apps that share no user are
    not paired. Users of more than ``many`` apps (by default, those for whom it is less work) are counted in blocks of about
    ``block`` users and apps; the result is the same.
    """
    work = WorkTables(log.sparkSession, "similar-apps")
    used = work.store(with_user_key(log.where(non_empty("appid"))).select("user_key", "appid").distinct())
    # Numbers follow the order of the app ids, which decides between equals.
    apps = work.store(used.groupBy("appid").agg(F.count(F.lit(1)).alias("users")).orderBy("appid").withColumn("app", F.monotonically_increasing_id()))
    sets = used.join(apps, "appid").groupBy("user_key").agg(F.sort_array(F.collect_list(F.struct("app", "users"))).alias("found")).where(F.size("found") > 1)
    sets = work.store(sets.select("user_key", F.col("found.app").alias("apps"), F.col("found.users").alias("sizes"), F.monotonically_increasing_id().alias("number")))

    n_apps = apps.count()
    few = F.size("apps") <= (max(MANY_APPS, APPS_PER_BLOCK * -(-n_apps // block)) if many is None else many)
    pairs = _listed_pairs(sets.where(few))
    if not sets.where(~few).isEmpty():
        counted = _multiplied_pairs(sets.where(~few), n_apps, block)
        counted = counted.unionAll(counted.select("other", "app", "shared"))
        counted = counted.join(apps.select("app", "users"), "app").join(apps.select(F.col("app").alias("other"), F.col("users").alias("other_users")), "other")
        pairs = pairs.unionByName(counted).groupBy("app", "users", "other", "other_users").agg(F.sum("shared").alias("shared"))
    similarity = F.col("shared") / (F.col("users") + F.col("other_users") - F.col("shared"))
    best = Window.partitionBy("app").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    ranked = pairs.select("app", "other", "shared", similarity.alias("similarity")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = ranked.join(apps.select("app", "appid"), "app").join(apps.select(F.col("app").alias("other"), F.col("appid").alias("other_appid")), "other")
    return named.select("appid", "rank", "other_appid", F.col("shared").alias("shared_users"), "similarity")
