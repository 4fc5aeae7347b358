"""Extending an audience: which other users have the tags that its members have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.sources.workspace import WorkTables


def lookalikes(weights: DataFrame, members: DataFrame) -> DataFrame:
    """``(user_key, tags, score)`` for every user of ``weights`` who is not among ``members``.

    A tag's share is the part of its users who are members, and a user's score the mean share of
    their tags, whatever their weights. So scores lie from 0 to below 1.

    Shares flow back to users through a join on the tag, and some tags are carried by nearly everyone. Both
    sides are stored tables, so that Spark can deal the users of such a tag to several tasks.
    """
    work = WorkTables(weights.sparkSession, "lookalikes")
    marked = members.select("user_key", F.lit(True).alias("marked"))
    carried = weights.select("user_key", "tag").join(marked, "user_key", "left")
    carried = work.store(carried.select("user_key", "tag", F.coalesce("marked", F.lit(False)).alias("member")))
    shares = work.store(carried.groupBy("tag").agg((F.count_if("member") / F.count("tag")).alias("share")))
    scored = carried.where(~F.col("member")).join(shares, "tag")
    return scored.groupBy("user_key").agg(F.count("tag").alias("tags"), F.avg("share").alias("score"))
