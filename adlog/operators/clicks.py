"""Which impression led to a click, and how often a user sees an advertiser before clicking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlog.functions.moments import seconds
from adlog.functions.text import text
from adlog.operators.identity import with_user_key
from adlog.sources.workspace import checkpoint


def _mode(mode: int) -> Column:
    return F.coalesce((F.col("iseffective") == 1) & (F.col("requestmode") == mode), F.lit(False))


def shown() -> Column:
    """True for impressions."""
    return _mode(2)


def clicked() -> Column:
    """True for clicks."""
    return _mode(3)


def click_attribution(log: DataFrame) -> DataFrame:
    """``(sessionid, appid, requestdate, shown_at, seconds)``: one row per click, repeated rows included.

    ``shown_at`` is the time of the session's latest impression up to the click, in the same second at the
    latest, and ``seconds`` the time between them. Both are NULL if there is no such impression
    or the click has no readable time.

    Only moments matter for the search, so it runs over one row per session and second, however many
    events a session has there. The answers are stored before clicks look them up, which lets Spark
    split a session with very many clicks.
    """
    at = [text("sessionid").alias("sessionid"), "requestdate", seconds().alias("second")]
    events = log.where(shown() | clicked()).select(*at, shown().alias("shown"), clicked().alias("clicked"))
    moments = events.where("second is not null").groupBy("sessionid", "second", "requestdate").agg(
        F.bool_or("shown").alias("shown"), F.bool_or("clicked").alias("clicked")
    )
    so_far = Window.partitionBy("sessionid").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    impression = F.when(F.col("shown"), F.struct(F.col("requestdate").alias("shown_at"), F.col("second").alias("shown_second")))
    latest = moments.withColumn("latest", F.last(impression, ignorenulls=True).over(so_far))
    answers = checkpoint(latest.where("clicked and latest is not null").select("sessionid", "second", "latest.*"))
    found = log.where(clicked()).select(*at, text("appid").alias("appid")).join(answers, ["sessionid", "second"], "left")
    return found.select("sessionid", "appid", "requestdate", "shown_at", (F.col("second") - F.col("shown_second")).alias("seconds"))


def ad_frequency(log: DataFrame) -> DataFrame:
    """``(advertisersid, frequency, users, clickers)``: how many users saw an advertiser's ads how often, and how many of them clicked.

    Rows without a device id are left out, and so are users who clicked without having seen an ad of the advertiser.
    """
    events = with_user_key(log.where(shown() | clicked()))
    per_user = events.groupBy(F.coalesce("advertisersid", F.lit(0)).alias("advertisersid"), "user_key").agg(
        F.count_if(shown()).cast("bigint").alias("frequency"), F.bool_or(clicked()).alias("clicked")
    )
    return per_user.where("frequency > 0").groupBy("advertisersid", "frequency").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("clicked").cast("bigint").alias("clickers")
    )
