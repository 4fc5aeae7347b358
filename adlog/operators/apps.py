"""App-level reports: filling missing app names, unmapped ids, funnels per app name.

The log is always aggregated to one row per (appid, appname) before the
dictionary is joined in, so the join touches a table the size of the app
catalogue, not of the log, and a hot app id costs one partial-aggregate row per
task. Spark picks a broadcast or a shuffle join from the dictionary's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.functions.funnel_rules import COUNT_METRICS, METRICS, REQUEST_METRICS, merge_columns, metric_columns
from adlog.functions.identity import identifiable, user_key
from adlog.functions.text import non_empty, text
from adlog.operators.regions import SKETCH_SIZE

# Name given to an app that has no name in the log or the dictionary ("unclear").
UNCLEAR_APP = "不明确"


def with_app_id(log: DataFrame) -> DataFrame:
    """Keeps rows with a non-empty app id."""
    return log.where(non_empty("appid"))


def filled_name(appname: Column, dictionary_name: Column, unknown: str = UNCLEAR_APP) -> Column:
    """The row's name when non-empty, else the dictionary's when non-empty, else ``unknown``."""
    return (
        F.when(appname != F.lit(""), appname)
        .when(F.coalesce(dictionary_name, F.lit("")) != F.lit(""), dictionary_name)
        .otherwise(F.lit(unknown))
    )


def _per_app(log: DataFrame, aggregates: list[Column]) -> DataFrame:
    return with_app_id(log).groupBy(
        F.col("appid"), text("appname").alias("appname")
    ).agg(*aggregates)


def _lookup(per_app: DataFrame, apps: DataFrame) -> DataFrame:
    dictionary = apps.select("appid", F.col("appname").alias("dictionary_name"))
    return per_app.join(dictionary, "appid", "left")


def app_name_fill(log: DataFrame, apps: DataFrame, unknown: str = UNCLEAR_APP) -> DataFrame:
    """``(appid, appname, filled_name, events)`` per distinct (appid, appname) with an app id."""
    per_app = _per_app(log, [F.count(F.lit(1)).alias("events")])
    return _lookup(per_app, apps).select(
        "appid",
        "appname",
        filled_name(F.col("appname"), F.col("dictionary_name"), unknown).alias("filled_name"),
        "events",
    )


def unmapped_app_ids(log: DataFrame, apps: DataFrame) -> DataFrame:
    """``(appid, events, nameless)`` for app ids of the log that the dictionary lacks."""
    per_id = with_app_id(log).groupBy("appid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~non_empty("appname")).cast("bigint").alias("nameless"),
    )
    return per_id.join(apps.select("appid"), "appid", "left_anti")


def names_in_log(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(appid, appname)`` for ids that the dictionary lacks or leaves without a name: the name most rows give them.

    Of equally frequent names the first in code-point order is taken; ids without any name are left out.
    """
    uses = with_app_id(log).where(non_empty("appname")).groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("n"))
    best = uses.groupBy("appid").agg(F.min(F.struct((-F.col("n")).alias("less"), "appname")).alias("best"))
    named = dictionary.where(non_empty("appname")).select("appid")
    return best.join(named, "appid", "left_anti").select("appid", "best.appname")


def app_funnel(
    log: DataFrame,
    apps: DataFrame | None,
    rules: str = "standard",
    metrics: list[str] | None = None,
    fill: bool = True,
    unknown: str = UNCLEAR_APP,
) -> DataFrame:
    """Funnel per app name, for rows with an app id; ids sharing a name merge.

    With ``fill`` a missing name comes from ``apps``; without, all nameless rows
    form the group ``''``. The per-(id, name) partial funnel is computed first
    and the dictionary joined to that.
    """
    metrics = metrics or METRICS
    per_app = _per_app(log, metric_columns(rules, metrics))
    if fill:
        named = _lookup(per_app, apps).withColumn(
            "appname", filled_name(F.col("appname"), F.col("dictionary_name"), unknown)
        )
    else:
        named = per_app
    return named.groupBy("appname").agg(*merge_columns(metrics))


def app_request_funnel(
    log: DataFrame, apps: DataFrame | None, fill: bool = True, unknown: str = UNCLEAR_APP
) -> DataFrame:
    """The three request metrics per app name."""
    return app_funnel(log, apps, "standard", REQUEST_METRICS, fill, unknown)


def app_user_counts(log: DataFrame, approx: bool = True) -> DataFrame:
    """``(appid, users)``: distinct user keys per non-empty app id, identifiable rows only."""
    keyed = with_app_id(log).where(identifiable()).select("appid", user_key().alias("user_key"))
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg("user_key", SKETCH_SIZE)) if approx else F.count_distinct("user_key")
    return keyed.groupBy("appid").agg(distinct.cast("bigint").alias("users"))


__all__ = [
    "COUNT_METRICS",
    "UNCLEAR_APP",
    "app_funnel",
    "app_name_fill",
    "app_request_funnel",
    "app_user_counts",
    "filled_name",
    "names_in_log",
    "unmapped_app_ids",
    "with_app_id",
]
