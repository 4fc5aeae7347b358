"""Users of the log: device-id lists, user keys and events per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.functions.identity import device_ids, identifiable, row_key, user_key
from adlog.functions.schema import LOG_COLUMNS


def with_device_ids(log: DataFrame, compat: bool = False) -> DataFrame:
    """Adds ``device_ids``: the row's prefixed ids in priority order (possibly empty)."""
    return log.withColumn("device_ids", device_ids(compat))


def identifiable_events(log: DataFrame) -> DataFrame:
    """Rows carrying at least one device id."""
    return log.where(identifiable())


def with_user_key(log: DataFrame, compat: bool = False, keep_anonymous: bool = False) -> DataFrame:
    """Adds ``user_key``: the first prefixed device id.

    Rows without any id are dropped, unless ``keep_anonymous``: then they get a
    key derived from all of the row's values (equal rows share it, and task
    retries reproduce it) and ``anonymous`` tells them apart.
    """
    if not keep_anonymous:
        return identifiable_events(log).withColumn("user_key", user_key(compat))
    key = user_key(compat)
    columns = [c for c in LOG_COLUMNS if c in log.columns]
    return log.withColumn("anonymous", key.isNull()).withColumn(
        "user_key", F.coalesce(key, row_key(columns))
    )


def user_event_counts(log: DataFrame, compat: bool = False) -> DataFrame:
    """``(user_key, events)`` over identifiable rows; a hot key is pre-aggregated per task."""
    return with_user_key(log, compat).groupBy("user_key").agg(F.count(F.lit(1)).alias("events"))


def anonymous_user_counts(log: DataFrame) -> DataFrame:
    """``(user_key, events, anonymous)``, keeping rows with no id under a row-derived key."""
    keyed = with_user_key(log, keep_anonymous=True)
    return keyed.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("events"), F.bool_or("anonymous").alias("anonymous")
    )
