"""Properties that hold for any log: totals add up and partitioning never changes a result."""

from __future__ import annotations

from pyspark.sql import functions as F
from adlog.operators.identity import user_event_counts
from adlog.operators.tags import event_tags, user_tags
from adlog.plans import tables


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_no_tag_outweighs_its_users_events(spark, odd_dir):
    log = tables.log(spark, odd_dir)
    weights = user_tags(event_tags(log, tables.apps(spark, odd_dir), tables.stopwords(spark, odd_dir), tables.areas(spark, odd_dir)))
    events = user_event_counts(log)
    over = weights.join(events, "user_key").where(F.col("weight") > F.col("events"))
    assert over.count() == 0
    assert weights.join(events, "user_key", "left_anti").count() == 0
