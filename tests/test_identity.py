from __future__ import annotations

from pyspark.sql import functions as F

from adlog.functions.identity import DEVICE_ID_PREFIXES
from adlog.operators.identity import anonymous_user_counts, user_event_counts, with_device_ids
from tests.rows import blank_row, log_df


def test_priority_and_prefixes(spark):
    ids = {name: f"v{i}a" for i, (name, _) in enumerate(DEVICE_ID_PREFIXES)}
    df = with_device_ids(log_df(spark, [blank_row(**ids)]))
    got = df.first().device_ids
    assert got == [prefix + f"V{i}A" for i, (_, prefix) in enumerate(DEVICE_ID_PREFIXES)]


def test_user_key_rules(spark):
    rows = [
        blank_row(sessionid="a", imei="ab1", mac="cd"),
        blank_row(sessionid="b", idfasha1="x", mac="cd"),
        blank_row(sessionid="c", androididsha1="ff"),
        blank_row(sessionid="d"),
        blank_row(sessionid="e", idfa=" ", imeisha1=""),
        blank_row(sessionid="f", mac="cd"),
        blank_row(sessionid="g", imeisha1="FF"),
    ]
    counts = {r.user_key: r.events for r in user_event_counts(log_df(spark, rows)).collect()}
    assert counts == {"IM:AB1": 1, "IDS:X": 1, "ADS:FF": 1, "ID: ": 1, "MAC:CD": 1, "IMS:FF": 1}
    compat = {r.user_key: r.events for r in user_event_counts(log_df(spark, rows), compat=True).collect()}
    assert compat["IMS:FF"] == 2 and "ADS:FF" not in compat


def test_null_ids_count_as_empty(spark):
    df = log_df(spark, [blank_row(mac="m1")]).withColumn("imei", F.lit(None).cast("string"))
    assert user_event_counts(df).first().user_key == "MAC:M1"


def test_anonymous_keys_are_stable(spark):
    rows = [blank_row(sessionid="a"), blank_row(sessionid="a"), blank_row(sessionid="b"), blank_row(sessionid="c", imei="i")]
    first = {r.user_key: (r.events, r.anonymous) for r in anonymous_user_counts(log_df(spark, rows)).collect()}
    again = {r.user_key: (r.events, r.anonymous) for r in anonymous_user_counts(log_df(spark, list(reversed(rows)))).collect()}
    assert first == again
    anon = sorted(v for k, v in first.items() if k.startswith("ANON:"))
    assert anon == [(1, True), (2, True)]
    assert first["IM:I"] == (1, False)
