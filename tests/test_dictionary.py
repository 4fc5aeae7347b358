from __future__ import annotations

import pytest

from adlog.plans.apps import app_names_from_log_job
from adlog.sources.dictionary import app_dictionary, publish_apps, read_snapshot, upsert_apps
from tests.rows import blank_row, log_df


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_parse_rules(spark):
    values = ["a1:Old", "a1:New", "a2:x:y", "junk", "", "a3: Spaced \r", "a4:", ":noid", "a5 : b"]
    got = {r.appid: r.appname for r in app_dictionary(_lines(spark, values)).collect()}
    assert got == {"a1": "New", "a2": "x", "a3": " Spaced \r", "a4": "", "": "noid", "a5 ": " b"}


def test_upsert(spark):
    current = spark.createDataFrame([("a1", "A"), ("a2", "X")], "appid string, appname string")
    update = spark.createDataFrame([("a1", "B"), ("a3", "C"), ("a2", "")], "appid string, appname string")
    got = {r.appid: r.appname for r in upsert_apps(current, update).collect()}
    assert got == {"a1": "B", "a2": "", "a3": "C"}


def test_publish_writes_a_new_snapshot(spark, scratch_dir):
    cur, upd = f"{scratch_dir}/cur", f"{scratch_dir}/upd"
    _lines(spark, ["a1:A", "a2:X"]).write.parquet(cur)
    _lines(spark, ["a1:B", "a3:C"]).write.parquet(upd)
    snap = f"{scratch_dir}/snap1"
    got = {r.appid: r.appname for r in publish_apps(spark, cur, upd, snap).collect()}
    assert got == {"a1": "B", "a2": "X", "a3": "C"}
    assert {r.value for r in spark.read.parquet(cur).collect()} == {"a1:A", "a2:X"}
    with pytest.raises(Exception):
        publish_apps(spark, cur, upd, snap)
    assert read_snapshot(spark, snap).count() == 3


def test_names_from_the_log_fill_gaps_once(spark, scratch_dir):
    current, log_path = f"{scratch_dir}/current", f"{scratch_dir}/log"
    spark.createDataFrame([("a", "A"), ("b", ""), ("c", ""), ("", "none")], "appid string, appname string").write.parquet(current)
    uses = [("a", "Other")] * 3 + [("b", "two")] * 2 + [("b", "Two")] * 2 + [("b", "x"), ("c", ""), ("d", " "), ("", "y")]
    log_df(spark, [blank_row(appid=i, appname=n) for i, n in uses]).write.parquet(log_path)
    first = app_names_from_log_job(spark, log_path, current, f"{scratch_dir}/next")
    expected = {("a", "A", False), ("b", "Two", True), ("c", "", False), ("", "none", False), ("d", " ", True)}
    assert {tuple(r) for r in first.collect()} == expected
    again = app_names_from_log_job(spark, log_path, f"{scratch_dir}/next", f"{scratch_dir}/last")
    assert {tuple(r) for r in again.collect()} == {(i, n, False) for i, n, _ in expected}
    assert {tuple(r) for r in read_snapshot(spark, current).collect()} == {("a", "A"), ("b", ""), ("c", ""), ("", "none")}
