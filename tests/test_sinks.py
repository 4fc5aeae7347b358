from __future__ import annotations

import os

import pytest

from adlog.plans import raw, reports
from adlog.plans.profiles import tag_report_job
from adlog.plans.raw import read_province_file
from adlog.plans.tables import table_path
from adlog.sources.log import read_log
from adlog.sources.sinks import write_text_by


def test_json_round_trip_replaces_output(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/json"
    log_path = table_path(small_dir, "bid_log")
    expected = {(r.province, r.city, r.n) for r in reports.region_counts(spark, small_dir).collect()}
    assert any(p == "" for p, _, _ in expected) and any(c == "" for _, c, _ in expected)
    first = {tuple(r) for r in reports.region_counts_json_job(spark, log_path, out).collect()}
    second = {tuple(r) for r in reports.region_counts_json_job(spark, log_path, out).collect()}
    assert first == expected
    assert second == expected
    assert os.path.isdir(os.path.join(out, "province=__HIVE_DEFAULT_PARTITION__"))


def test_province_files(spark, small_dir, scratch_dir):
    lines_path = table_path(small_dir, "bid_log_lines")
    out = f"{scratch_dir}/plain"
    result = raw.province_files_job(spark, lines_path, out)
    rows = result.rows.collect()
    assert result.n_provinces == len({r.province for r in rows})
    for province in {r.province for r in rows}:
        written = sorted(r.line for r in read_province_file(spark, out, province).collect())
        assert written == sorted(r.line for r in rows if r.province == province)
    sorted_out = f"{scratch_dir}/sorted"
    ordered = raw.province_files_job(spark, lines_path, sorted_out, sorted_by_count=True)
    by_line = {r.line: r for r in ordered.rows.collect()}
    for province in {r.province for r in rows}:
        written = [r.line for r in read_province_file(spark, sorted_out, province).collect()]
        counts = [by_line[line].n for line in written]
        assert counts == sorted(counts)
        assert [by_line[line].pos for line in written] == list(range(1, len(written) + 1))
    with pytest.raises(Exception):
        raw.province_files_job(spark, lines_path, out)


def test_tag_report_text_and_longitude_name(spark, small_dir, scratch_dir):
    log = read_log(spark, table_path(small_dir, "bid_log")).withColumnRenamed("long", "longitude")
    renamed = f"{scratch_dir}/log"
    log.write.parquet(renamed)
    out = f"{scratch_dir}/report"
    args = [table_path(small_dir, t) for t in ("app_lines", "stop_words", "geo_responses")]
    lines = tag_report_job(spark, renamed, *args, out)
    written = {r.value for r in spark.read.text(out).collect()}
    assert written == {r.line for r in lines.collect()}
    direct = tag_report_job(spark, table_path(small_dir, "bid_log"), *args, f"{scratch_dir}/report2")
    assert {r.line for r in direct.collect()} == written
    with pytest.raises(Exception):
        tag_report_job(spark, renamed, *args, out)


def test_province_files_with_signs_in_their_names(spark, scratch_dir):
    names = ["a/b", "x=1", "50%", "p:q", "007", "", "plain"]
    counts = spark.createDataFrame([(name, f"line of {name}") for name in names], "province string, line string")
    write_text_by(counts, f"{scratch_dir}/files", "province")
    for name in names:
        assert [r.line for r in read_province_file(spark, f"{scratch_dir}/files", name).collect()] == [f"line of {name}"]
