"""Profiles from plain text files, with paths from the command line."""

from __future__ import annotations

import os

import pytest

from adlog.plans import profiles, tables
from adlog.plans.profiles import tag_report_job
from adlog.sources.dictionary import read_apps_text
from adlog.text_profiles import main


def write_lines(path: str, lines: list[str], files: int = 1) -> str:
    os.makedirs(path)
    for i in range(files):
        part = lines[i * len(lines) // files : (i + 1) * len(lines) // files]
        with open(f"{path}/part-{i:03d}.txt", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in part))
    return path


def test_the_last_line_of_an_id_counts_across_files_and_their_pieces(spark, scratch_dir):
    lines = [f"id{i % 50}:name {i}" for i in range(20_000)] + ["id7:last\r", "id8:a:b", "nothing", ""]
    path = write_lines(f"{scratch_dir}/apps", lines, files=3)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several pieces per file
    try:
        names = {r.appid: r.appname for r in read_apps_text(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    expected = {f"id{i % 50}": f"name {i}" for i in range(20_000)} | {"id7": "last\r", "id8": "a"}
    assert names == expected


def test_text_files_give_the_profiles_of_the_tables(spark, odd_dir, scratch_dir):
    read = lambda name, column: [r[0] or "" for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(column).collect()]
    log = write_lines(f"{scratch_dir}/log", read("bid_log_lines", "value"), files=4)
    apps = write_lines(f"{scratch_dir}/apps", [r.value for r in spark.read.parquet(f"{odd_dir}/app_lines.parquet").orderBy("line_no").collect()])
    words = write_lines(f"{scratch_dir}/words", read("stop_words", "word"))
    responses, out, table = f"{odd_dir}/geo_responses.parquet", f"{scratch_dir}/out", f"{scratch_dir}/table"
    assert main([log, apps, words, responses, out, "--table", table]) == 0

    tables.parsed_lines(spark, odd_dir).write.parquet(f"{scratch_dir}/typed")
    expected = tag_report_job(
        spark, f"{scratch_dir}/typed", f"{odd_dir}/app_lines.parquet", f"{odd_dir}/stop_words.parquet", responses, f"{scratch_dir}/again"
    )
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.line for r in expected.collect())
    assert spark.read.parquet(table).count() == spark.read.parquet(f"{scratch_dir}/typed").count() > 0


def test_an_existing_output_stops_the_job_before_its_work(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(profiles, "ingest", lambda *a, **b: pytest.fail("the log was read"))
    with pytest.raises(FileExistsError):
        main(["no-log", "no-apps", "no-words", "no-responses", scratch_dir])
