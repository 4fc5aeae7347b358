"""The command-line runner: listing jobs and running one into an output folder."""

from __future__ import annotations

import os

import pytest

from adlog.__main__ import jobs, main
from adlog.plans import reports


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs())
    assert {"region_funnel", "user_tags", "ingest_log", "tags_keyword"} <= listed
    assert "geocode_locations_job" not in listed


def test_runs_a_job_into_a_folder(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "region_counts")
    assert main(["region_counts", odd_dir, out]) == 0
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in reports.region_counts(spark, odd_dir).collect()}
    with pytest.raises(SystemExit):
        main(["no_such_job", odd_dir, out])
