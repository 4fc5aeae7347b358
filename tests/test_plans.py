"""Plan shape: pruned scans, pushed filters, no Python evaluation, one scan of the log."""

from __future__ import annotations

import contextlib
import io

import pytest
from adlog.plans import profiles, raw, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_funnel_reads_only_its_columns(spark, small_dir):
    plan = _plan(reports.region_funnel(spark, small_dir))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "title" not in schema and "keywords" not in schema
    assert schema.count(":") == 13
    assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_identity_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(profiles.user_event_counts(spark, small_dir))
    assert "PushedFilters: [Or(" in plan


def test_tag_profile_scans_the_log_once(spark, small_dir):
    plan = _plan(profiles.user_tags(spark, small_dir))
    assert plan.count("bid_log.parquet]") == 1
    assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_raw_report_parses_only_needed_fields(spark, small_dir):
    plan = _plan(raw.region_counts_from_lines(spark, small_dir))
    assert "RLIKE" not in plan.upper() and "TRY_CAST" not in plan.upper()


PYTHON_OR_PAIRWISE_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "FlatMapGroupsInPandas",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
)
