"""What the report jobs hand to the database writer; no database is started."""

from __future__ import annotations

import pytest

from adlog.plans import reports


def test_session_settings_reach_the_writer(spark, small_dir, monkeypatch):
    calls = []
    monkeypatch.setattr(reports, "write_jdbc", lambda df, *args, **named: calls.append((args, named)))
    # Made-up target and credentials for the test.
    settings = {"url": "jdbc:none:made-up", "table": "counts", "user": "someone", "password": "made-up"}
    for name, value in settings.items():
        spark.conf.set(f"spark.adlog.jdbc.{name}", value)
    try:
        reports.region_counts_jdbc(spark, small_dir)
        spark.conf.unset("spark.adlog.jdbc.table")
        with pytest.raises(ValueError, match="both a URL and a table"):
            reports.region_funnel_sql_rules(spark, small_dir)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.adlog.jdbc.{name}")
    (url, table, properties), named = calls[0]
    assert (url, table, named) == (settings["url"], "counts", {"mode": "overwrite"})
    assert (properties["user"], properties["password"]) == ("someone", "made-up")
