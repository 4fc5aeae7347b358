"""Requesting responses for unresolved coordinate pairs and storing the answers."""

from __future__ import annotations

import os

import pytest

from adlog.operators.geo import areas_from_responses
from adlog.operators.geocode import recorded_responses
from adlog.plans.profiles import ask_locations_job, geocode_locations_job
from adlog.sources.side import read_geo_responses
from tests.rows import blank_row, log_df


def _fake_geocoder():
    """A made-up geocoder for the test: wrapped answers, one failing location, no network."""

    def fetch(location: str) -> str:
        if location == "30.5,114.3":
            raise TimeoutError("no answer")
        lat, lon = location.split(",")
        payload = '{"status":0,"result":{"business":"area ' + lat + " " + lon + '"},"pois":[]}'
        return "renderReverse&&renderReverse(" + payload + ")"

    return fetch


def test_geocode_appends_answers_and_keeps_failures_for_later(spark, scratch_dir):
    log_path = os.path.join(scratch_dir, "log")
    responses_path = os.path.join(scratch_dir, "responses")
    rows = [
        blank_row(lat="39.9", long="116.4", imei="a"),
        blank_row(lat="39.9", long="116.4", imei="b"),  # repeated pair: asked once
        blank_row(lat="31.2", long="121.5"),
        blank_row(lat="30.5", long="114.3"),  # the made-up geocoder fails here
        blank_row(lat="22.5", long="114.1"),  # already answered before
        blank_row(lat="", long="113.2"),  # no latitude: never asked
    ]
    log_df(spark, rows).write.parquet(log_path)
    spark.createDataFrame(
        [("22.5", "114.1", 'renderReverse&&renderReverse({"result":{"business":"old"}})')],
        "lat string, long string, body string",
    ).write.parquet(responses_path)

    asked = geocode_locations_job(spark, log_path, responses_path, _fake_geocoder(), slices=3)
    got = {(r.lat, r.long): (r.body is not None, r.error) for r in asked.collect()}
    assert got == {
        ("39.9", "116.4"): (True, None),
        ("31.2", "121.5"): (True, None),
        ("30.5", "114.3"): (False, "TimeoutError: no answer"),
    }

    areas = {(r.lat, r.long): r.area for r in areas_from_responses(read_geo_responses(spark, responses_path)).collect()}
    assert areas == {
        ("22.5", "114.1"): "old",
        ("39.9", "116.4"): "area 39.9 116.4",
        ("31.2", "121.5"): "area 31.2 121.5",
    }

    again = geocode_locations_job(spark, log_path, responses_path, _fake_geocoder(), slices=3)
    assert [(r.lat, r.long) for r in again.collect()] == [("30.5", "114.3")]
    assert read_geo_responses(spark, responses_path).count() == 3


def test_http_fetcher_quotes_the_location(monkeypatch):
    from adlog.operators import geocode

    seen = []

    class Reply:
        # A made-up service reply; nothing is sent over a network.
        def __init__(self, url):
            seen.append(url)

        def read(self):
            return "renderReverse&&renderReverse({})".encode("utf-8")

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    monkeypatch.setattr(geocode.urllib.request, "urlopen", lambda url, timeout: Reply(url))
    fetch = geocode.http_fetcher("https://geo.example/reverse?location={location}&output=json")
    assert fetch("39.9,116.4") == "renderReverse&&renderReverse({})"
    assert seen == ["https://geo.example/reverse?location=39.9%2C116.4&output=json"]


def test_a_stopped_run_goes_on_where_it_was(spark, scratch_dir):
    log_path, responses_path, answers_path = (os.path.join(scratch_dir, x) for x in ("log", "responses", "answers"))
    log_df(spark, [blank_row(lat=str(i), long="1") for i in range(40)]).write.parquet(log_path)
    spark.createDataFrame([("0", "1", None)], "lat string, long string, body string").write.parquet(responses_path)
    recorded = spark.createDataFrame([(f"{i},1", f"body {i}" if i % 5 else None) for i in range(35)] * 2, "location string, body string")
    asked = []

    def ask(pairs, stop_at):
        if len(asked) == stop_at:
            raise KeyboardInterrupt
        asked.append([r.location for r in pairs.collect()])
        return recorded_responses(pairs, recorded)

    with pytest.raises(KeyboardInterrupt):
        ask_locations_job(spark, log_path, responses_path, lambda pairs: ask(pairs, 3), answers_path, batches=6)
    ask_locations_job(spark, log_path, responses_path, lambda pairs: ask(pairs, None), answers_path, batches=6)
    places = [place for batch in asked for place in batch]
    unanswered = {f"{i},1" for i in range(35, 40)}
    assert set(places) == {f"{i},1" for i in range(1, 40)}
    assert {p for p in places if places.count(p) > 1} <= unanswered
    stored = [(r.lat, r.body) for r in read_geo_responses(spark, answers_path).collect()]
    assert sorted(stored, key=repr) == sorted(((str(i), f"body {i}" if i % 5 else None) for i in range(1, 35)), key=repr)
