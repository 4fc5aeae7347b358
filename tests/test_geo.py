from __future__ import annotations

from pyspark.sql import functions as F

from adlog.operators.geo import area_enrichment, areas_from_responses, unresolved_locations, with_area
from tests.rows import blank_row, log_df


def W(x: str) -> str:
    return "renderReverse&&renderReverse(" + x + ")"


def test_response_rules(spark):
    # Response bodies below are made up for the test.
    bodies = {
        "1": W('{"result":{"business":"a(x),b"}}'),
        "2": W('{"result":{"business":""},"pois":[{"tag":"m"}]}'),
        "3": W('{"result":{"business":"","pois":[{"tag":"m"}]}}'),
        "4": '{"status":302}',
        "5": W('{"status":1}'),
        "6": W('{"result":{}}'),
        "7": W('{"result":{"business":null},"pois":[]}'),
        "8": W('{"result":{"business":"z"}}') + "\n",
        "9": "<html>busy</html>",
        "10": "",
        "11": None,
        "12": W("not json"),
        "13": W('{"result":{"business":""},"pois":[{"tag":""},{"tag":"second"}]}'),
        "14": W('{"result":{"business":5}}'),
        "15": W('{"result":{"business":["x"]}}'),
        "16": W('{"result":{"business":{"x":1}},"pois":[{"tag":7}]}'),
        "17": W("{'result':{'business':'single quotes'}}"),
        "18": W('{"result":{"business":"b"}} and more }'),
        "19": W('{"result":{"business":6},"pois":[{"tag":"n"}]}'),
    }
    rows = [(k, "1", v) for k, v in bodies.items()] + [("1", "1", bodies["1"])]
    df = spark.createDataFrame(rows, "lat string, long string, body string")
    got = {r.lat: r.area for r in areas_from_responses(df).collect()}
    assert got == {"1": "a(x),b", "2": "m", "8": "z", "19": "n"}


def test_enrichment_and_unresolved(spark):
    log = log_df(spark, [blank_row(lat="1", long="2"), blank_row(lat="1", long="2"), blank_row(lat="1.0", long="2"), blank_row(), blank_row(lat="3", long="")])
    areas = spark.createDataFrame([("1", "2", "A")], "lat string, long string, area string")
    got = {(r.lat, r.long): (r.events, r.area) for r in area_enrichment(log, areas).collect()}
    assert got == {("1", "2"): (2, "A"), ("1.0", "2"): (1, None), ("", ""): (1, None), ("3", ""): (1, None)}
    responses = spark.createDataFrame([("1", "2", "junk")], "lat string, long string, body string")
    todo = {(r.lat, r.long): (r.location, r.events) for r in unresolved_locations(log, responses).collect()}
    assert todo == {("1.0", "2"): ("1.0,2", 1)}


def test_events_of_one_coordinate_pair_go_to_several_tasks(spark):
    """Half of all events have no coordinates. Too large to broadcast, the join splits them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    pair = F.when(F.col("id") % 2 == 0, "").otherwise((F.col("id") % 400).cast("string"))
    log = spark.range(0, 60_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("other"), pair.alias("lat"), pair.alias("long"))
    body = F.concat(F.lit('renderReverse&&renderReverse({"result":{"business":"area '), "id", F.lit('"}})'))
    responses = spark.range(400).select(F.col("id").cast("string").alias("lat"), F.col("id").cast("string").alias("long"), body.alias("body"))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = with_area(log, areas_from_responses(responses)).select("lat", "area", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len({r.task for r in joined if r.lat == ""}) > 3
    assert len(joined) == 60_000
    assert all(r.area == (f"area {r.lat}" if r.lat else None) for r in joined)
