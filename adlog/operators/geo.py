"""Business areas of event coordinates, from saved reverse-geocoder responses.

A response body is ``renderReverse&&renderReverse(<json>)``. Its area is
``result.business`` when that is a non-empty string, otherwise the ``tag`` of
the first element of the top-level ``pois`` list when non-empty, otherwise
none. Anything else (an unwrapped error, HTML, an empty or NULL body, a wrapper
around something that is not a JSON object) yields no area. The area string is
kept whole. Log coordinates are matched as exact strings, never as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.functions.text import non_empty, text

# The callback wrapper that a good response starts with; the JSON runs to the last ')'.
WRAPPER_PATTERN = r"(?s)\ArenderReverse&&renderReverse\((.*)\)"

JSON_OBJECT = r"(?s)\A\s*\{.*\}\s*\z"


def _string_at(json: Column, path: str) -> Column:
    """The value at ``path`` if it is a string; numbers, lists and objects are not read as text."""
    is_string = F.schema_of_variant(F.try_variant_get(json, path, "variant")) == "STRING"
    return F.when(is_string, F.try_variant_get(json, path, "string"))


def areas_from_responses(responses: DataFrame) -> DataFrame:
    """``(lat, long, area)`` for every coordinate pair whose response yields an area.

    Copies of a response share their key; one row per key is kept.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    inner = F.regexp_extract(body, WRAPPER_PATTERN, 1)
    wrapped = body.rlike(WRAPPER_PATTERN) & inner.rlike(JSON_OBJECT)
    # The parser stops after one value; inside another object, text that follows the body is an error.
    parsed = F.try_parse_json(F.when(wrapped, F.concat(F.lit('{"body":'), inner, F.lit("}"))))
    business, first_poi = _string_at(parsed, "$.body.result.business"), _string_at(parsed, "$.body.pois[0].tag")
    area = F.coalesce(F.nullif(business, F.lit("")), F.nullif(first_poi, F.lit("")))
    return (
        responses.select("lat", "long", area.alias("area"))
        .where(F.col("area").isNotNull())
        .groupBy("lat", "long")
        .agg(F.max("area").alias("area"))
    )


def coordinate_counts(log: DataFrame) -> DataFrame:
    """``(lat, long, events)`` per distinct coordinate pair, NULL read as ``''``."""
    return log.groupBy(text("lat").alias("lat"), text("long").alias("long")).agg(
        F.count(F.lit(1)).alias("events")
    )


def area_enrichment(log: DataFrame, areas: DataFrame) -> DataFrame:
    """``(lat, long, events, area)``: every coordinate pair of the log with its area or NULL.

    The log is reduced to distinct pairs before the join, so the join is the
    size of the coordinate catalogue.
    """
    return coordinate_counts(log).join(areas, ["lat", "long"], "left").select(
        "lat", "long", "events", "area"
    )


def with_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds ``area`` to each event from its exact (lat, long) strings; NULL when none.

    Many events share a coordinate pair, above all the empty one. The areas are dealt anew before the
    join: it then shuffles both sides itself if they are too large to broadcast, and only such a join
    can hand the events of one pair to several tasks.
    """
    keyed = log.withColumn("lat", text("lat")).withColumn("long", text("long"))
    dealt = areas.select("lat", "long", "area").repartition(F.xxhash64("lat", "long"))
    return keyed.join(dealt, ["lat", "long"], "left")


def unresolved_locations(log: DataFrame, responses: DataFrame) -> DataFrame:
    """``(lat, long, location, events)``: non-empty pairs of the log with no stored response.

    ``location`` is ``lat,long``, the form a reverse-geocoding request takes.
    """
    asked = responses.select("lat", "long").distinct()
    pairs = log.where(non_empty("lat") & non_empty("long"))
    return (
        coordinate_counts(pairs)
        .join(asked, ["lat", "long"], "left_anti")
        .select("lat", "long", F.concat_ws(",", "lat", "long").alias("location"), "events")
    )
