"""Requesting reverse-geocoder responses for coordinate pairs.

The geocoding service is the caller's: ``fetch`` turns a ``"lat,long"``
location into the response body. Requests run inside Spark tasks through
``mapInPandas`` over the distinct pairs still to resolve, hash-spread over
``slices`` tasks, so ``slices`` bounds how many requests are in flight at once
and no pair is asked twice in one run. A failed request keeps its error text
and no body, so the caller can store only answers and ask again later.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ANSWER = "no answer"
RESPONSE_ROW_SCHEMA = "lat string, long string, body string, error string"


def request_responses(pairs: DataFrame, fetch: Callable[[str], str], slices: int = 8) -> DataFrame:
    """``(lat, long, body, error)`` for each row of ``pairs`` (``lat``, ``long``, ``location``).

    ``body`` is what ``fetch(location)`` returned, ``error`` the exception text
    when it raised; exactly one of them is set.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, errors = [], []
            for location in batch["location"]:
                try:
                    bodies.append(fetch(location))
                    errors.append(None)
                except Exception as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {"lat": batch["lat"], "long": batch["long"], "body": bodies, "error": errors}
            )

    return (
        pairs.select("lat", "long", "location")
        .repartition(slices, "lat", "long")
        .mapInPandas(ask, RESPONSE_ROW_SCHEMA)
    )


def recorded_responses(pairs: DataFrame, recorded: DataFrame) -> DataFrame:
    """As :func:`request_responses`, with answers recorded earlier: ``recorded`` has ``location`` and ``body``.

    A location without a recorded answer gets the error ``no answer``. Copies of an answer count once.
    """
    answers = recorded.groupBy("location").agg(F.max("body").alias("body"), F.lit(True).alias("answered"))
    found = pairs.select("lat", "long", "location").join(answers, "location", "left")
    return found.select("lat", "long", "body", F.when(F.col("answered").isNull(), F.lit(NO_ANSWER)).alias("error"))


def http_fetcher(url_template: str, timeout: float = 10.0, encoding: str = "utf-8") -> Callable[[str], str]:
    """A ``fetch`` that GETs ``url_template`` with ``{location}`` replaced by the URL-quoted location.

    The template carries everything else the service needs (output format,
    coordinate system, an access key the caller owns).
    """

    def fetch(location: str) -> str:
        url = url_template.format(location=urllib.parse.quote(location, safe=""))
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.read().decode(encoding, errors="replace")

    return fetch
