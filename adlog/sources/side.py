"""Side tables of the profile job: stop words and saved reverse-geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Stop words ``(word)``: exact, case-sensitive and untrimmed, duplicates removed."""
    return spark.read.parquet(path).select("word").where("word IS NOT NULL").distinct()


def read_stopwords_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from plain text files, one per line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word")).distinct()


def read_geo_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved geocoder responses ``(lat, long, body)``, coordinates exactly as in the log."""
    return spark.read.parquet(path).select("lat", "long", "body")
