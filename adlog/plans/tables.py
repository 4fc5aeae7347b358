"""Where the jobs find their input tables inside a data folder.

A data folder holds one Parquet table per name: ``bid_log`` (typed events),
``bid_log_lines`` (raw lines), ``app_lines`` and ``app_update_lines``
(dictionary files as lines), ``stop_words``, ``geo_responses`` and ``geo_service``
(recorded answers of the geocoding service, by request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlog.operators.geo import areas_from_responses
from adlog.sources.dictionary import read_apps
from adlog.sources.log import lines_to_log, read_lines, read_log
from adlog.sources.side import read_geo_responses, read_stopwords

LOG = "bid_log"
LOG_LINES = "bid_log_lines"
APP_LINES = "app_lines"
APP_UPDATE_LINES = "app_update_lines"
STOP_WORDS = "stop_words"
GEO_RESPONSES = "geo_responses"
GEO_SERVICE = "geo_service"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, LOG))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, LOG_LINES))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_to_log(spark, table_path(data_dir, LOG_LINES))


def apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_apps(spark, table_path(data_dir, APP_LINES))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stopwords(spark, table_path(data_dir, STOP_WORDS))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_geo_responses(spark, table_path(data_dir, GEO_RESPONSES))


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas_from_responses(responses(spark, data_dir))
