"""Traffic and funnel reports over the typed log, one function per report.

Every function takes a Spark session and the data folder holding the tables
(see :mod:`adlog.plans.tables`) and returns the report as a DataFrame. Reports
that also write somewhere take the target from their caller.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlog.functions.funnel_rules import METRICS
from adlog.functions.text import text
from adlog.operators import funnel as fn
from adlog.operators import regions
from adlog.plans import tables
from adlog.sources.log import read_log
from adlog.sources.sinks import read_json_by, shown_report, write_jdbc, write_json_by
from adlog.sources.workspace import fresh_folder

log_ = logging.getLogger(__name__)

REGION_KEYS = ["provincename", "cityname"]

# Session settings through which a caller can hand a database target to the
# report jobs registered without arguments.
JDBC_URL_SETTING = "spark.adlog.jdbc.url"
JDBC_TABLE_SETTING = "spark.adlog.jdbc.table"
JDBC_USER_SETTING = "spark.adlog.jdbc.user"
JDBC_PASSWORD_SETTING = "spark.adlog.jdbc.password"
JDBC_DRIVER_SETTING = "spark.adlog.jdbc.driver"


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (province, city)."""
    return regions.region_counts(tables.log(spark, data_dir))


def province_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct provinces in the log, the empty name counted."""
    log = tables.log(spark, data_dir)
    return log.agg(F.count_distinct(text("provincename")).cast("bigint").alias("n_provinces"))


def region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad funnel per (provincename, cityname), standard rules."""
    return fn.region_funnel(tables.log(spark, data_dir), "standard")


def region_funnel_branch_rules_job(spark: SparkSession, log_path: str, show_rows: int = 20) -> DataFrame:
    """Region funnel of the log at ``log_path`` under the first-match branch rules; prints the first rows."""
    return shown_report(fn.region_funnel(read_log(spark, log_path), "branch_rules"), show_rows)


def region_funnel_branch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel under the first-match branch rules."""
    return region_funnel_branch_rules_job(spark, tables.table_path(data_dir, tables.LOG))


def daily_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel per day of the request date as written."""
    return fn.daily_region_funnel(tables.log(spark, data_dir))


def funnel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel assembled from per-day slice reports by adding them up.

    The per-day reports are computed in one pass (one slice per day of the
    request date) and merged per region; the result equals the funnel of the
    whole log.
    """
    daily = fn.daily_region_funnel(tables.log(spark, data_dir))
    return fn.merge_funnels(daily, REGION_KEYS)


def funnel_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad funnel per mobile carrier name."""
    return fn.funnel(tables.log(spark, data_dir), ["ispname"])


def funnel_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad funnel per network type name."""
    return fn.funnel(tables.log(spark, data_dir), ["networkmannername"])


def funnel_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad funnel per client operating-system code."""
    return fn.funnel(tables.log(spark, data_dir), ["client"])


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad funnel per ad platform provider id."""
    return fn.funnel(tables.log(spark, data_dir), ["adplatformproviderid"])


def region_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per (province, city)."""
    return regions.region_user_counts(tables.log(spark, data_dir))


def region_user_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per (province, city), for large logs."""
    return regions.region_user_counts(tables.log(spark, data_dir), approx=True)


# Reports with a sink -------------------------------------------------------

JSON_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("pcCnt", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)


def region_counts_json_job(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Writes region counts as JSON lines, one folder per province and city, replacing ``out_path``.

    Returns the written report read back, empty names restored.
    """
    counts = regions.region_counts(read_log(spark, log_path)).withColumnRenamed("n", "pcCnt")
    write_json_by(counts, out_path, ["province", "city"], mode="overwrite")
    back = read_json_by(spark, out_path, JSON_COUNT_SCHEMA, ["province", "city"])
    return back.select("province", "city", "pcCnt")


def region_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts written as JSON lines partitioned by province and city, read back."""
    return region_counts_json_job(
        spark, tables.table_path(data_dir, tables.LOG), fresh_folder(spark, "region-counts-json")
    )


def jdbc_target(spark: SparkSession) -> tuple[str | None, str | None, dict[str, str]]:
    """The database target the caller put in the session settings, if any."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    table = spark.conf.get(JDBC_TABLE_SETTING, None)
    props = {}
    for key, setting in (("user", JDBC_USER_SETTING), ("password", JDBC_PASSWORD_SETTING), ("driver", JDBC_DRIVER_SETTING)):
        value = spark.conf.get(setting, None)
        if value:
            props[key] = value
    return url, table, props


def _has_target(url: str | None, table: str | None) -> bool:
    """Whether a database target is given; half a target is an error."""
    if bool(url) != bool(table):
        raise ValueError("a database target needs both a URL and a table")
    return bool(url)


def region_counts_jdbc_job(
    spark: SparkSession, log_path: str, url: str | None, table: str | None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Region counts as ``(provincename, cityname, ct)``, overwriting a database table when given one."""
    counts = regions.region_counts(read_log(spark, log_path)).select(
        F.col("province").alias("provincename"), F.col("city").alias("cityname"), F.col("n").alias("ct")
    )
    if _has_target(url, table):
        write_jdbc(counts, url, table, properties, mode="overwrite")
    else:
        log_.info("no database target given; region counts not written")
    return counts


def region_counts_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts, also written to the database table named in the session settings."""
    url, table, props = jdbc_target(spark)
    return region_counts_jdbc_job(spark, tables.table_path(data_dir, tables.LOG), url, table, props)


def region_funnel_sql_rules_job(
    spark: SparkSession, log_path: str, url: str | None, table: str | None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Region funnel in which spend repeats cost, overwriting a database table when given one."""
    report = fn.region_funnel(read_log(spark, log_path), "sql_rules").select(*REGION_KEYS, *METRICS)
    if _has_target(url, table):
        write_jdbc(report, url, table, properties, mode="overwrite")
    else:
        log_.info("no database target given; funnel not written")
    return report


def region_funnel_sql_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel under the SQL rules (spend equals cost), also written to a database table if one is set."""
    url, table, props = jdbc_target(spark)
    return region_funnel_sql_rules_job(spark, tables.table_path(data_dir, tables.LOG), url, table, props)
