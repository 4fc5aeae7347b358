"""App dictionary jobs and app-level reports, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlog.operators import apps as ops
from adlog.operators.similar_apps import similar_apps as find_similar_apps
from adlog.plans import tables
from adlog.sources.dictionary import publish_apps, read_apps, read_snapshot, update_snapshot
from adlog.sources.log import lines_to_log, read_log
from adlog.sources.sinks import shown_report
from adlog.sources.workspace import fresh_folder

REQUEST_COLUMNS = ["appname", "raw_requests", "valid_requests", "ad_requests"]


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary file, the last line winning."""
    return tables.apps(spark, data_dir)


def publish_app_dictionary_job(
    spark: SparkSession, current_lines: str, update_lines: str, snapshot: str
) -> DataFrame:
    """Upserts an update batch into the dictionary and writes it as a new snapshot at ``snapshot``."""
    return publish_apps(spark, current_lines, update_lines, snapshot)


def publish_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary after upserting the update lines, written as a new snapshot."""
    return publish_app_dictionary_job(
        spark,
        tables.table_path(data_dir, tables.APP_LINES),
        tables.table_path(data_dir, tables.APP_UPDATE_LINES),
        fresh_folder(spark, "app-dictionary"),
    )


def app_names_from_log_job(spark: SparkSession, log_path: str, current: str, snapshot: str) -> DataFrame:
    """Adds the names that the log gives to nameless ids to the dictionary at ``current``, as a new snapshot."""
    names = ops.names_in_log(read_log(spark, log_path), read_snapshot(spark, current))
    return update_snapshot(spark, current, names, snapshot).withColumnRenamed("updated", "from_log")


def app_names_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published dictionary, updated a second time with names that the log itself carries."""
    current = fresh_folder(spark, "app-dictionary")
    publish_app_dictionary_job(
        spark, tables.table_path(data_dir, tables.APP_LINES), tables.table_path(data_dir, tables.APP_UPDATE_LINES), current
    )
    return app_names_from_log_job(spark, tables.table_path(data_dir, tables.LOG), current, fresh_folder(spark, "app-dictionary"))


def app_name_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (appid, appname) of the log with its filled name and event count."""
    return ops.app_name_fill(tables.log(spark, data_dir), tables.apps(spark, data_dir))


def unmapped_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids of the log missing from the dictionary, with their traffic."""
    return ops.unmapped_app_ids(tables.log(spark, data_dir), tables.apps(spark, data_dir))


def app_request_funnel_job(
    spark: SparkSession, lines_path: str, dictionary_path: str, fill: bool = True, show_rows: int = 20
) -> DataFrame:
    """Request counts per app name from raw log lines, names filled from the dictionary file; prints the first rows."""
    report = ops.app_request_funnel(
        lines_to_log(spark, lines_path), read_apps(spark, dictionary_path), fill=fill
    ).select(*REQUEST_COLUMNS)
    return shown_report(report, show_rows)


def app_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts per app name from raw log lines, missing names filled from the dictionary."""
    return app_request_funnel_job(
        spark, tables.table_path(data_dir, tables.LOG_LINES), tables.table_path(data_dir, tables.APP_LINES)
    )


def app_request_funnel_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`app_request_funnel`, but nameless apps stay in one ``''`` group."""
    return app_request_funnel_job(
        spark,
        tables.table_path(data_dir, tables.LOG_LINES),
        tables.table_path(data_dir, tables.APP_LINES),
        fill=False,
    )


def app_request_funnel_stored_job(
    spark: SparkSession, lines_path: str, snapshot: str, show_rows: int = 20
) -> DataFrame:
    """Request counts per app name, missing names looked up in a published dictionary snapshot; prints the first rows."""
    report = ops.app_request_funnel(lines_to_log(spark, lines_path), read_snapshot(spark, snapshot)).select(
        *REQUEST_COLUMNS
    )
    return shown_report(report, show_rows)


def app_request_funnel_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts per app name, missing names taken from the published dictionary snapshot."""
    snapshot = fresh_folder(spark, "app-dictionary")
    publish_app_dictionary_job(
        spark,
        tables.table_path(data_dir, tables.APP_LINES),
        tables.table_path(data_dir, tables.APP_UPDATE_LINES),
        snapshot,
    )
    return app_request_funnel_stored_job(spark, tables.table_path(data_dir, tables.LOG_LINES), snapshot)


def app_funnel_job(spark: SparkSession, log_path: str, dictionary_path: str) -> DataFrame:
    """Full funnel per app name, missing names filled from the dictionary file."""
    return ops.app_funnel(read_log(spark, log_path), read_apps(spark, dictionary_path))


def app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ad funnel per app name, missing names filled from the dictionary."""
    return app_funnel_job(
        spark, tables.table_path(data_dir, tables.LOG), tables.table_path(data_dir, tables.APP_LINES)
    )


def app_user_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per app id."""
    return ops.app_user_counts(tables.log(spark, data_dir), approx=True)


def similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each app the ten apps whose users overlap most with its own."""
    return find_similar_apps(tables.log(spark, data_dir))
