"""Jobs that read raw log lines: ingest, quarantine and reports straight from text."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.operators import funnel as fn
from adlog.operators import regions
from adlog.plans import tables
from adlog.sources.deliveries import take_delivery
from adlog.sources.log import ingest, lines_to_log, read_lines, short_lines
from adlog.sources.sinks import write_text_by
from adlog.sources.workspace import check_absent, checkpoint, fresh_folder

log_ = logging.getLogger(__name__)


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log parsed from raw lines: width filter, verbatim strings, cleaned numbers."""
    return tables.parsed_lines(spark, data_dir)


def ingest_job(spark: SparkSession, lines_path: str, out_path: str, longitude_name: str = "long") -> DataFrame:
    """Writes the typed log parsed from raw lines to ``out_path`` (which must not exist)."""
    return ingest(spark, lines_path, out_path, longitude_name=longitude_name)


def take_delivery_job(spark: SparkSession, lines_path: str, store: str) -> DataFrame:
    """Adds a delivery of raw lines to the log kept by day at ``store``; lines sent before don't count again."""
    return take_delivery(lines_to_log(spark, lines_path), store)


def short_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with fewer than 85 fields, kept apart from the typed log."""
    return short_lines(tables.log_lines(spark, data_dir))


def quarantine_job(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Writes the incomplete lines to their own Parquet table at ``out_path``."""
    bad = short_lines(read_lines(spark, lines_path))
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def region_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (province, city) straight from raw lines; only two fields are materialised."""
    return regions.region_counts(tables.parsed_lines(spark, data_dir))


def region_funnel_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel straight from raw lines."""
    return fn.region_funnel(tables.parsed_lines(spark, data_dir))


@dataclass
class ProvinceFiles:
    """The per-province text report: its rows and how many provinces it covers."""

    rows: DataFrame
    n_provinces: int
    path: str


def province_files_job(
    spark: SparkSession, lines_path: str, out_path: str, sorted_by_count: bool = False
) -> ProvinceFiles:
    """Writes one text output per province of ``((province,city),n)`` lines.

    The counts (one row per region) are checkpointed once, then written,
    counted and returned from that table, so the log is scanned once. With
    ``sorted_by_count`` each province's lines are in ascending count order
    (ties by city) and ``pos`` gives each line's position.
    """
    check_absent(spark, out_path)
    counts = regions.with_region_lines(regions.region_counts(lines_to_log(spark, lines_path)))
    if sorted_by_count:
        counts = regions.with_positions(counts)
    counts = checkpoint(counts)
    write_text_by(counts, out_path, "province", "line", ["n", "city"] if sorted_by_count else None)
    n = regions.province_count(counts).first()["n_provinces"]
    log_.info("region counts written for %d provinces", n)
    return ProvinceFiles(counts, n, out_path)


def region_counts_province_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts from raw lines, written as one text output per province."""
    out = province_files_job(
        spark, tables.table_path(data_dir, tables.LOG_LINES), fresh_folder(spark, "province-files")
    )
    return out.rows.select("province", "city", "n", "line")


def region_counts_province_files_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the per-province text report, each province's lines in ascending count order."""
    out = province_files_job(
        spark,
        tables.table_path(data_dir, tables.LOG_LINES),
        fresh_folder(spark, "province-files"),
        sorted_by_count=True,
    )
    return out.rows.select("province", "city", "n", "line", "pos")


def read_province_file(spark: SparkSession, path: str, province: str) -> DataFrame:
    """The lines of one province's text output, in file order."""
    lines = spark.read.schema("value string, province string").text(path)
    own = F.col("province").isNull() if province == "" else F.col("province") == province
    return lines.where(own).select(F.col("value").alias("line"))
