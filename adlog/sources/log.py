"""Reading the ad event log, raw or typed, and turning raw lines into the typed table.

Raw lines are split at every comma (quotes are ordinary characters, trailing
empty fields count). A line with fewer than 85 fields is incomplete: ingest
drops it, and :func:`short_lines` keeps it apart for inspection. Longer lines
keep their first 85 fields. Strings are stored verbatim; numbers are cleaned by
:mod:`adlog.functions.numbers`, so the typed table has no NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.functions.numbers import clean_double, clean_int
from adlog.functions.schema import (
    LOG_COLUMNS,
    LOG_FIELDS,
    LONGITUDE,
    LONGITUDE_ALIAS,
    N_LOG_FIELDS,
    log_schema,
)

FIELDS = "fields"
FIELD_SEPARATOR = ","


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log at ``path``, read with its fixed schema.

    Files written with position 22 named ``longitude`` are read under that name
    and renamed to ``long``; only the footer is inspected to decide.
    """
    names = set(spark.read.parquet(path).columns)
    if LONGITUDE not in names and LONGITUDE_ALIAS in names:
        return (
            spark.read.schema(log_schema(LONGITUDE_ALIAS))
            .parquet(path)
            .withColumnRenamed(LONGITUDE_ALIAS, LONGITUDE)
        )
    return spark.read.schema(log_schema()).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw lines ``(line_no, value)`` stored as Parquet."""
    return spark.read.parquet(path).select("line_no", "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from plain text files, as ``(value)``. Only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def split_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``fields``: the line split at every comma, trailing empty fields kept."""
    return lines.withColumn(FIELDS, F.split(F.col(value), FIELD_SEPARATOR, -1))


def complete_records(raw: DataFrame, value: str = "value") -> DataFrame:
    """Keeps lines with at least 85 fields.

    Separators are counted in the line itself: a filter on the split fields would be moved below
    the split, and every line would be split twice.
    """
    line = F.col(value)
    separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(FIELD_SEPARATOR), F.lit("")))
    return raw.where(separators >= N_LOG_FIELDS - 1)


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops: ``(line_no, value, n_fields)`` for those under 85 fields."""
    n_fields = F.size(F.split(F.col("value"), FIELD_SEPARATOR, -1))
    return (
        lines.select("line_no", "value", n_fields.cast("int").alias("n_fields"))
        .where(F.col("n_fields") < N_LOG_FIELDS)
    )


def _typed_field(position: int, kind: str) -> Column:
    raw = F.get(F.col(FIELDS), position)
    if kind == "int":
        return clean_int(raw)
    if kind == "double":
        return clean_double(raw)
    return F.coalesce(raw, F.lit(""))


def parse_log(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed log rows from split lines: filter to complete records, then name and type.

    ``keep`` lists extra columns of ``raw`` to carry along (for example
    ``line_no``). Only the fields a later step uses are computed, because
    Catalyst prunes the unused projections.
    """
    typed = [_typed_field(i, kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)]
    return complete_records(raw).select(*(keep or []), *typed)


def lines_to_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log parsed straight from a Parquet table of raw lines."""
    return parse_log(split_fields(read_lines(spark, path)))


def ingest(
    spark: SparkSession,
    src: str,
    dst: str,
    longitude_name: str = LONGITUDE,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    src_format: str = "parquet",
) -> DataFrame:
    """Raw lines at ``src`` to a typed Parquet log at ``dst``.

    ``src_format`` is ``parquet`` for a table of ``(line_no, value)`` or
    ``text`` for plain text files. Fails when ``dst`` exists unless another
    ``mode`` is given. ``longitude_name`` writes position 22 under another name
    for consumers that expect it. ``partition_by`` optionally lays the output
    out by columns such as the province, so that later reports can prune
    partitions.
    """
    lines = read_lines(spark, src) if src_format == "parquet" else read_text_lines(spark, src)
    log = parse_log(split_fields(lines))
    if longitude_name != LONGITUDE:
        log = log.withColumnRenamed(LONGITUDE, longitude_name)
    writer = log.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dst)
    return spark.read.parquet(dst)


__all__ = [
    "LOG_COLUMNS",
    "complete_records",
    "ingest",
    "lines_to_log",
    "parse_log",
    "read_lines",
    "read_log",
    "read_text_lines",
    "short_lines",
    "split_fields",
]
