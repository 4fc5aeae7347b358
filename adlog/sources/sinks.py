"""Writers for reports: partitioned JSON, JDBC, per-key text files and profile text.

Every writer works from the DataFrame's own partitions: nothing is collected to
the driver and no stage is forced into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlog.sources.workspace import checkpoint


def write_json_by(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """JSON lines in one folder per value of each ``by`` column, nested in that order.

    Rows are first hash-partitioned on ``by`` so each folder is written by one
    task, giving one file per folder without funnelling the report through one
    writer. ``overwrite`` replaces an existing output.
    """
    df.repartition(*by).write.mode(mode).partitionBy(*by).json(path)


def read_json_by(spark: SparkSession, path: str, schema: T.StructType, by: list[str]) -> DataFrame:
    """Reads :func:`write_json_by` output back, partition columns as strings.

    An empty string is written as the default partition folder and comes back
    as NULL; it is restored to ``''`` here.
    """
    df = spark.read.schema(schema).json(path)
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in by else F.col(c) for c in schema.fieldNames()]
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Writes a report to a database table, replacing its content by default.

    Connection settings and credentials come from the caller (``properties``
    typically holds ``user``, ``password`` and ``driver``); nothing is read
    from the job's own files.
    """
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def write_text_by(
    df: DataFrame,
    path: str,
    key: str,
    line: str = "line",
    order_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """One text output (folder) per value of ``key``, holding that key's lines.

    With ``order_by`` each key's lines are written in that order: rows are
    hash-partitioned on the key and sorted within partitions, so no global sort
    or single-task stage is needed. An empty key value is written as the
    default partition folder.
    """
    parts = df.select(key, line, *(order_by or [])).repartition(key)
    if order_by:
        parts = parts.sortWithinPartitions(key, *order_by)
    parts.select(key, line).write.mode(mode).partitionBy(key).text(path)


def region_line(province: Column, city: Column, n: Column) -> Column:
    """``((province,city),n)``, the text form of one region count."""
    return F.concat(F.lit("(("), province, F.lit(","), city, F.lit("),"), n.cast("string"), F.lit(")"))


def shown_report(report: DataFrame, rows: int = 20) -> DataFrame:
    """Prints the first ``rows`` of a report and returns it, computed once; with 0 rows nothing is printed."""
    if rows:
        report = checkpoint(report)
        report.show(rows, truncate=False)
    return report


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Plain text, one line per row; by default fails when ``path`` exists."""
    df.select(column).write.mode(mode).text(path)
