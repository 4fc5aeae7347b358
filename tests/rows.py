"""Helpers that build small logs row by row for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlog.functions.schema import LOG_FIELDS, LOG_SCHEMA


def blank_row(**values) -> dict:
    """A log row with every string empty and every number zero, then the given values."""
    row = {name: ("" if kind == "string" else 0 if kind == "int" else 0.0) for name, kind in LOG_FIELDS}
    unknown = set(values) - set(row)
    if unknown:
        raise KeyError(f"not log columns: {sorted(unknown)}")
    row.update(values)
    return row


def log_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[name] for name, _ in LOG_FIELDS) for r in rows], LOG_SCHEMA)


def raw_line(row: dict) -> str:
    """The row written as a raw log line: fields joined by commas."""
    out = []
    for name, kind in LOG_FIELDS:
        v = row[name]
        if kind == "double" and float(v).is_integer():
            v = int(v)
        out.append(str(v))
    return ",".join(out)
