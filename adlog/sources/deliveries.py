"""A typed log kept by day, which takes deliveries that repeat or overlap earlier ones.

The log holds every distinct row as often as the one delivery that holds it most often. So rows that are
sent again don't count twice, late rows still count, and equal rows within one delivery all stay.

Taking a delivery only adds files: stored ones are never rewritten, and only the days that it brings are
compared with it. If it breaks off, take it again: what is missing is added. Take one delivery at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlog.functions.identity import row_digest
from adlog.functions.schema import LOG_COLUMNS, LOG_SCHEMA
from adlog.functions.text import first_chars, text
from adlog.sources.workspace import WorkTables, exists

FOLDER = "day_folder"
UNDATED = "undated"
STORED_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField(FOLDER, T.StringType())])
# Copies of one row that are written together. More of them are dealt out first.
COPIES_AT_ONCE = 100


def written_day() -> Column:
    """The first ten characters of the request date, whatever they are."""
    return first_chars(text("requestdate"), 10)


def day_folder() -> Column:
    """The day, or one common folder for rows whose date has another form. So dirty dates make no folders."""
    return F.when(written_day().rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), written_day()).otherwise(F.lit(UNDATED))


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The log at ``store`` with its column ``day_folder``, by which Spark can skip days; empty before any delivery."""
    if not exists(spark, store):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(store)


def take_delivery(rows: DataFrame, store: str) -> DataFrame:
    """Adds the typed ``rows`` to the log at ``store`` and tells what that changed.

    Returns one row per day of the log: ``(day, stored, delivered, added, total)``, with the rows stored
    before, the rows delivered, those of them that were added, and the rows stored now.
    """
    spark = rows.sparkSession
    work = WorkTables(spark, "delivery")
    held = read_deliveries(spark, store)
    before = work.store(held.groupBy(written_day().alias("day")).agg(F.count(F.lit(1)).alias("stored")))
    folders = [r[0] for r in rows.select(day_folder()).distinct().collect()]

    copies = held.where(F.col(FOLDER).isin(folders)).groupBy(row_digest(LOG_COLUMNS).alias("digest"))
    sent = rows.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("sent"))
    compared = sent.withColumn("digest", row_digest(LOG_COLUMNS)).join(copies.agg(F.count(F.lit(1)).alias("held")), "digest", "left")
    new = F.greatest(F.col("sent") - F.coalesce("held", F.lit(0)), F.lit(0))
    compared = work.store(compared.select(*LOG_COLUMNS, day_folder().alias(FOLDER), "sent", new.alias("new")))

    parts = F.sequence(F.lit(0), F.floor((F.col("new") - 1) / COPIES_AT_ONCE))
    dealt = compared.where("new > 0").withColumn("part", F.explode(parts)).hint("rebalance", FOLDER)
    in_part = F.least(F.lit(COPIES_AT_ONCE), F.col("new") - F.col("part") * COPIES_AT_ONCE).cast("int")
    added = dealt.withColumn("copy", F.explode(F.array_repeat(F.lit(0), in_part))).select(*LOG_COLUMNS, FOLDER)
    added.write.mode("append").partitionBy(FOLDER).parquet(store)

    taken = compared.groupBy(written_day().alias("day")).agg(F.sum("sent").alias("delivered"), F.sum("new").alias("added"))
    counts = before.join(taken, "day", "full_outer").na.fill(0, ["stored", "delivered", "added"])
    return counts.select("day", "stored", "delivered", "added", (F.col("stored") + F.col("added")).alias("total"))
