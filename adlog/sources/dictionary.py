"""The app dictionary: ``appid:appname`` lines, and the published (upserted) snapshot.

A line without a colon is ignored. The id is the text before the first colon
and the name the text between the first and the second colon (to the end when
there is no second colon), both verbatim. When an id occurs on several lines
the one with the highest line number wins. Publishing upserts an update batch
into the current dictionary and writes the result as a new Parquet snapshot,
leaving the current one untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APPID = "appid"
APPNAME = "appname"
SEPARATOR = ":"


def parse_app_lines(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """``(appid, appname, line_no)`` for every dictionary line that has a colon."""
    value = F.col("value")
    rest = F.substring_index(F.expr("substr(value, instr(value, ':') + 1)"), SEPARATOR, 1)
    return lines.where(F.instr(value, SEPARATOR) > 0).select(
        F.substring_index(value, SEPARATOR, 1).alias(APPID),
        rest.alias(APPNAME),
        F.col(order).alias("line_no"),
    )


def latest_names(entries: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per app id: the name on its highest-ordered line."""
    return entries.groupBy(APPID).agg(F.max_by(APPNAME, order).alias(APPNAME))


def app_dictionary(lines: DataFrame) -> DataFrame:
    """``(appid, appname)``, unique on ``appid``, from a table of dictionary lines."""
    return latest_names(parse_app_lines(lines))


def read_apps(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary from a Parquet table of ``(line_no, value)`` lines."""
    return app_dictionary(spark.read.parquet(path).select("line_no", "value"))


def read_apps_text(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary from plain text files, in which later lines win.

    Spark reads a large file in several pieces at once. A line's place is therefore its file, where its
    piece begins, and its turn within the piece; files follow each other by name.
    """
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("turn"))
    return app_dictionary(spark.read.option("lineSep", "\n").text(path).select("value", place.alias("line_no")))


def upsert_apps(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Every id of either side: the update's name where the update has the id, else the current one.

    Both inputs must be unique on ``appid``. Written as a full outer join on the
    key so that one shuffle (or a broadcast of the small update) suffices.
    """
    c = current.select(F.col(APPID), F.col(APPNAME).alias("current_name"))
    u = updates.select(F.col(APPID), F.col(APPNAME).alias("update_name"), F.lit(True).alias("updated"))
    return c.join(u, APPID, "full_outer").select(
        APPID,
        F.when(F.col("updated"), F.col("update_name")).otherwise(F.col("current_name")).alias(APPNAME),
    )


def publish_apps(
    spark: SparkSession, current_lines: str, update_lines: str, snapshot: str
) -> DataFrame:
    """Upserts the update batch into the current dictionary and writes a new snapshot.

    The snapshot path must not exist: a published snapshot is never rewritten in
    place, so readers of an older one are unaffected.
    """
    merged = upsert_apps(read_apps(spark, current_lines), read_apps(spark, update_lines))
    merged.write.mode("errorifexists").parquet(snapshot)
    return read_snapshot(spark, snapshot)


def update_snapshot(spark: SparkSession, current: str, updates: DataFrame, snapshot: str) -> DataFrame:
    """Upserts ``updates`` (unique on ``appid``) into the snapshot at ``current`` and writes the result at ``snapshot``.

    The column ``updated`` tells which names are new. The current snapshot stays as it is.
    """
    new = updates.select(APPID, F.lit(True).alias("updated"))
    merged = upsert_apps(read_snapshot(spark, current), updates).join(new, APPID, "left")
    merged.select(APPID, APPNAME, F.coalesce("updated", F.lit(False)).alias("updated")).write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A published dictionary snapshot ``(appid, appname)``."""
    return spark.read.schema("appid string, appname string").parquet(path)
