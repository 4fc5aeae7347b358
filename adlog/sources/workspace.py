"""Shared folders for intermediate tables, snapshots and stream checkpoints.

On a cluster these must live on storage every executor and the driver can see.
The folder is taken from the session's ``spark.checkpoint.dir`` setting (or the
context's checkpoint directory). When neither is set, a local session gets a folder
under its warehouse directory; on a cluster that is an error, since the
warehouse may be a disk that other machines don't see.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUBFOLDER = "adlog-work"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if the session has none."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that every executor can reach")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + SUBFOLDER
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def check_absent(spark: SparkSession, path: str) -> None:
    """Raises an error if ``path`` exists, so that a job fails before its work and not after it."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.

    For steps that store what they make, one after the other: their disk is that of the largest one, not of all.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class WorkTables:
    """Intermediate tables in the shared folder, each written once and read back.

    Later steps, and tasks repeated after a lost executor, start from the files. A join between
    stored tables shuffles both sides directly, which lets Spark split their hot keys.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._made: list[str] = []

    def store(self, df: DataFrame, most_files: int | None = None) -> DataFrame:
        """``df``, read from the files that this call writes, in ``most_files`` tasks at most."""
        path = fresh_folder(self._spark, self._purpose)
        (df.coalesce(most_files) if most_files else df).write.option("compression", "zstd").parquet(path)
        self._made.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self, keep: int = 1) -> None:
        """Deletes the tables stored here, but for the last ``keep``."""
        old, self._made = self._made[: len(self._made) - keep], self._made[len(self._made) - keep :]
        for name in old:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut, computed once.

    A reliable checkpoint runs one job to count the rows and a second one to
    write them; without a cache the second job recomputes the whole plan. The
    rows are therefore kept (memory, spilling to disk) for the length of the two
    jobs and released once the checkpoint files exist. A lost executor only
    loses cached blocks, which Spark recomputes from the still-intact lineage.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
