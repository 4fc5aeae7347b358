"""From raw documents to training sequences: the cleaning stages in order, and a function that runs them all.

Each stage takes the session, the documents that the stage before kept, and the data folder, whose
tables ``labels`` and ``benchmark`` two of them need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.llm import quality
from adlog.llm.frames import stored, unused
from adlog.llm.latent_retrieval import without_leaks
from adlog.llm.near_duplicates import first_of_each_group
from adlog.llm.packing import pack
from adlog.llm.substring_dedup import remove_repeats

LEAST_QUALITY = 0.3


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is probably good, judged by boosted trees that learn from all labels; null texts count as empty."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = unused(docs, "quality_score")
    return quality.with_quality(docs, quality.fit(docs, labels), score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; null and empty texts all stay."""
    return first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; ``n_chars`` follows the text.

    Null texts become empty. Counts of the user's own that are named like those of the removal stay as they are.
    """
    rest = unused(docs, "own")
    own = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x not in ("doc_id", "text")), F.lit(0).alias("_"))
    cut = remove_repeats(docs.select("doc_id", "text", own.alias(rest)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    column = lambda x: F.col(x) if x in ("doc_id", "text") else n_chars if x == "n_chars" else F.col(f"{rest}.`{x}`").alias(x)
    return cut.select(*map(column, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or reworded; null and empty texts hold none."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents' token ids, dealt to training sequences."""
    return pack(docs)


STAGES = [
    ("quality", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
