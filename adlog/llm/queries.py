"""The operators with production settings, each over its whole table.

Every function takes the session and a data folder and returns one row per document,
vector, conversation or sequence piece. Texts come back as counts and digests, so that
results of two runs, or of two versions, can be compared without storing the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.llm import language, quality, toxicity
from adlog.llm.chat import read_turns, reply_examples, unescape, with_context
from adlog.llm.frames import fold
from adlog.llm.impact_index import highest_products
from adlog.llm.latent_retrieval import with_leaks
from adlog.llm.near_duplicates import near_duplicate_groups
from adlog.llm.packing import pack
from adlog.llm.phrases import collocations
from adlog.llm.substring_dedup import remove_repeats
from adlog.llm.token_shards import read_token_shards, write_token_shards
from adlog.llm.vantage_points import nearest
from adlog.sources.workspace import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal leaves of every document: words before, words removed, digest of the rest."""
    kept = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words, and whether it is the one to keep."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the token files written here."""
    path = fresh_folder(spark, "token-shards")
    write_token_shards(_table(spark, data_dir, "documents"), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 ids, each with a checksum of its ids."""
    pieces = pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = _table(spark, data_dir, "documents")
    codes = language.fit(docs.where(fold(5) != 0))
    found = language.with_language(docs.select("doc_id", "text"), codes)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones; good from 0.3 on."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(fold(5) != 0)
    scored = quality.with_quality(docs, quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones; toxic from 0.7 on."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(fold(3) != 1)
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words go together most, over all documents."""
    return collocations(_table(spark, data_dir, "documents"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth one, among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return highest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What the whole examples of every conversation hold, read back from their text and loss spans.

    The turns are those of the last example, which has all of them; ``formatted_chars`` counts every example.
    """
    spans = F.struct("example", F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")).alias("reply"))
    rows = with_context(reply_examples(conversations)).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(spans)).alias("rows"), F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars")
    )
    replies = F.array_join(F.transform("rows.reply", unescape), "")
    read = rows.select("conv_id", "formatted_chars", read_turns(F.col("text")).alias("turns"), replies.alias("replies"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, copied or reworded, and how much of it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, _table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share")
