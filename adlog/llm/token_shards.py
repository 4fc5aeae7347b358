"""Token files: every text's ids, in order of doc_id, as one wavelet matrix per shard.

A file of shards is a Parquet table with a row per shard:

- ``part``, ``first``: where the shard stands: the part of the doc_id range that one task wrote,
  and the ids that this part holds before the shard;
- ``doc_ids``, ``sizes``: its documents, and how many ids each has, the end id included;
- ``matrix``: the packed bit planes of :class:`~adlog.llm.wavelet.WaveletMatrix`.

A shard holds whole documents, and ends once it has ``SHARD_IDS`` ids. So a task's memory follows
the shard, or one long text, and readers can fetch, count and find ids without unpacking a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.llm.frames import NO_ID, id_or_sentinel
from adlog.llm.tokens import encoded_slices, vocabulary_text
from adlog.llm.wavelet import WaveletMatrix

SHARD_IDS = 1 << 20

SHARD = "part int, first long, n_ids long, doc_ids array<long>, sizes array<long>, matrix binary"


def _shards(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = 0, 0
        docs, sizes, held = [], [], []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": np.concatenate(docs), "sizes": np.concatenate(sizes), "matrix": WaveletMatrix.of(ids).to_bytes()}
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch, ids, starts in encoded_slices(batches, vocabulary):
            doc_ids = batch.column("id").to_numpy()
            part = batch.column("part")[0].as_py()
            at, room = 0, SHARD_IDS - sum(map(len, held))
            while at < len(doc_ids):
                to = min(int(np.searchsorted(starts, starts[at] + room)), len(doc_ids))
                docs.append(doc_ids[at:to])
                sizes.append(np.diff(starts[at : to + 1]))
                held.append(ids[starts[at] : starts[to]])
                room -= starts[to] - starts[at]
                at = to
                if room <= 0:
                    yield shard()
                    first += sum(map(len, held))
                    docs, sizes, held, room = [], [], [], SHARD_IDS
        if docs:
            yield shard()

    return of


def write_token_shards(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Writes the ids of every text of ``docs`` to ``path``, in order of doc_id.

    ``vocabulary`` is the path of a tokenizer file, read on the driver. Null and empty texts have
    the end id alone. A null doc_id comes first; rows that share a doc_id follow one another, in
    order of a hash of their texts. Rows are dealt out by sampled ranges of doc_id and that hash,
    and by their place in the table where both agree, so no id fills a task alone.
    """
    texts = docs.select(id_or_sentinel().alias("id"), "text").withColumns({"tie": F.xxhash64("text"), "place": F.monotonically_increasing_id()})
    order = ["id", "tie", "place"]
    sorted_ = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = sorted_.select("id", "text", F.spark_partition_id().alias("part"))
    rows.mapInArrow(_shards(vocabulary_text(vocabulary)), SHARD).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {x: batch.column(x)[i] for x in ("start", "n_ids", "doc_ids", "sizes", "matrix")}
            ids = WaveletMatrix.from_bytes(row["matrix"].as_buffer(), row["n_ids"].as_py()).ids().astype("<u4")
            sizes = row["sizes"].values.to_numpy()
            ends = np.cumsum(sizes)
            offsets = np.concatenate(([0], ends * 4)).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(row["start"].as_py() + ends - sizes), pa.array(sizes), packed], ["id", "start", "n_tokens", "ids"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its own as little-endian
    unsigned 32-bit numbers. Only one total per part passes through the driver.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    totals, before = [], 0
    for part, total in sorted(shards.groupBy("part").agg(F.sum("n_ids")).collect()):
        totals.append((part, before))
        before += total
    starts = spark.createDataFrame(totals, "part int, before long")
    placed = shards.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first"))
    rows = placed.select("start", "n_ids", "doc_ids", "sizes", "matrix").mapInArrow(_documents, "id long, start long, n_tokens long, ids binary")
    return rows.select(F.when(F.col("id") != F.lit(NO_ID), F.col("id")).alias("doc_id"), "start", "n_tokens", "ids")
