"""Telling good text from bad by statistics of the whole document.

Boosted trees judge about twenty figures of a text: its length, its letters, signs and digits,
how its words and lines repeat. The figures are computed for a slice of texts at once. Training
needs few rows, so it takes a sample of the labelled ones (``TRAINING_ROWS`` at most, picked by
a hash of their ids); every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.llm import boosted_trees
from adlog.llm.boosted_trees import Trees
from adlog.llm.frames import spread_sample, with_text_columns
from adlog.llm.text import mix, owners, slices, text_bytes, text_sums, word_codes, words

TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_UPPER, _LOWER, _DIGIT = ((_BYTES >= a) & (_BYTES <= b) for a, b in ((65, 90), (97, 122), (48, 57)))
_STOP = np.isin(_BYTES, list(b".,"))
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _STOP)
_FOREIGN = _BYTES >= 128


def _repeats(owner: np.ndarray, codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different codes it has, and how often its most frequent one occurs."""
    if not len(codes):
        return np.zeros(texts), np.zeros(texts)
    keys = np.sort(owner.astype(np.uint64) << np.uint64(48) | codes >> np.uint64(16))
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    text = (keys[starts] >> np.uint64(48)).astype(np.int64)
    most = np.zeros(texts)
    np.maximum.at(most, text, np.diff(np.append(starts, len(keys))))
    return np.bincount(text, minlength=texts), most


def text_figures(texts: pa.Array) -> np.ndarray:
    """One row of figures per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    found = words(texts)
    codes, owner, n = word_codes(found), owners(found), len(texts)
    length = (found.end - found.start).astype(np.float64)
    size, count = np.diff(offsets), found.counts
    per_byte = lambda kind: text_sums(kind[data], offsets) / np.maximum(size, 1)
    per_word = lambda values: text_sums(values, found.first) / np.maximum(count, 1)
    same_text = owner[1:] == owner[:-1]
    again = np.concatenate((np.zeros(min(1, len(codes)), bool), same_text & (codes[1:] == codes[:-1])))
    kinds, most = _repeats(owner, codes, n)
    pairs, most_pairs = _repeats(owner[1:][same_text], mix(codes[:-1] + codes[1:] * np.uint64(3))[same_text], n)
    signed = _SIGN[data[found.end - 1]] if len(codes) else np.zeros(0, bool)
    alone = signed & (length == 1)
    mean = per_word(length)
    return np.stack([
        np.log1p(size), np.log1p(count), mean, np.sqrt(np.maximum(0, per_word(length**2) - mean**2)),
        *(per_byte(kind) for kind in (_UPPER, _DIGIT, _STOP, _SIGN, _FOREIGN, _BYTES == 10)),
        per_word(signed), per_word(alone), per_word(again), per_word(length > 25), per_word(length < 4),
        kinds / np.maximum(count, 1), most / np.maximum(count, 1), np.log1p(most),
        pairs / np.maximum(count, 1), most_pairs / np.maximum(count, 1),
    ], 1)


def _figure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_figures(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "figures": pa.array(list(rows), pa.list_(pa.float64()))})


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees learned from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of these documents.

    Null labels are left out. Without labels of both kinds all texts get the same score.
    """
    sample = spread_sample(labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)), rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    table = known.select("text", "label").mapInArrow(_figure_rows, "label int, figures array<double>").limit(rows).toArrow()
    figures = np.array(table.column("figures").to_pylist()).reshape(table.num_rows, -1 if table.num_rows else 1)
    return boosted_trees.fit(figures, table.column("label").to_numpy().astype(np.float64))


def with_quality(docs: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, as the last column.

    A column of the same name is replaced. Null texts are scored as empty ones.
    """
    return with_text_columns(docs, lambda texts: [pa.array(trees.scores(text_figures(texts)))], {name: "double"})
