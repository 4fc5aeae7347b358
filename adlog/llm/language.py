"""Naming the language of a text with error-correcting output codes.

Each language has a codeword of bits. For every bit, a linear classifier over the text's letter
triples predicts it, and the language whose codeword fits the predictions best is chosen, with
each bit weighted by how well its classifier knows that language. So one weak classifier does
not decide alone, and a text that fits two codewords about equally is flagged.

Training takes a sample by a hash of the ids: of each language ``ROWS_PER_LANGUAGE`` at most, and
``MOST_ROWS`` of all, shared evenly, so that many languages need no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlog.llm.frames import with_text_columns
from adlog.llm.text import slices, text_bytes, text_sums

ROWS_PER_LANGUAGE = 500
MOST_ROWS = 4000
KINDS = 4096
RIDGE = 0.01
CLEAR = 0.2
UNKNOWN = "und"

# Letters A-Z read as a-z; every other ASCII byte reads as a blank.
_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


class Codes(NamedTuple):
    """Languages with their codewords (-1 and 1), classifiers by letter triple and bit, and weights."""

    languages: list[str]
    words: np.ndarray
    triples: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """A codeword for each of ``count`` languages, no bit the same for all.

    Up to five languages get every such split of them; more get the random words, of
    several drawn, whose two closest are furthest apart.
    """
    if count <= 1:
        return np.ones((count, 1))
    if count <= 5:
        return np.array([[1, *rest] for rest in product((1, -1), repeat=count - 1)][1:]).T
    draw, best, apart = np.random.default_rng(5), None, -1
    for _ in range(50):
        words = draw.choice([-1, 1], (count, 10 + 5 * int(np.ceil(np.log2(count)))))
        least = ((words.shape[1] - words @ words.T) / 2 + np.eye(count) * words.shape[1]).min()
        if least > apart:
            best, apart = words, least
    return best[:, np.abs(best.sum(0)) < count]


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The kind of letter triple that ends at each byte, and where each text's begin."""
    data, offsets = text_bytes(texts)
    folded = _FOLDED[data]
    before = np.concatenate((np.full(2, 32, np.uint32), folded))
    second, last = before[:-2].copy(), before[1:-1].copy()
    # Blanks stand before a text, whatever its neighbour in the batch ends with.
    start = offsets[:-1][offsets[:-1] < len(data)]
    second[start] = last[start] = 32
    second[start[start + 1 < len(data)] + 1] = 32
    code = (second * np.uint32(2654435761) + last) * np.uint32(2246822519) + folded
    return (code * np.uint32(3266489917) >> np.uint32(32 - KINDS.bit_length() + 1)).astype(np.int64), offsets


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kind, offsets = _triples(batch.column("text"))
        rows = [np.bincount(kind[a:b], minlength=KINDS) / max(1, b - a) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "shares": pa.array(rows, pa.list_(pa.float32()))})


def fit(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> Codes:
    """Learns the languages of ``docs`` (``doc_id``, ``text``, ``lang``); rows without text or language are left out."""
    known = docs.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    rows = max(1, min(rows, MOST_ROWS // max(1, known.select("lang").distinct().count())))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows)
    chosen = known.select("doc_id", "text").join(F.broadcast(ids.select("doc_id", F.col("lang").alias("label")).distinct()), "doc_id")
    table = chosen.select("text", "label").mapInArrow(_shares, "label string, shares array<float>").toArrow()
    languages = sorted(table.column("label").unique().to_pylist())
    words = codewords(len(languages)).astype(np.float64)
    if len(languages) < 2:
        return Codes(languages, words, np.zeros((KINDS, words.shape[1])), np.ones_like(words))
    shares = table.column("shares").combine_chunks().flatten().to_numpy().reshape(-1, KINDS).astype(np.float64)
    own = np.searchsorted(languages, table.column("label").to_numpy(zero_copy_only=False).astype(str))
    inner = shares @ shares.T
    inner[np.diag_indices(len(inner))] += RIDGE * inner.trace() / len(inner)
    triples = shares.T @ np.linalg.solve(inner, words[own])
    right = ((shares @ triples) * words[own] > 0).astype(np.float64)
    weights = np.array([right[own == i].mean(0) for i in range(len(languages))]) + 1e-6
    return Codes(languages, words, triples.astype(np.float32), weights / weights.sum(1, keepdims=True))


def _decoded(codes: Codes, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of predicted bits the best language, its share among all, and the lead on the next."""
    loss = np.einsum("cb,rcb->rc", codes.weights, np.exp(-2 * predicted[:, None] * codes.words))
    fit_ = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    share = fit_ / fit_.sum(1, keepdims=True)
    top = np.sort(share, 1)
    return share.argmax(1), top[:, -1], top[:, -1] - (top[:, -2] if top.shape[1] > 1 else 0)


def with_language(docs: DataFrame, codes: Codes) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, in place of columns of these names.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if no
    language was learned.
    """

    def named(texts: pa.Array) -> list[pa.Array]:
        if not codes.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), pa.array(np.zeros(len(texts), bool))]
        kind, offsets = _triples(texts)
        size = np.maximum(np.diff(offsets), 1)
        predicted = np.stack([text_sums(bit[kind], offsets) / size for bit in np.ascontiguousarray(codes.triples.T)], 1)
        best, share, lead = _decoded(codes, predicted)
        return [pa.array(np.array(codes.languages, object)[best], pa.string()), pa.array(share), pa.array(lead < CLEAR)]

    found = with_text_columns(docs, named, {"lang_pred": "string", "score": "double", "ambiguous": "boolean"})
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letter, F.col("score")).otherwise(0.0),
        "ambiguous": letter & F.col("ambiguous"),
    })
