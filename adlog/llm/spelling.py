"""Grouping the spelling variants of a corpus's words: which frequent word a rare one probably stands for.

Two words are near if one edit (a character inserted, deleted or replaced) turns one into the other.
To find them, letters are reduced to ``SYMBOLS`` symbols. Every word is sent to all reduced words
within one edit of its own reduced word, and meets the words whose reduced word is there. An edit
of the words is an edit of the reduced words or none at all, so no pair is lost; pairs that met
by chance fall away when the words themselves are compared. Few symbols keep the lists of edits short, and enough of them
keep unlike words apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.llm.frames import code_filter, may_have, stored
from adlog.llm.text import mix
from adlog.sources.workspace import WorkTables

# Runs of Latin letters; À-ÿ also takes in the two signs × and ÷.
LETTERS = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
LEAST_LENGTH = 6
LEAST_COUNT = 5
LEAST_RATIO = 5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of letters in the texts, A-Z in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _edits(symbols: np.ndarray) -> np.ndarray:
    """Hashes of the word with these symbols and of all words within one edit, each once, its own first.

    A word's hash is the sum of its symbols (from 1), each times a power for its place from the end.
    """
    size = len(symbols)
    power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, _BASE))), dtype=np.uint64)
    place = power[:size][::-1]
    zero = np.zeros(1, np.uint64)
    head = np.concatenate((zero, np.cumsum(symbols * place, dtype=np.uint64)))  # symbols before each place, as they stand
    tail = head[-1] - head  # symbols from each place on
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = head[:-1] * _INVERSE + tail[1:]
    replaced = (head[:-1] + tail[1:])[:, None] + place[:, None] * every
    inserted = (head * _BASE + tail)[:, None] + power[::-1, None] * every
    around = np.unique(np.concatenate((deleted, replaced.ravel(), inserted.ravel())))
    return mix(np.concatenate((head[-1:], around[around != head[-1]])))


def _symbols(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the hash of each word's reduced word."""
    for batch in batches:
        codes = [int(_edits(_symbols(w))[0].view(np.int64)) for w in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int64())], [*batch.schema.names, "code"])


def _around(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each word id the hashes of the reduced words within one edit, but for those that no word has."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                lists = [_edits(_symbols(w)) for w in part.column("word").to_pylist()]
                ids, codes = np.repeat(part.column("id").to_numpy(), [len(x) for x in lists]), np.concatenate(lists)
                met = may_have(known, codes)
                yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(codes[met].view(np.int64))], ["id", "code"])

    return of


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs, in both directions, of ``words`` (``word``, ``n``) that are one edit apart.

    The words must be distinct.
    """
    rows = words.select("word", F.col("n").cast("long").alias("n"), F.xxhash64("word").alias("id"))
    reduced = stored(rows.mapInArrow(_reduced, "word string, n long, id long, code long"), "reduced-words")
    around = reduced.select("word", "id").mapInArrow(_around(code_filter(reduced.select("code"))), "id long, code long")
    met = around.join(reduced.select("code", F.col("word").alias("near"), F.col("n").alias("near_n")), "code").select("id", "near", "near_n")
    pairs = met.join(reduced.select("id", "word"), "id")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: for each ``(word, form)`` where following the forms ends. Each round doubles the steps taken."""
    work = WorkTables(forms.sparkSession, "word-forms")
    roots = work.store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        work.discard()
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: every frequent, long enough word with the form it probably stands for.

    ``words`` has a row, with the column ``word``, for each use of a word. Words with ``least_length``
    characters and ``least_count`` uses take part; nulls don't. A word's ``form`` is the most used of
    the words near it (of equals the first in code-point order), if that has ``least_ratio`` times
    its uses, else null; ``root`` is where following the forms ends, the word itself without a form.
    """
    if least_ratio <= 1:
        raise ValueError("a form must have more uses than the word, or forms could lead in a circle")
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("word").alias("n"))
    frequent = stored(counts.where(F.col("n") >= least_count), "word-counts")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    best = near_words(frequent).groupBy("word").agg(F.count("near").alias("n_near"), first.alias("best"))
    has_form = -F.col("best.less") >= least_ratio * F.col("n")
    formed = stored(frequent.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n"),
    ), "spelling-variants")
    roots = _last_forms(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
