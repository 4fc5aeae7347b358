"""Finding benchmark items in documents, word for word or reworded.

1. Passages of all documents, as weighted words (TF-IDF over the words of the benchmark), are
   reduced to ``DIMENSIONS`` latent ones by a randomised singular value decomposition. Each task
   multiplies its passages with random vectors and sends one row per word; the rest is small.
2. Half-overlapping passages are compared with all items by cosine in that latent space. Items much
   longer than a passage are cut into pieces, since no passage resembles the whole of them.
3. A candidate counts if the longest common subsequence of the item and a stretch of about its length
   nearby covers ``COPIED`` of the item's words, or ``REWORDED`` of them and the item's answer stands
   there too. In longer stretches, frequent words alone would reach that by chance.

Items of fewer than ``SHORT`` words drown in such passages, and a few common words are soon found in order. They are
compared with shorter passages, and must stand there word for word.

A benchmark is worked off in blocks of ``ITEMS``, so what tasks receive does not grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adlog.llm.frames import unused, with_text_columns
from adlog.llm.text import Words, bare_words, owners, slices

DIMENSIONS = 64
STEP = 16
LEAST_COSINE = 0.65
SHORT = 15
SHORT_STEP = 4
SHORT_COSINE = 0.3
COPIED = 0.8
REWORDED = 0.6
ANSWER_WORDS = 5
ITEMS = 2000
FREQUENT = 256

_SLOT = np.uint64(44)


class Items(NamedTuple):
    """Benchmark items: ids, word numbers of each item and of its answer, the benchmark's words, and the pieces.

    A piece is a row of its item, its first word there and the word after its last.
    """

    ids: list[int | None]
    texts: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray
    pieces: np.ndarray

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word among the benchmark's, or -1."""
        out = np.full(len(codes), -1)
        if len(self.words):
            known = np.zeros(1 << (64 - int(_SLOT)), bool)
            known[self.words >> _SLOT] = True
            maybe = np.flatnonzero(known[codes >> _SLOT])
            at = np.minimum(np.searchsorted(self.words, codes[maybe]), len(self.words) - 1)
            out[maybe] = np.where(self.words[at] == codes[maybe], at, -1)
        return out


class Latent(NamedTuple):
    """Each benchmark word's place in the latent space, weight included, the most frequent words, and the directions of the items' pieces."""

    places: np.ndarray
    frequent: np.ndarray
    pieces: np.ndarray


def _items(benchmark: DataFrame) -> Items:
    """The items of one block. Without a column ``answer``, an item's last words are its answer."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    table = benchmark.select("item_id", "text", answer.alias("answer")).toArrow()
    codes = []
    for name in ("text", "answer"):
        found, own = bare_words(table.column(name).combine_chunks().cast(pa.string()))
        codes.append(np.split(own, found.first[1:-1]) if table.num_rows else [])
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes[0], *codes[1]]))
    texts, answers = ([np.searchsorted(words, x) for x in own] for own in codes)
    answers = [a if len(a) else t[-ANSWER_WORDS:] for a, t in zip(answers, texts, strict=True)]
    return Items(table.column("item_id").to_pylist(), texts, answers, words, _pieces([len(x) for x in texts]))


def _pieces(lengths: list[int]) -> np.ndarray:
    """Even cuts of all items, each at least as long as a passage and less than twice as long, or a whole item."""
    rows = []
    for item, length in enumerate(lengths):
        cuts = np.linspace(0, length, max(1, length // (2 * STEP)) + 1).astype(int).tolist()
        rows += [(item, *cut) for cut in pairwise(cuts)]
    return np.array(rows, int).reshape(-1, 3)


def _steps(found: Words, length: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The step of ``length`` words that each word lies in, numbered over all texts, and each text's first step."""
    first = np.concatenate(([0], np.cumsum(-(-found.counts // length))))
    inside = np.arange(len(found.start)) - np.repeat(found.first[:-1], found.counts)
    return first[owners(found)] + inside // length, first


class _Table:
    """Which benchmark words each step of a slice has: the frequent words as a matrix, the others as pairs.

    Multiplying by the matrix is fast, and a few words make up most of a text.
    """

    def __init__(self, step: np.ndarray, number: np.ndarray, steps: int, frequent: np.ndarray, words: int) -> None:
        self.frequent = frequent
        rank = np.full(words + 1, -1)
        rank[frequent] = np.arange(len(frequent))
        column = rank[number]
        common = np.flatnonzero(column >= 0)
        self.matrix = np.zeros((steps, len(frequent)), np.float32)
        self.matrix[step[common], column[common]] = 1
        rare = np.flatnonzero((column < 0) & (number >= 0))
        pairs = np.sort(step[rare] * words + number[rare])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        self.step, self.word = pairs // max(1, words), pairs % max(1, words)

    def times(self, rows: np.ndarray) -> np.ndarray:
        """For each step, the sum of the rows of its words."""
        out = self.matrix @ rows[self.frequent]
        starts = np.flatnonzero(np.diff(self.step, prepend=-1))
        if len(starts):
            out[self.step[starts]] += np.add.reduceat(rows[self.word], starts)
        return out

    def add_turned(self, steps: np.ndarray, to: np.ndarray) -> None:
        """Adds to each word's row the rows of all steps that have it."""
        to[self.frequent] += self.matrix.T @ steps
        order = np.argsort(self.word, kind="stable")
        starts = np.flatnonzero(np.diff(self.word[order], prepend=-1))
        if len(starts):
            to[self.word[order][starts]] += np.add.reduceat(steps[self.step[order]], starts)


def _random_products(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(word, passages, y0, y1, ...)`` per task: the passages that have the word, and the sum of their random products."""
    words = len(items.words)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(9).normal(size=(words, DIMENSIONS)).astype(np.float32)
        chance = np.column_stack((chance, np.zeros(words, np.float32)))
        sums, total, frequent = np.zeros((words, DIMENSIONS + 1)), 0, None
        for batch in slices(batches):
            found, codes = bare_words(batch.column("text"))
            number, (step, first) = items.numbers(codes), _steps(found)
            total += int(first[-1])
            if frequent is None:
                frequent = np.argsort(-np.bincount(number[number >= 0], minlength=words))[:FREQUENT]
            table = _Table(step, number, int(first[-1]), frequent, words)
            product = table.times(chance)
            product[:, -1] = 1  # counts the passages of each word
            table.add_turned(product, sums)
        some = np.flatnonzero(sums[:, -1])
        columns = [np.append(some, -1), np.append(sums[some, -1], total).astype(np.int64), *(np.append(x, 0.0) for x in sums[some, :-1].T)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "passages", *(f"y{i}" for i in range(DIMENSIONS))])

    return of


def _latent(docs: DataFrame, items: Items) -> Latent:
    """The latent space of all passages of ``docs``."""
    names = [f"y{i}" for i in range(DIMENSIONS)]
    products = docs.select("text").mapInArrow(_random_products(items), "word long, passages long, " + ", ".join(f"{x} double" for x in names))
    rows = products.groupBy("word").agg(*(F.sum(x).alias(x) for x in ("passages", *names))).toPandas().set_index("word")
    total = int(rows["passages"].get(-1, 0))
    rows = rows.drop(index=-1, errors="ignore")
    passages, sums = np.zeros(len(items.words)), np.zeros((len(items.words), DIMENSIONS))
    passages[rows.index], sums[rows.index] = rows["passages"], rows[names]
    weight = np.log((total + 1) / (passages + 1)) + 0.01
    # The weights could not be known during the pass; they scale the rows of the product afterwards.
    basis = np.linalg.svd(sums * weight[:, None], full_matrices=False)[0] if len(sums) else sums
    # A rare word has a short row there but a telling direction; its weight gives it its length back.
    places = _scaled(basis) * weight[:, None].astype(np.float32) ** 2
    vectors = np.array([places[np.unique(items.texts[i][a:b])].sum(0) for i, a, b in items.pieces]).reshape(-1, places.shape[1])
    return Latent(places, np.argsort(-passages)[:FREQUENT], _scaled(vectors))


def _scaled(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.sqrt((rows**2).sum(1, keepdims=True)), 1e-12)).astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """The length of the longest common subsequence; one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in passage[passage >= 0].tolist():
        hit = state & places.get(word, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def _stands_in(answer: np.ndarray, passage: np.ndarray) -> bool:
    if not 0 < len(answer) <= len(passage):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(passage, len(answer)) == answer).all(1).any())


def _stretches(near: np.ndarray, length: int) -> list[np.ndarray]:
    """Overlapping parts of ``near``; each stretch up to an eighth longer than an item of ``length`` words is whole in one."""
    step = max(1, length // 8)
    span = length + 2 * step
    return [near[at : at + span] for at in range(0, max(1, len(near) - span + step), step)]


def _share(item: np.ndarray, answer: np.ndarray, part: np.ndarray) -> float:
    """The share of the item's words that ``part`` has in order, or 0 if that is too little to count."""
    share = common_words(item, part) / len(item)
    return share if share >= COPIED or share >= REWORDED and _stands_in(answer, part) else 0.0


def _alike(found: Words, number: np.ndarray, latent: Latent, pieces: np.ndarray, length: int, steps: int, least: float) -> Iterator[tuple[int, int, int]]:
    """``(text, first word, piece)`` for every passage, ``steps`` steps of ``length`` words, and piece that reach the cosine ``least``."""
    step, first = _steps(found, length)
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))
    single = _Table(step, number, len(own), latent.frequent, len(latent.places)).times(latent.places)
    places = single.copy()
    for more in range(1, min(steps, len(own))):
        places[:-more] += np.where((own[more:] == own[:-more])[:, None], single[more:], 0)
    at, piece = np.nonzero(_scaled(places) @ latent.pieces[pieces].T >= least)
    begin = found.first[own[at]] + (at - first[own[at]]) * length
    yield from zip(own[at].tolist(), begin.tolist(), pieces[piece].tolist(), strict=True)


def _matches(texts: pa.Array, items: Items, latent: Latent) -> dict[int, dict[int, float]]:
    """For each text with items in it, these items and the share of their words that it has."""
    found, codes = bare_words(texts)
    number = items.numbers(codes)
    if not len(number) or not len(items.words):
        return {}
    out: dict[int, dict[int, float]] = {}
    lengths = np.array([len(x) for x in items.texts])[items.pieces[:, 0]]
    short, others = np.flatnonzero((lengths < SHORT) & (lengths > 0)), np.flatnonzero(lengths >= SHORT)
    if len(short):
        for t, begin, piece in _alike(found, number, latent, short, SHORT_STEP, SHORT // SHORT_STEP + 2, SHORT_COSINE):
            i = int(items.pieces[piece, 0])
            if i not in out.get(t, {}) and _stands_in(items.texts[i], number[begin : min(found.first[t + 1], begin + SHORT + 2 * SHORT_STEP)]):
                out.setdefault(t, {})[i] = 1.0
    for t, begin, piece in _alike(found, number, latent, others, STEP, 2, LEAST_COSINE):
        i, a, b = items.pieces[piece].tolist()
        if out.get(t, {}).get(i, 0) >= COPIED:
            continue
        words = items.texts[i]
        # The piece may begin or end anywhere in the passage; words put in or left out move the rest of the item.
        spare = (len(words) - (b - a)) // 4
        near = number[max(found.first[t], begin - b - spare) : min(found.first[t + 1], begin + 2 * STEP + len(words) - a + spare)]
        if common_words(words, near) < REWORDED * len(words):
            continue
        share = max(_share(words, items.answers[i], part) for part in _stretches(near, len(words)))
        if share:
            out.setdefault(t, {})[i] = max(share, out.get(t, {}).get(i, 0))
    return out


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items (``item_id``, ``share`` of its words) that each text has, as the last column.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. Clean, null and empty texts
    have an empty list, and items without words are found nowhere. Rows that share an id are
    looked at one by one. A column of the same name is replaced.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS))
    kind, parts = ArrayType(StructType().add("item_id", "long").add("share", "double")), []
    out = docs
    for block in range(blocks):
        items = _items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        latent = _latent(docs, items)

        def leaks(texts: pa.Array, items: Items = items, latent: Latent = latent) -> list[pa.Array]:
            found = _matches(texts, items, latent)
            rows = [[{"item_id": items.ids[i], "share": s} for i, s in sorted(found.get(t, {}).items())] for t in range(len(texts))]
            return [pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))]

        parts.append(unused(out, f"{name}_{block}"))
        out = with_text_columns(out, leaks, {parts[-1]: kind})
    return out.withColumn(name, F.concat(*parts)).drop(*parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark item."""
    mark = unused(docs, "leaks")
    return with_leaks(docs, benchmark, mark).where(F.size(mark) == 0).drop(mark)
