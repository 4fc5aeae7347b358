"""Scoring texts for toxicity with two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of word pairs. What a word's chance after another one lacks in a kind of text, it gets from
after how many different words it stands in that kind, and that in turn from the same count over all labelled
texts. The discount of two keeps what happened once or twice in one kind, by chance, from counting for
it; from three on, expressions count, however large the corpus is.

A text's score comes from the difference of both log-likelihoods, over all its word pairs, and from the part of it
that strong expressions make up: those at least ``STRONG_RATIO`` times as likely in toxic text. In a long text, language and topic
would outweigh the few words that make it toxic. A pair counts once per text, so that no text outweighs others by repeating itself.

A pair's difference is that of its word, of the word before it and, if it was seen more often than the discount, of the
pair. Tasks hold the differences of the most frequent words and pairs, and a stored table, as large as the
vocabulary needs, has all others. A bitmap of fixed size tells tasks beforehand which can be in it. Table and texts meet in
groups of codes, to which texts send theirs packed, and a part of the texts at a time: there are many times more pairs
in texts than in the table, and the disk need not hold all of them at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.llm.frames import code_filter, may_have, replaced, stored, unused
from adlog.llm.text import bare_words, joined_codes, mix, owners, slices, text_bytes
from adlog.sources.workspace import WorkTables, shuffles_removed

STRONG_RATIO = 10
DISCOUNT = 2.0
# Every so-manieth labelled text is kept out of the counts and tells what the sums are worth instead.
CALIBRATION_FOLD = 8
CALIBRATION_ROWS = 50_000
# Labels up to this number are sent to all tasks (16 bytes each); with more, texts are dealt by id.
SENT_LABELS = 2_000_000
HELD_WORDS = 3_000_000
SENT_ROWS = 100_000
START = np.uint64(1)
# Words are told apart by so many bits of their hash; shorter codes take less room between tasks.
CODE_BITS = np.uint64(40)
# So many frequent words and pairs are sent to all tasks (16 bytes each).
FREQUENT = 200_000
# Texts are scored in so many parts, one after the other, if tasks do not hold all ratios.
PARTS = 8
# Codes are dealt to groups by their upper bits, and texts send the lower ones.
LEAST_GROUPS = 32
GROUP_RATIOS = 1_000_000
PACKED_ROWS = 100
SENT_BYTES = 6
KINDS = ("toxic", "ordinary")
SUMS = ["likelihood", "mean", "rooted"]


class Frequent(NamedTuple):
    """Sorted codes with their ratios, and what strong expressions add."""

    codes: np.ndarray
    ratio: np.ndarray
    strong: np.ndarray


class Model(NamedTuple):
    """The log-likelihood ratios by code, the filter of these codes, the most frequent ones, and the weights that turn a text's sums into odds."""

    ratios: DataFrame
    known: np.ndarray
    frequent: Frequent
    weights: np.ndarray


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different word pairs of each text: codes of the word and of the one before it (``START`` for the first), the text's
    index, and every text's number of pairs."""
    found, codes = bare_words(texts)
    codes = codes >> (np.uint64(64) - CODE_BITS)
    before = np.concatenate((np.full(min(1, len(codes)), START), codes[:-1]))
    before[found.first[:-1][found.counts > 0]] = START
    owner = owners(found)
    _, once = np.unique(joined_codes(joined_codes(before, codes), owner.astype(np.uint64)), return_index=True)
    return codes[once], before[once], owner[once], np.bincount(owner[once], minlength=len(texts))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, before, toxic, ordinary)``: uses in both kinds of text, summed over what a task holds at a time."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        words, before, toxic = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.lexsort((before, words))
        words, before, toxic = words[order], before[order], toxic[order]
        first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (before[1:] != before[:-1]))))
        uses = [np.add.reduceat(x, first, dtype=np.int64) for x in (toxic, ~toxic)]
        table = pa.RecordBatch.from_arrays([pa.array(x) for x in (words[first].view(np.int64), before[first].view(np.int64), *uses)], ["word", "before", "toxic", "ordinary"])
        yield from (table.slice(at, SENT_ROWS) for at in range(0, table.num_rows, SENT_ROWS))

    for batch in slices(batches):
        words, before, owner, _ = _pairs(batch.column("text"))
        if len(words):
            held.append((words, before, batch.column("toxic").to_numpy()[owner] == 1))
        if sum(len(x[0]) for x in held) > HELD_WORDS:
            yield from flush()
    if held:
        yield from flush()


def _ratios(texts: DataFrame, work: WorkTables) -> DataFrame:
    """``(word, before, ratio, strong, uses)`` of words (null ``before``), of words before others (null ``word``) and of pairs.

    The ``ratio`` of a word pair in a text is the sum of the three, as far as they are there, and so is ``strong``, which leaves out weak expressions.
    """
    uses = [F.sum(x).alias(x) for x in KINDS]
    others = [F.count_if(F.col(x) > 0).alias(f"{x}_others") for x in KINDS]
    pairs = work.store(texts.mapInArrow(_pair_counts, "word long, before long, toxic long, ordinary long").groupBy("word", "before").agg(*uses))
    words = work.store(pairs.groupBy("word").agg(*uses, *others, F.count("*").alias("others")))
    sums = words.agg(F.sum("others").alias("others"), *(F.sum(f"{x}_others").alias(x) for x in KINDS), *(F.count_if(F.col(x) > 0).alias(f"{x}_words") for x in KINDS)).first()
    # What the discount takes away is dealt out to all words; below two it takes less, so the rest is bounded.
    rest = lambda total, others: F.least(F.lit(1.0), DISCOUNT * others / total)
    seen = lambda uses, total: F.greatest(uses - DISCOUNT, F.lit(0.0)) / total
    alone = {x: seen(F.col(f"{x}_others"), F.lit(sums[x] or 1)) + rest(F.lit(sums[x] or 1), F.lit(sums[f"{x}_words"] or 1)) * F.col("others") / (sums.others or 1) for x in KINDS}
    told = lambda toxic, ordinary: F.when(toxic / ordinary >= STRONG_RATIO, F.log(toxic / ordinary)).otherwise(0.0)
    words = words.select("word", F.col("toxic") + F.col("ordinary"), *(value.alias(f"{x}_alone") for x, value in alone.items())).toDF("word", "word_uses", *(f"{x}_alone" for x in KINDS))
    contexts = pairs.groupBy("before").agg(*(F.sum(x).alias(f"{x}_total") for x in KINDS), *others)
    # A word that a kind of text does not have leaves the whole chance to the next word alone.
    left = [F.when(F.col(f"{x}_total") > 0, rest(F.col(f"{x}_total"), F.col(f"{x}_others"))).otherwise(1.0).alias(f"{x}_left") for x in KINDS]
    contexts = contexts.select("before", *(f"{x}_total" for x in KINDS), *left)

    # Other pairs have the chances that their two words leave them.
    telling = pairs.where((F.col("toxic") > 0) | (F.col("ordinary") > DISCOUNT)).join(words, "word").join(contexts, "before")
    lower = [F.col(f"{x}_left") * F.col(f"{x}_alone") for x in KINDS]
    after = [F.when(F.col(f"{x}_total") > 0, seen(F.col(x), F.col(f"{x}_total"))).otherwise(0.0) + low for x, low in zip(KINDS, lower, strict=True)]
    by_word = told(F.col("toxic_alone"), F.col("ordinary_alone"))
    strong = F.when(F.col("toxic") > 0, told(*after) - by_word).otherwise(0.0)
    none = F.lit(None).cast("long")
    parts = [
        words.select("word", none, F.log(F.col("toxic_alone") / F.col("ordinary_alone")), by_word, "word_uses"),
        contexts.select(none, "before", F.log(F.col("toxic_left") / F.col("ordinary_left")), F.lit(0.0), F.col("toxic_total") + F.col("ordinary_total")),
        telling.select("word", "before", F.log(after[0] / after[1]) - F.log(lower[0] / lower[1]), strong, F.col("toxic") + F.col("ordinary")),
    ]
    return reduce(DataFrame.unionAll, parts).toDF("word", "before", "ratio", "strong", "uses")


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(code, ratio, strong, uses)``: a word's code is its own, spread over all bits, a pair's that of both words, with 0 for the second one if only the first counts."""
    for batch in batches:
        word, alone = batch.column("word").fill_null(0).to_numpy().view(np.uint64), batch.column("before").is_null().to_numpy(zero_copy_only=False)
        before = batch.column("before").fill_null(0).to_numpy().view(np.uint64)
        codes = np.where(alone, mix(word), joined_codes(before, word))
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *(batch.column(x) for x in ("ratio", "strong", "uses"))], ["code", "ratio", "strong", "uses"])


def _most_frequent(ratios: DataFrame) -> Frequent:
    rows = ratios.orderBy(F.desc("uses"), "code").limit(FREQUENT).select("code", F.col("ratio").cast("float"), F.col("strong").cast("float")).toPandas()
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Frequent(codes[order], rows["ratio"].to_numpy(np.float32)[order], rows["strong"].to_numpy(np.float32)[order])


def _sent(codes: np.ndarray) -> np.ndarray:
    """The lower ``SENT_BYTES`` of each code, as bytes."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].ravel()


def _received(data: np.ndarray) -> np.ndarray:
    """The numbers that ``_sent`` made bytes of."""
    codes = np.zeros((len(data) // SENT_BYTES, 8), np.uint8)
    codes[:, :SENT_BYTES] = data.reshape(-1, SENT_BYTES)
    return codes.view("<u8").ravel()


def _evidence(known: np.ndarray, frequent: Frequent, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of several texts each: one with their numbers of pairs and the sums of their frequent codes, and one for each group with the
    other codes that may have a ratio, text after text, ``sizes`` of them in each."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, batch in enumerate(slices(batches)):
            words, before, owner, counts = _pairs(batch.column("text"))
            key, n = batch.column("key").to_numpy(), batch.num_rows
            sums, rest = np.zeros((2, n)), []
            for codes in (mix(words), joined_codes(before, np.zeros_like(words)), joined_codes(before, words)):
                place = np.minimum(np.searchsorted(frequent.codes, codes), max(0, len(frequent.codes) - 1))
                held = frequent.codes[place] == codes if len(frequent.codes) else np.zeros(len(codes), bool)
                for total, values in zip(sums, (frequent.ratio, frequent.strong), strict=True):
                    total += np.bincount(owner[held], values[place[held]], n)
                use = np.flatnonzero(~held & may_have(known, codes))
                rest.append((owner[use], codes[use]))
            told, codes = (np.concatenate(x) for x in zip(*rest, strict=True))
            group = (codes >> np.uint64(8 * SENT_BYTES)).astype(np.int64) % groups
            order = np.argsort(group * n + told, kind="stable")
            told, codes, group = told[order], codes[order], group[order]
            first = np.flatnonzero(np.diff(group * n + told, prepend=-1))
            there, row = np.unique(group[first], return_index=True)
            rows = np.concatenate((row, [len(first)])).astype(np.int32)
            ends = np.concatenate((first, [len(codes)]))
            packed = pa.Array.from_buffers(pa.binary(), len(there), [None, pa.py_buffer((ends[rows] * SENT_BYTES).astype(np.int32)), pa.py_buffer(_sent(codes))])
            lists = lambda values: pa.ListArray.from_arrays(rows, pa.array(values))
            names = ["group", "keys", "sizes", "codes", "ratio", "strong"]
            yield pa.RecordBatch.from_arrays([pa.array([at % groups]), *(pa.array([x]) for x in (key, counts.astype(np.int32))), pa.array([None], pa.binary()), *(pa.array([x]) for x in sums)], names)
            yield pa.RecordBatch.from_arrays([pa.array(there), lists(key[told[first]]), lists(np.diff(ends).astype(np.int32)), packed, *(pa.nulls(len(there), pa.list_(pa.float64())) for _ in sums)], names)

    return of


def _looked_up(texts: pa.Table, ratios: pa.Table) -> pa.Table:
    """``(key, words, copies, ratio, strong)``: what the codes of one group add to each text, and what ``_evidence`` has summed already."""
    codes = ratios.column("code").to_numpy().view(np.uint64) & np.uint64(2 ** (8 * SENT_BYTES) - 1)
    order = np.argsort(codes)
    codes, values = codes[order], [ratios.column(x).to_numpy()[order] for x in ("ratio", "strong")]
    found = []
    for batch in texts.to_batches(max_chunksize=PACKED_ROWS):
        whole = batch.filter(batch.column("codes").is_null())
        key, words, *sums = (whole.column(x).flatten().to_numpy() for x in ("keys", "sizes", "ratio", "strong"))
        found.append((key, words.astype(np.int64), np.ones(len(key), np.int64), *sums))
        packed = batch.filter(batch.column("codes").is_valid())
        key, sizes = (packed.column(x).flatten().to_numpy() for x in ("keys", "sizes"))
        asked = _received(text_bytes(packed.column("codes"))[0])
        at = np.minimum(np.searchsorted(codes, asked), max(0, len(codes) - 1))
        has = np.flatnonzero(codes[at] == asked) if len(codes) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(key)), sizes)[has]
        use = np.flatnonzero(np.bincount(owner, minlength=len(key)))
        none = np.zeros(len(use), np.int64)
        found.append((key[use], none, none, *(np.bincount(owner, x[at[has]], len(key))[use] for x in values)))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, x) for x in (*[np.int64] * 3, *[np.float64] * 2)]
    return pa.table(columns, ["key", "words", "copies", "ratio", "strong"])


def _sums(texts: DataFrame, ratios: DataFrame, known: np.ndarray, frequent: Frequent) -> DataFrame:
    """``(key, likelihood, mean, rooted)``: the mean difference of log-likelihoods of each text's word pairs, and what strong expressions add
    by the number of pairs and by the root of that, both on a logarithmic scale. Copies count once."""
    groups = max(LEAST_GROUPS, ratios.count() // GROUP_RATIOS)
    schema = "group long, keys array<long>, sizes array<int>, codes binary, ratio array<double>, strong array<double>"
    rows = texts.select("key", "text").mapInArrow(_evidence(known, frequent, groups), schema)
    dealt = ratios.select((F.shiftrightunsigned("code", 8 * SENT_BYTES) % groups).alias("group"), "code", "ratio", "strong")
    sums = rows.groupBy("group").cogroup(dealt.groupBy("group")).applyInArrow(_looked_up, "key long, words long, copies long, ratio double, strong double")
    found = sums.groupBy("key").agg(*(F.sum(x).alias(x) for x in ("words", "copies", "ratio", "strong")))
    words = F.greatest(F.lit(1.0), F.col("words") / F.col("copies"))
    strong = F.greatest(F.lit(0.0), F.col("strong") / F.col("copies"))
    return found.select("key", (F.col("ratio") / F.col("copies") / words).alias("likelihood"), F.log1p(100 * strong / words).alias("mean"), F.log1p(10 * strong / F.sqrt(words)).alias("rooted"))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _calibrated(means: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model over the sums and a constant."""
    rows = np.column_stack((means, np.ones(len(means))))
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - 0.1 * weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(rows.shape[1]), slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> Model:
    """Models learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of these documents.

    Null ids, labels and texts are left out. Without toxic texts every text gets the same score.
    One labelled text in ``CALIBRATION_FOLD``, ``calibration_rows`` at most, turns sums into probabilities; all others are counted.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marks = F.broadcast(marks) if marks.count() <= SENT_LABELS else marks.hint("merge")
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(marks, "doc_id")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLD)) == 0
    work = WorkTables(docs.sparkSession, "word-counts")
    with shuffles_removed(docs.sparkSession):
        found = _ratios(known.where(~apart).select("text", "toxic"), work).where("ratio != 0 or strong != 0")
        ratios = stored(found.mapInArrow(_coded, "code long, ratio double, strong double, uses long"), "word-ratios")
        filters, frequent = code_filter(ratios.select("code")), _most_frequent(ratios)
        share = min(1.0, calibration_rows * CALIBRATION_FOLD / max(1, labels.count()))
        sample = known.where(apart & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))).withColumn("key", _key())
        means = _sums(sample, ratios, filters, frequent).join(sample.groupBy("key").agg(F.max("toxic").alias("toxic")), "key").select(*SUMS, "toxic").toPandas()
    work.discard(keep=0)
    return Model(ratios, filters, frequent, _calibrated(means[SUMS].to_numpy(np.float64), means["toxic"].to_numpy(np.float64)))


def with_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic, as the last column, in place of one of that name.

    Null texts are scored as empty ones, which say nothing for either side.
    """
    key = unused(docs, "key")
    texts, work = docs.select(_key().alias("key"), "text"), WorkTables(docs.sparkSession, "toxicity")
    parts = PARTS if model.ratios.count() > len(model.frequent.codes) else 1
    with shuffles_removed(docs.sparkSession):
        scored = [work.store(_sums(texts.where(F.pmod("key", F.lit(parts)) == part), *model[:3])) for part in range(parts)]
    sums = reduce(DataFrame.unionAll, scored).select(
        F.col("key").alias(key), (1 / (1 + F.exp(-sum(float(w) * x for w, x in zip(model.weights, (*map(F.col, SUMS), F.lit(1.0)), strict=True))))).alias("made")
    )
    joined = docs.withColumn(key, _key()).join(sums.withColumnRenamed("made", made := unused(docs, "made")), key, "left")
    return replaced(joined.drop(key), {name: F.col(made)}).drop(made) if made != name else joined.drop(key)
