"""Phrases whose words go together more often than apart, per language, after Toivonen.

A phrase can only be frequent if its parts are. So a sample proposes phrases, and one pass over all texts counts
the proposed ones together with their border: the phrases that are not proposed while both parts that lack one
word are. If a phrase of the border turns out to be frequent, the sample missed it, and phrases around it may be
missing too. A further pass then counts the border that has been added, until a pass finds nothing
new. What the sample holds decides how many passes there are, and never the result.

Phrases are counted by a code of 64 bits, and proposed ones are bits of a bitmap with a fixed size, which may
let more phrases be counted than needed. A last pass spells out those that are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlog.llm.frames import code_filter, id_or_sentinel, may_have, stored
from adlog.llm.text import joined_codes, owners, ragged, slices, word_codes, words
from adlog.sources.workspace import WorkTables

MOST_WORDS = 4
LEAST_COUNT = 30
LEAST_SHARE = 80
TOP = 2000
SAMPLE = 8
UNKNOWN = "und"
# Tasks of one executor share its memory, so each keeps few phrases and reads little text at a time.
HELD_PHRASES = 500_000
SLICE_BYTES = 1 << 18
SENT_ROWS = 100_000

# A phrase never reaches over one of these signs or line ends.
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _ENDS.copy()
_OUTSIDE[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Phrases:
    """The phrases of a batch of texts. The last two bits of a code tell the number of words, less one."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words = words(batch.column("text"), _OUTSIDE)
        self.owner = owners(self.words)
        self.doc = batch.column("doc_id").to_numpy()[self.owner]
        language = batch.column("language").to_numpy().view(np.uint64)[self.owner]
        piece = np.cumsum(_ENDS[self.words.data])[self.words.start] + self.owner
        codes = [joined_codes(word_codes(self.words, lower=True), language)]
        self.whole = [np.ones(len(piece), bool)]
        for more in range(1, MOST_WORDS):
            codes.append(joined_codes(codes[-1][:-1], codes[0][more:]))
            self.whole.append(piece[more:] == piece[:-more])
        self.codes = [x & ~np.uint64(3) | np.uint64(i) for i, x in enumerate(codes)]

    def bordering(self, size: int, proposed: np.ndarray) -> np.ndarray:
        """True for whole phrases of ``size`` words if both parts that lack one word are proposed."""
        part = may_have(proposed, self.codes[size - 2])
        return self.whole[size - 1] & part[:-1] & part[1:]


def _counted(choose: Callable[[_Phrases, int], np.ndarray], sizes: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(code, n, doc)`` for the phrases of these sizes that are chosen, summed over what a task holds at a time.

    ``doc`` is a document that has the phrase.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        codes, docs = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(codes)), bool), codes[1:] != codes[:-1])))
        n = np.diff(np.append(first, len(codes)))
        summed = pa.RecordBatch.from_pydict({"code": codes[first].view(np.int64), "n": n, "doc": docs[order[first]]})
        yield from (summed.slice(at, SENT_ROWS) for at in range(0, summed.num_rows, SENT_ROWS))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            phrases = _Phrases(batch)
            for size in sizes:
                at = np.flatnonzero(choose(phrases, size))
                held.append((phrases.codes[size - 1][at], phrases.doc[at]))
            if sum(len(codes) for codes, _ in held) > HELD_PHRASES:
                yield from flush()
        if held:
            yield from flush()

    return of


def _spelled(frequent: np.ndarray, places: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(code, lang, phrase, size, n)``: the text of frequent phrases, where they stand in the document that was noted for them.

    Rows without a code hold the number of words of a language.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            phrases, names = _Phrases(batch), batch.column("lang").dictionary_encode()
            found, langs = phrases.words, names.indices.to_numpy()[phrases.owner]
            uses = np.bincount(langs, minlength=len(names.dictionary))
            yield pa.RecordBatch.from_pydict({"code": pa.nulls(len(uses), pa.int64()), "lang": names.dictionary, "phrase": pa.nulls(len(uses), pa.string()), "size": np.zeros(len(uses), np.int32), "n": uses})
            for size in range(1, MOST_WORDS + 1):
                codes = phrases.codes[size - 1]
                noted = codes ^ phrases.doc[: len(codes)].view(np.uint64)
                at = np.flatnonzero(phrases.whole[size - 1] & may_have(frequent, codes) & may_have(places, noted))
                codes, first = np.unique(codes[at], return_index=True)
                at = at[first]
                start, end = found.start[at], found.end[at + size - 1]
                data, offsets = _LOWER[found.data[ragged(start, end - start)]], np.concatenate(([0], np.cumsum(end - start)))
                texts = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"code": codes.view(np.int64), "lang": names.dictionary.take(pa.array(langs[at])), "phrase": texts, "size": np.full(len(at), size, np.int32), "n": np.zeros(len(at), np.int64)})

    return of


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, size, n)``: all phrases of up to four words with ``least`` uses in a language.

    One row per language has no phrase, size 0, and the number of its words.
    """
    lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN))
    texts = docs.where("text is not null").select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"), id_or_sentinel().alias("doc_id"))
    work = WorkTables(docs.sparkSession, "phrase-counts")

    def counts(rows: DataFrame, choose: Callable[[_Phrases, int], np.ndarray], sizes: range, floor: int) -> DataFrame:
        parts = rows.select("text", "language", "doc_id").mapInArrow(_counted(choose, sizes), "code long, n long, doc long")
        return work.store(parts.groupBy("code").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= floor))

    # In the sample, half the share that it should hold of a frequent phrase is enough.
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    known = counts(sample, lambda phrases, size: phrases.whole[size - 1], range(1, MOST_WORDS), max(2, least // SAMPLE // 2))
    before, proposed = None, code_filter(known.select("code"))
    frequent = None
    while before is None or (before != proposed).any():

        def border(phrases: _Phrases, size: int, before: np.ndarray | None = before, proposed: np.ndarray = proposed) -> np.ndarray:
            if size == 1:
                return phrases.whole[0]
            new = phrases.bordering(size, proposed)
            return new if before is None else new & ~phrases.bordering(size, before)

        found = counts(texts, border, range(1 if before is None else 2, MOST_WORDS + 1), least)
        frequent = found if frequent is None else frequent.unionAll(found)
        parts = found.where(F.col("code").bitwiseAND(3) < MOST_WORDS - 1).select("code")
        before, proposed = proposed, proposed | code_filter(parts)
    places = code_filter(frequent.select(F.col("code").bitwiseXOR(F.col("doc")).alias("code")))
    spelled = work.store(texts.mapInArrow(_spelled(code_filter(frequent.select("code")), places), "code long, lang string, phrase string, size int, n long"))
    one_blank = F.when(F.col("size") > 1, F.regexp_replace("phrase", "[ \t]+", " ")).otherwise(F.col("phrase"))
    named = spelled.where("size > 0").groupBy("code").agg(F.min(F.struct("lang", one_blank.alias("phrase"), "size")).alias("text"))
    phrases = named.join(frequent.select("code", "n"), "code").select("text.*", "n")
    words_in = spelled.where("size = 0").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    out = stored(phrases.unionAll(words_in), "frequent-phrases")
    work.discard(keep=0)
    return out


def _first(phrase: Column, size: Column) -> Column:
    """The first ``size`` words of a phrase, or the last ones if it is below 0."""
    return F.call_function("substring_index", phrase, F.lit(" "), size)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, least_share: int = LEAST_SHARE, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; null languages read as ``und``, and null texts have no words.
    Words end at blanks, phrases also at punctuation marks and line ends, and A-Z is read as a-z.
    A phrase with ``a`` uses, whose parts have ``l`` and ``r``, scores two million times ``a / (l + r)``, rounded down, at
    the cut where that is least. Left out are phrases that stand in a longer one with at least ``least_share`` per cent of
    their uses. ``n`` is the number of words in the language. Equal scores go by more uses, then by the phrase.
    """
    found = frequent_phrases(docs, least)
    known = found.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    phrases = found.where("size > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    for name, size in (("l", F.col("cut")), ("r", F.col("cut") - F.col("size"))):
        cuts = cuts.withColumn("part", _first(F.col("phrase"), size)).join(known, ["lang", "part"]).withColumnRenamed("uses", name).drop("part")
    # Whole-number arithmetic on decimals: the product may pass 64 bits.
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div (l + r)").cast("long")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("n").alias("a"))).alias("lowest"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(F.sequence(F.lit(0), F.col("size") - size), lambda first: _first(_first(F.col("phrase"), first + size), -size))))
    longer = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < least_share * F.col("lowest.a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("lowest.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words_in = found.where("size = 0").select("lang", "n")
    return ranked.join(words_in, "lang").select("lang", "rank", "phrase", "lowest.a", "lowest.l", "lowest.r", "n", "lowest.score")
