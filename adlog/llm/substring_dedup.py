"""Removing passages that already stand earlier in the corpus.

A window is ``window`` consecutive words of one text. Words covered by a window
whose word sequence also starts earlier (smaller doc_id, or earlier in the same
document) are removed; windows are judged on the texts as they came in.

Repeats are found level by level, each level twice as long as the one before:

1. Seeds are windows of half the length. One seed is picked per full window by its
   content alone (the smallest hash), so equal windows pick equal seeds and about a
   sixth of all positions is enough. A seed that occurs once ends here.
2. Seeds that repeat are extended to all full windows that picked them. Stretches
   that are equal as a whole are settled as a whole: the first stays, the others go.
3. The windows of the stretches that stay are compared one by one. None is extended
   further, because a longer repeat is covered by its windows.

Rows travel by hash. Before the shuffle each task settles what repeats among its own
texts, so a passage that a third of all documents share arrives as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlog.llm.frames import id_or_sentinel, stored, unused
from adlog.llm.text import _power_tables, mix, slices, text_bytes, whole_windows, window_codes, word_codes, words

WINDOW = 20
TASK_ROWS = 2_000_000

_LOW = np.int64(0xFFFFFFFF)
_STRETCH = "route long, content long, id long, at long, size int, state byte"
_ALONE, _REPEATED, _GONE = 0, 1, 2


def _running(op: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``op`` over each ``length`` consecutive values."""
    done, out = 1, values
    while done < length:
        step = min(done, length - done)
        out = op(out[: len(out) - step], out[step:])
        done += step
    return out


def _table(route, content, ids, at, size, state) -> dict[str, np.ndarray]:
    return {"route": route.view(np.int64), "content": content.view(np.int64), "id": ids, "at": at,
            "size": size.astype(np.int32), "state": state.astype(np.int8)}


def _settle(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Marks every row with whether its route repeats, and whether equal content stands earlier.

    Copies of one row (the same place of a document that the table holds twice) are no repeat.
    """
    order = np.lexsort((rows["at"] & _LOW, rows["id"], rows["content"], rows["route"], rows["state"] == _GONE))
    rows = {k: v[order] for k, v in rows.items()}
    n = len(order)
    if not n:
        return rows
    open_ = rows["state"] != _GONE
    place = lambda i, j: (rows["id"][i] == rows["id"][j]) & (rows["at"][i] == rows["at"][j])
    new_route = np.ones(n, bool)
    new_route[1:] = rows["route"][1:] != rows["route"][:-1]
    new_content = new_route.copy()
    new_content[1:] |= rows["content"][1:] != rows["content"][:-1]
    head = np.maximum.accumulate(np.where(new_route, np.arange(n), 0))
    group = np.cumsum(new_route) - 1
    twice = np.zeros(group[-1] + 1, bool)
    twice[group[open_ & (~place(np.arange(n), head) | (rows["state"] == _REPEATED))]] = True
    first = np.maximum.accumulate(np.where(new_content, np.arange(n), 0))
    later = open_ & ~place(np.arange(n), first)
    rows["state"] = np.where(~open_ | later, _GONE, np.where(twice[group], _REPEATED, _ALONE)).astype(np.int8)
    return rows


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def _settled_per_task(parts: Iterable[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows settled against each other as far as memory allows; what is gone travels by its document."""
    held: list[dict[str, np.ndarray]] = []
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = _settle(_joined(held))
        gone = rows["state"] == _GONE
        rows["route"][gone] = mix((rows["id"][gone] + rows["at"][gone]).view(np.uint64)).view(np.int64)
        rows["content"][gone] = 0
        table = pa.RecordBatch.from_pydict(rows)
        yield from (table.slice(i, 50_000) for i in range(0, table.num_rows, 50_000))

    for part in parts:
        held.append(part)
        size += len(part["id"])
        if size >= TASK_ROWS:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def _seed_windows(codes: np.ndarray, full: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The seeds' hashes, and the first and last full window that picked each seed."""
    seeds = window_codes(codes, window // 2)
    span = window - window // 2 + 1
    picked = np.where(full[: len(codes) - window + 1], _running(np.minimum, seeds, span), np.uint64(0))
    padded = np.concatenate((np.zeros(span - 1, np.uint64), picked, np.zeros(span - 1, np.uint64)))
    at = np.flatnonzero((_running(np.maximum, padded, span) == seeds) & (seeds != 0))
    low, high = np.full(len(at), -1), np.full(len(at), -1)
    for back in range(span):
        hit = padded[at + span - 1 - back] == seeds[at]
        low[hit] = at[hit] - back
        high[hit & (high < 0)] = at[hit & (high < 0)] - back
    return seeds[at], low, high


def _places(batch: pa.RecordBatch, found, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and place of words: the place holds a check of the whole text above the word's number."""
    owner = np.searchsorted(found.first, index, "right") - 1
    ids = batch.column("id").to_numpy(zero_copy_only=False)[owner]
    return ids, (_checks(found)[owner] << np.int64(32)) + index - found.first[owner]


def _checks(found) -> np.ndarray:
    """31 bits of each text's words, to tell texts apart that share one id."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_codes(found), dtype=np.uint64)))
    return (mix(sums[found.first[1:]] - sums[found.first[:-1]]) >> np.uint64(33)).astype(np.int64)


def _stretches(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            codes = word_codes(found)
            full = whole_windows(found, window)
            if not full.any():
                continue
            seed, low, high = _seed_windows(codes, full, window)
            power, inverse = _power_tables(len(codes) + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)], dtype=np.uint64)))
            content = mix((sums[high + window] - sums[low]) * inverse[low] + (high - low).astype(np.uint64))
            ids, at = _places(batch, found, low)
            yield _table(seed, content, ids, at, high - low + window, np.zeros(len(low)))

    return lambda batches: _settled_per_task(of(batches))


def _after_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The verdict on all rows of a partition; every route lies in one partition."""
    parts = [{k: b.column(k).to_numpy(zero_copy_only=False) for k in b.schema.names} for b in batches if b.num_rows]
    if parts:
        rows = _settle(_joined(parts))
        held = rows["state"] != _ALONE
        table = pa.RecordBatch.from_pydict({k: rows[k][held] for k in ("id", "at", "size", "state")})
        yield from (table.slice(i, 50_000) for i in range(0, table.num_rows, 50_000))


def _spans_of(column: pa.Array, row: int, check: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the spans listed for a row, without those of another text under its id."""
    if not column[row].is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    listed = column[row].values
    at, size = (listed.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    own = at >> np.int64(32) == check
    return at[own] & _LOW, size[own]


def _windows(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            checks, wanted = _checks(found), np.zeros(len(found.start) + 1, np.int64)
            for i in range(batch.num_rows):
                at, size = _spans_of(batch.column("spans"), i, checks[i])
                np.add.at(wanted, found.first[i] + at, 1)
                np.add.at(wanted, found.first[i] + at + size - window + 1, -1)
            index = np.flatnonzero(np.cumsum(wanted)[:-1])
            if len(index):
                codes = word_codes(found)
                ids, at = _places(batch, found, index)
                again = window_codes(mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), window)
                yield _table(window_codes(codes, window)[index], again[index], ids, at, np.full(len(index), window), np.zeros(len(index)))

    return lambda batches: _settled_per_task(of(batches))


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"))
        checks, (data, offsets) = _checks(found), text_bytes(batch.column("text"))
        data, texts, removed = data.tobytes(), [], np.zeros(batch.num_rows, np.int64)
        for i in range(batch.num_rows):
            own = data[offsets[i] : offsets[i + 1]].split()
            at, size = _spans_of(batch.column("spans"), i, checks[i])
            if len(at):
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                keep = np.cumsum(change)[:-1] == 0
                removed[i] = len(own) - keep.sum()
                own = compress(own, keep.tolist())
            texts.append(b" ".join(own).decode())
        made = {"kept": pa.array(texts, pa.string()), "total": pa.array(found.counts), "gone": pa.array(removed)}
        rest = {x: batch.column(x) for x in batch.schema.names if x not in ("text", "spans")}
        yield pa.RecordBatch.from_pydict(rest | made)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    listed = spans.groupBy("id").agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    return texts.join(listed, "id", how)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``.

    The kept words of a text are joined by one space. ``n_words`` and ``n_removed`` count its
    words before, and those removed; columns of these names are replaced, others are passed on.

    Null and empty texts become empty and count no words. A null doc_id comes before all others.
    Rows that are exact copies of one another, id included, count as one document and keep the
    same words; rows with different texts under one id are judged by where their windows start.
    """
    rest = unused(docs, "row")
    texts = docs.select(id_or_sentinel().alias("id"), "text")
    moved = texts.mapInArrow(_stretches(window), _STRETCH)
    settled = stored(moved.repartition("route").mapInArrow(_after_shuffle, "id long, at long, size int, state byte"), "stretches")
    stay = settled.where(F.col("state") == _REPEATED)
    open_ = _with_spans(texts, stay, "inner").mapInArrow(_windows(window), _STRETCH)
    later = open_.repartition("route").mapInArrow(_after_shuffle, "id long, at long, size int, state byte")
    gone = settled.unionByName(later).where(F.col("state") == _GONE)
    whole = docs.select(id_or_sentinel().alias("id"), "text", F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias(rest))
    joined = _with_spans(whole, gone, "left")
    schema = StructType([joined.schema["id"], joined.schema[rest]]).add("kept", "string").add("total", "long").add("gone", "long")
    kept = joined.mapInArrow(_kept_texts, schema)
    own = [F.col("kept").alias(x) if x == "text" else F.col(f"`{rest}`.`{x}`").alias(x) for x in docs.columns]
    made = {"n_words": "total", "n_removed": "gone"}
    return kept.select(*(c for c, x in zip(own, docs.columns, strict=True) if x.lower() not in made), *(F.col(v).alias(k) for k, v in made.items()))
