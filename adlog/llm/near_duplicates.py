"""Groups of documents whose texts are nearly the same.

A document's set holds its distinct shingles (runs of ``shingle`` words, A-Z lower-cased);
two documents are linked when their sets' Jaccard similarity reaches the threshold, and a
group is everything reachable over links.

Candidates come from min-max hashing: every permutation of the shingles yields two signature
values, the smallest and the largest hash, so half the hash evaluations fill the signature.
Signatures are cut into bands; documents that agree on a band are candidates. With 42 bands of
six values a pair at similarity 0.8 is missed with a probability of about 3 in a million.

No pair list is ever made. Equal sets are first reduced to their smallest document. A band's
members are linked to its smallest member, which gives families: every true link lies inside
one. Links are then confirmed on the full sets, family by family, by growing groups: a document
is compared only with those of its family that no group has reached yet. Large families are
dealt out in blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.llm.frames import NO_ID, id_or_sentinel, stored, unused
from adlog.llm.text import SLICE_TEXTS, mix, owners, ragged, slices, whole_windows, window_codes, word_codes, words
from adlog.operators.linking import component_parents

SHINGLE = 5
SIMILARITY = 80
BANDS = 42
ROWS = 6
BLOCK_SHINGLES = 2_000_000
TASK_KEYS = 4_000_000

_HASH_BITS = np.uint64(64 - SLICE_TEXTS.bit_length() + 1)
_random = np.random.default_rng(77)
_FLIPS = _random.integers(0, 2**32, BANDS * ROWS // 2, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, text by text, and where each text's begin.

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    found = words(texts)
    codes = word_codes(found, lower=True)
    full = whole_windows(found, length)
    owner = owners(found)
    parts, owned = [window_codes(codes, length)[full[: max(0, len(codes) - length + 1)]]], [owner[full]]
    for count in range(1, length):
        short = np.flatnonzero(found.counts == count)
        if len(short):
            whole = window_codes(codes, count)[found.first[short]]
            parts.append(mix(whole + np.uint64(count)))
            owned.append(short)
    # Text number above, 52 bits of hash below: one sort orders by text and brings equal shingles together.
    keys = np.unique(np.concatenate(owned).astype(np.uint64) << _HASH_BITS | np.concatenate(parts) >> (np.uint64(64) - _HASH_BITS))
    first = np.searchsorted(keys >> _HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), first


def _band_keys(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key per text and band; no text may be empty of shingles."""
    low = mix(codes).astype(np.uint32)
    out = np.empty((len(first) - 1, BANDS), np.uint64)
    key = np.zeros(len(first) - 1, np.uint64)
    for i in range(len(_FLIPS)):
        drawn = (low ^ _FLIPS[i]) * _FACTORS[i]
        smallest, largest = np.minimum.reduceat(drawn, first[:-1]), np.maximum.reduceat(drawn, first[:-1])
        key = mix(key + (smallest.astype(np.uint64) << np.uint64(32) | largest))
        if (i + 1) % (ROWS // 2) == 0:
            out[:, i // (ROWS // 2)] = mix(key + np.uint64(i))
            key = np.zeros(len(first) - 1, np.uint64)
    return out


def _fingerprints(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, first = _shingles(batch.column("text"), length)
            size = np.diff(first)
            sums = []
            for salt in (1, 2):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(salt)), dtype=np.uint64)))
                sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
            some = np.flatnonzero(size)
            bands = np.zeros((len(size), BANDS), np.uint64)
            if len(some):
                bands[some] = _band_keys(codes, np.append(first[some], len(codes)))
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "size": pa.array(size), "set_a": pa.array(sums[0]), "set_b": pa.array(sums[1]), "bands": listed})

    return of


def _to_smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of key and id, each with the smallest id of its key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    head = np.ones(len(keys), bool)
    head[1:] = keys[1:] != keys[:-1]
    return keys, ids, ids[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(keys) else ids


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(route, id, hub)``: one row without hub for each band key of the task, and a finished link
    for every other document with that key. So a band that a third of all rows share stays small."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        keys, ids, hubs = _to_smallest(np.concatenate([k for k, _ in held]), np.concatenate([i for _, i in held]))
        linked = ids != hubs
        route = np.where(linked, mix(ids.view(np.uint64)).view(np.int64), keys)
        table = pa.RecordBatch.from_arrays([pa.array(route), pa.array(ids), pa.array(hubs, mask=~linked)], ["route", "id", "hub"])
        yield from (table.slice(i, 50_000) for i in range(0, table.num_rows, 50_000))

    for batch in batches:
        held.append((batch.column("bands").flatten().to_numpy(), np.repeat(batch.column("id").to_numpy(), BANDS)))
        size += batch.num_rows * BANDS
        if size >= TASK_KEYS:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def _hub_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(src, dst)`` from each document to the smallest that shares a band with it."""
    table = pa.Table.from_batches(batches, pa.schema([("route", pa.int64()), ("id", pa.int64()), ("hub", pa.int64())]))
    done = table.column("hub").is_valid()
    open_ = table.filter(pa.compute.invert(done))
    _, ids, hubs = _to_smallest(open_.column("route").to_numpy(), open_.column("id").to_numpy())
    table = table.filter(done)
    src, dst = np.concatenate((ids, table.column("id").to_numpy())), np.concatenate((hubs, table.column("hub").to_numpy()))
    pairs = np.unique(np.stack((src, dst), 1)[src != dst], axis=0)
    out = pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])
    yield from (out.slice(i, 50_000) for i in range(0, out.num_rows, 50_000))


def _grown_groups(codes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set of its group, links confirmed by exact counts.

    Two sets that are similar enough share one of the rarest shingles of each, if so many are taken that the rest
    is smaller than what they must share. So a set is compared with those that have one of its rarest, or with all
    of about its size if these are fewer.
    """
    size = np.diff(first)
    _, codes, uses = np.unique(codes, return_inverse=True, return_counts=True)
    rarity = np.empty(len(uses), np.int64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(len(uses))
    codes = rarity[codes]
    order = np.argsort(size, kind="stable")
    codes = np.concatenate([np.sort(codes[first[i] : first[i + 1]]) for i in order])
    size, starts = size[order], np.concatenate(([0], np.cumsum(size[order])))
    rarest = size + (-size * percent) // 100 + 1
    owner = np.repeat(np.arange(len(size)), rarest)
    listed = codes[ragged(starts[:-1], rarest)]
    having = owner[np.argsort(listed, kind="stable")]
    list_size = np.bincount(listed, minlength=len(uses))
    list_start = np.cumsum(list_size) - list_size
    group, present = np.full(len(size), -1), np.zeros(len(uses), bool)
    for seed in range(len(size)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        reached = [seed]
        while reached:
            at = reached.pop()
            # Sets of less than the threshold's share of the other's size cannot be that similar.
            low = np.searchsorted(size * 100, size[at] * percent, "left")
            high = np.searchsorted(size * percent, size[at] * 100, "right")
            free = low + np.flatnonzero(group[low:high] < 0)
            if not len(free):
                continue
            own = codes[starts[at] : starts[at + 1]]
            rare = own[: rarest[at]]
            if list_size[rare].sum() < len(free):
                free = np.unique(having[ragged(list_start[rare], list_size[rare])])
                free = free[(free >= low) & (free < high) & (group[free] < 0)]
                if not len(free):
                    continue
            present[own] = True
            if len(free) * 2 > high - low:
                shared = np.add.reduceat(present[codes[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)[free - low]
            else:
                shared = np.array([np.count_nonzero(present[codes[starts[i] : starts[i + 1]]]) for i in free])
            present[own] = False
            near = free[100 * shared >= percent * (size[at] + size[free] - shared)]
            group[near] = seed
            reached.extend(near.tolist())
    root = np.empty(len(size), np.int64)
    root[order] = order[group]
    return root


def _confirmed(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each ``(family, one, two)``; a partition's rows come sorted by these."""

    def links(ids: list[np.ndarray], sets: list[np.ndarray]) -> pa.RecordBatch:
        first = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        root = _grown_groups(np.concatenate(sets), first, percent)
        every = np.array(ids)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(every[linked]), pa.array(every[root[linked]])], ["src", "dst"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in slices(batches):
            codes, first = _shingles(batch.column("text"), length)
            keys = zip(*(batch.column(x).to_pylist() for x in ("family", "one", "two")), strict=True)
            for i, (key, doc) in enumerate(zip(keys, batch.column("id").to_pylist(), strict=True)):
                if key != group:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    group, ids, sets = key, [], []
                if first[i + 1] > first[i]:
                    ids.append(doc)
                    sets.append(codes[first[i] : first[i + 1]])
        if len(ids) > 1:
            yield links(ids, sets)

    return of


def _blocks(total: Column) -> Column:
    return F.ceil(total / BLOCK_SHINGLES).cast("int")


def _families(texts: DataFrame, chosen: DataFrame, parents: DataFrame) -> DataFrame:
    """``(family, one, two, id, text)``: the texts of each family, once for each pair of blocks."""
    member = parents.select(F.col("src").alias("id"), F.col("dst").alias("family"))
    member = member.unionByName(parents.select(F.col("dst").alias("id"), F.col("dst").alias("family")).distinct())
    member = member.join(chosen.select("id", "size"), "id")
    blocks = member.groupBy("family").agg(_blocks(F.sum("size")).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own))
    member = member.join(blocks, "family").select("id", "family", own.alias("own"), F.explode(others).alias("other"))
    member = member.select("id", "family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return texts.join(member, "id").select("family", "one", "two", "id", "text")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row: the smallest doc_id reachable over links.

    Documents are linked when ``100 * shared >= percent * union`` over their shingle sets.
    Null texts and texts without words have no shingles and are linked with nothing. A null
    doc_id sorts before all others, and its group has a null component_id. Rows that share a
    doc_id are one document: whatever either is linked with belongs to its group.
    """
    texts = docs.select(id_or_sentinel().alias("id"), "text")
    prints = stored(texts.mapInArrow(_fingerprints(shingle), "id long, size long, set_a long, set_b long, bands array<long>"), "fingerprints")
    same = ["set_a", "set_b"]
    chosen = stored(prints.where("size > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")), "chosen")
    shared = chosen.select("id", "bands").mapInArrow(_band_rows, "route long, id long, hub long").repartition("route")
    families = component_parents(shared.mapInArrow(_hub_links, "src long, dst long"))
    members = _families(texts, chosen.groupBy("id").agg(F.sum("size").alias("size")), families)
    dealt = members.repartition("family", "one", "two").sortWithinPartitions("family", "one", "two")
    links = dealt.mapInArrow(_confirmed(shingle, percent), "src long, dst long")
    copies = prints.select("id", "size", *same).join(chosen.select(*same, F.col("id").alias("src")), same, "left")
    own_links = copies.groupBy("id").agg(F.min("src").alias("low"), F.max("src").alias("high")).where("low != high").select(F.col("low").alias("src"), F.col("high").alias("dst"))
    parents = component_parents(links.unionByName(own_links))
    group = copies.join(parents, "src", "left").select("id", "size", F.coalesce("dst", "src", "id").alias("root"))
    real = lambda name: F.when(F.col(name) != F.lit(NO_ID), F.col(name))
    return group.select(real("id").alias("doc_id"), F.col("size").alias("n_shingles"), real("root").alias("component_id"))


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Rows that share this doc_id all stay, and so do texts without words.
    """
    kept = near_duplicate_groups(docs, shingle, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    mark = unused(docs, "kept_id")
    ids = kept.select(id_or_sentinel().alias(mark)).distinct()
    return docs.join(ids, id_or_sentinel() == F.col(mark), "left_semi")
