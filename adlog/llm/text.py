"""Words and word windows of Arrow text columns, computed on whole batches at once.

Words are maximal runs of bytes other than space and the controls 0x09 to 0x0D.
Every function works on the UTF-8 buffer that Arrow already holds, so no Python
object is made per word. Batches are cut into slices of bounded size first, and
memory follows the slice (or the longest single text), not the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096

_random = np.random.default_rng(20240611)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII signs that may stand around a word and are not part of it.
_SIGN = np.zeros(256, bool)
_SIGN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of the texts of one slice; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each text in them; null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if len(texts) == 0 or texts.buffers()[1] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if values is None else np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold ``limit`` bytes at most, or a single text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows, at + SLICE_TEXTS)
            yield batch.slice(at, to - at)
            at = to


def words(texts: pa.Array, outside: np.ndarray = _IS_SPACE) -> Words:
    """The words of every text; ``outside`` tells for each of the 256 bytes whether it ends a word."""
    data, offsets = text_bytes(texts)
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` reads A-Z as a-z.

    A span is a polynomial of its bytes, taken from running sums over all of them.
    """
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_codes(found: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
    return span_codes(found.data, found.start, found.end, lower)


def bare_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts without signs around them, A-Z read as a-z, and their hashes."""
    found = words(texts)
    start, end = found.start, found.end
    for _ in range(3):
        start = start + (_SIGN[found.data[start]] & (start + 1 < end))
        end = end - (_SIGN[found.data[end - 1]] & (start + 1 < end))
    found = found._replace(start=start, end=end)
    return found, word_codes(found, lower=True)


def joined_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each left part followed by its right part."""
    return mix(left * _JOIN + right)


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; the last ``length - 1`` words start none."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return codes
    half = window_codes(codes, length // 2)
    size = len(codes) - length + 1
    joined = joined_codes(half[:size], half[length // 2 : length // 2 + size])
    return joined if length % 2 == 0 else joined_codes(joined, codes[length - 1 :])


def owners(found: Words) -> np.ndarray:
    """The index of each word's text."""
    return np.repeat(np.arange(len(found.first) - 1), found.counts)


def whole_windows(found: Words, length: int) -> np.ndarray:
    """True for each word from which ``length`` words of the same text follow (itself included)."""
    last = np.repeat(found.first[1:], found.counts)
    return np.arange(len(found.start)) + length <= last


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each stretch from ``first[i]`` to ``first[i + 1]``; 0 if it is empty."""
    sums = np.concatenate((np.zeros(1, np.float64), np.cumsum(values, dtype=np.float64)))
    return sums[first[1:]] - sums[first[:-1]]


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices ``first[i], first[i] + 1, ...`` (``size[i]`` of them) of every ``i``, in one array."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)
