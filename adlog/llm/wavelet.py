"""A sequence of token ids as a wavelet matrix: one plane of bits per binary digit.

Plane by plane, from the highest digit down, the ids are parted by that digit, those with a 0
first, order kept. With the number of ones before each block of a plane, any id can be read,
an id's occurrences counted up to any place, and its k-th occurrence found, all from the packed
planes and in a number of steps that depends on the digits alone.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

BLOCK_BYTES = 64


class WaveletMatrix:
    """Read access to ``length`` ids below ``2 ** len(planes)``; ``planes`` holds packed bits."""

    def __init__(self, planes: np.ndarray, length: int) -> None:
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of these ids, with as many planes as the largest has digits."""
        digits = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = np.zeros((digits, -(-len(ids) // 8)), np.uint8)
        for row, digit in enumerate(reversed(range(digits))):
            ones = (rest & rest.dtype.type(1 << digit)) != 0
            planes[row] = np.packbits(ones)
            rest = np.concatenate((rest[~ones], rest[ones]))
        return cls(planes, len(ids))

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> WaveletMatrix:
        width = -(-length // 8)
        return cls(np.frombuffer(data, np.uint8).reshape(len(data) // width if width else 0, width), length)

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    @cached_property
    def _before(self) -> np.ndarray:
        """Ones in each plane before each of its blocks."""
        blocks = -(-self.planes.shape[1] // BLOCK_BYTES)
        padded = np.zeros((len(self.planes), blocks * BLOCK_BYTES), np.uint8)
        padded[:, : self.planes.shape[1]] = np.bitwise_count(self.planes)
        return np.pad(np.cumsum(padded.reshape(len(self.planes), blocks, BLOCK_BYTES).sum(2, dtype=np.int64), 1), ((0, 0), (1, 0)))

    def _ones(self, row: int, end: int) -> int:
        """Ones in a plane before position ``end``."""
        block, byte = end // 8 // BLOCK_BYTES, end // 8
        inside = np.bitwise_count(self.planes[row, block * BLOCK_BYTES : byte]).sum(dtype=np.int64)
        rest = int(self.planes[row, byte] >> (8 - end % 8)).bit_count() if end % 8 else 0
        return int(self._before[row, block] + inside) + rest

    def _zeros(self, row: int) -> int:
        return self.length - int(self._before[row, -1])

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for row in range(len(self.planes)):
            one = self.planes[row, at // 8] >> (7 - at % 8) & 1
            value = value * 2 + int(one)
            at = self._zeros(row) + self._ones(row, at) if one else at - self._ones(row, at)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie below the last plane."""
        low, high = 0, end
        for row in range(len(self.planes)):
            if value >> (len(self.planes) - 1 - row) & 1:
                low, high = (self._zeros(row) + self._ones(row, x) for x in (low, high))
            else:
                low, high = (x - self._ones(row, x) for x in (low, high))
        return low, high

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end``, or in all."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, self.length if end is None else end)
        return high - low

    def find(self, value: int, k: int = 0) -> int:
        """The position of an id's occurrence number ``k``, from 0; -1 if it has no more."""
        if not 0 <= k < self.count(value):
            return -1
        at = self._range(value, self.length)[0] + k
        for row in reversed(range(len(self.planes))):
            if value >> (len(self.planes) - 1 - row) & 1:
                at = self._place(row, at - self._zeros(row), True)
            else:
                at = self._place(row, at, False)
        return at

    def _place(self, row: int, k: int, one: bool) -> int:
        """The position of bit number ``k`` of its kind in a plane."""
        starts = self._before[row]
        if not one:
            starts = np.arange(len(starts)) * BLOCK_BYTES * 8 - starts
        block = int(np.searchsorted(starts, k, "right")) - 1
        bits = np.unpackbits(self.planes[row, block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES])
        return block * BLOCK_BYTES * 8 + int(np.flatnonzero(bits == one)[k - starts[block]])

    def ids(self) -> np.ndarray:
        """All ids in order, put together from the last plane up."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.length - np.count_nonzero(ones)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << digit)
            out = above
        return out
