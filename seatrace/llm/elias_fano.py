"""Elias-Fano coding of sorted integers, with vectorised access and successor search."""

from __future__ import annotations

from functools import cached_property

import numpy as np


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(universe / n)`` bits per value.

    Low bits are stored as they are.  High parts are counted in unary in a bit
    vector: a one per value and a zero per step of the high part.  All arrays can
    lie in memory-mapped storage.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.zeros = size, low_bits, low, high, zeros

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(universe // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        part = (values & ((1 << low_bits) - 1)).astype(np.uint64)
        place = np.arange(n) * low_bits
        shift = (place & 63).astype(np.uint64)
        np.bitwise_or.at(low, place >> 6, part << shift)
        spill = shift + np.uint64(low_bits) > 64
        np.bitwise_or.at(low, (place[spill] >> 6) + 1, part[spill] >> (np.uint64(64) - shift[spill]))
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros((n + (universe >> low_bits) + 2) // 64 + 1, np.uint64)
        np.bitwise_or.at(high, ones >> 6, np.uint64(1) << (ones & 63).astype(np.uint64))
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))[:-1]
        return cls(n, low_bits, low, high, zeros.astype(np.uint32))

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.int64)
        place = i * self.low_bits
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        value = self.low[word] >> shift
        after = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((value | after) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    @staticmethod
    def _select(words: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Position of the k-th set bit (from 0) of each word."""
        at = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
            up = k >= count
            k = k - count * up
            at += width * up
            words = np.where(up, words >> np.uint64(width), words)
        return at

    @cached_property
    def _begins(self) -> np.ndarray:
        """Index of the first value of each high part, from the places of the zeros in the bit vector."""
        zeros = np.flatnonzero(np.unpackbits(self.high.astype("<u8").view(np.uint8), bitorder="little") == 0)
        return np.append(0, zeros - np.arange(len(zeros))).astype(np.uint32)

    def _begin(self, high: np.ndarray) -> np.ndarray:
        """Index of the first value whose high part is at least ``high``."""
        return self._begins[high].astype(np.int64)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Index of the first value that is at least ``x`` and shares its high part, or the next after those."""
        return self._successor(np.asarray(x, np.int64))[0]

    def _successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``successor`` returns, and where the values end that share the high part."""
        high, wanted = x >> self.low_bits, x & ((1 << self.low_bits) - 1)
        at, end = self._begin(high), self._begin(high + 1)
        live = np.flatnonzero(at < end)
        low, up, wanted = at[live], end[live], wanted[live]
        while len(live):
            middle = (low + up) >> 1
            right = self._low(middle) < wanted
            low, up = np.where(right, middle + 1, low), np.where(right, up, middle)
            at[live] = low
            more = np.flatnonzero(low < up)
            live, low, up, wanted = live[more], low[more], up[more], wanted[more]
        return at, end

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of ``x`` in the sequence, or -1."""
        x = np.asarray(x, np.int64)
        if not self.size or not len(x):
            return np.full(len(x), -1)
        at, end = self._successor(x)
        same = (at < end) & (self._low(np.minimum(at, self.size - 1)) == (x & ((1 << self.low_bits) - 1)))
        return np.where(same, at, -1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at ``i``."""
        i = np.asarray(i, np.int64)
        ones = np.arange(len(self.zeros)) * 64 - self.zeros.astype(np.int64)
        word = np.searchsorted(ones, i, "right") - 1
        place = word * 64 + self._select(self.high[word], i - ones[word])
        return ((place - i) << self.low_bits) | self._low(i)
