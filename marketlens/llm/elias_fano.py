"""Elias-Fano code of an ascending list of integers, with select.

Each value is split: its low bits are packed at a fixed width, its high part
is written in unary in a bit string, where the i-th one stands at position
``high + i``. That takes about ``2 + log2(universe / count)`` bits a value.
The position of every ``STEP``-th one is kept, so one value is found by
reading a few bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 64


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Codes ascending non-negative integers (ties allowed)."""
        v = np.asarray(values, dtype=np.int64)
        if not len(v):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(v[-1] // len(v)).bit_length() - 1)
        bits = (v[:, None] >> np.arange(low_bits)) & 1
        ones = (v >> low_bits) + np.arange(len(v))
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(
            len(v),
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::STEP].astype("<u4").tobytes(),
        )

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), dtype=np.int64)
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (np.frombuffer(self.low, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value (from 0)."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        first = int(np.frombuffer(self.samples, "<u4")[i // STEP])
        rest, byte = i % STEP, first >> 3
        word = self.high[byte] >> (first & 7) << (first & 7)
        while word.bit_count() <= rest:
            rest -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(rest):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return ((one - i) << self.low_bits) | int(self._low(np.array([i]))[0])

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        i = np.arange(self.count)
        return ((ones - i) << self.low_bits) | self._low(i)
