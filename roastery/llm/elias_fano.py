"""Elias-Fano coding of sorted numbers: about 2 + log2(largest / count) bits
each, with any single number read without decoding the others."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQQQ")  # count, low bits of each number, bytes of low bits, bytes of high bits
SAMPLE = 512  # every 512th high bit's place is kept, so that select() starts near its target


class EliasFano:
    """A non-decreasing sequence of unsigned numbers.

    Each number's low bits are stored as they are.  Its high part is a one in
    a bit string, at the place ``high part + index``.
    """

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.width, self.low, self.high, self.samples = count, width, low, high, samples

    @classmethod
    def encode(cls, values) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            empty = np.zeros(0, np.uint8)
            return cls(0, 0, empty, empty, np.zeros(0, np.uint64))
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(width)) + np.arange(n, dtype=np.uint64)
        marks = np.zeros(int(places[-1]) + 1, np.uint8)
        marks[places] = 1
        return cls(n, width, low, np.packbits(marks, bitorder="little"), places[::SAMPLE])

    def to_bytes(self) -> bytes:
        head = HEADER.pack(self.count, self.width, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``at``, and where the next one begins."""
        count, width, n_low, n_high = HEADER.unpack_from(data, at)
        at += HEADER.size
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        at += n_low + n_high
        samples = np.frombuffer(data, "<u8", -(-count // SAMPLE), at)
        return cls(count, width, low, high, samples), at + 8 * len(samples)

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        byte, wanted = start // 8, i % SAMPLE
        wanted += int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: start % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if wanted < len(ones):
                place = byte * 8 + int(ones[wanted])
                break
            wanted, byte = wanted - len(ones), byte + 64
        first = i * self.width
        bits = np.unpackbits(self.low[first // 8 : (first + self.width + 7) // 8], bitorder="little")
        bits = bits[first % 8 : first % 8 + self.width]
        return ((place - i) << self.width) | sum(1 << k for k in np.flatnonzero(bits).tolist())

    def decode(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count].astype(np.uint64)
        values = (places - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.width)
        if self.width:
            bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.width].reshape(-1, self.width)
            for k in range(self.width):
                values |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return values
