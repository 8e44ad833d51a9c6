"""Wavelet matrix: a sequence of integers as bit planes with rank and select.

Plane 0 holds every value's highest bit in sequence order; each further plane
holds the next bit after the values were stably split by the one before,
zeros first. A sequence of n values of b bits takes n * b bits plus one count
per 512 bits, and single values, counts and occurrences are found without
unpacking it.
"""

from __future__ import annotations

import struct

import numpy as np

_MAGIC = b"WMX1"
# Bits between two stored counts of ones.
_BLOCK = 512
_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint16)


class WaveletMatrix:
    def __init__(self, length: int, zeros: np.ndarray, ranks: np.ndarray, planes: np.ndarray):
        self.length, self.zeros, self.ranks, self.planes = length, zeros, ranks, planes

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of non-negative ``values`` below ``2 ** bits``."""
        n = len(values)
        blocks = n // _BLOCK + 1
        zeros = np.zeros(bits, dtype="<u4")
        ranks = np.zeros((bits, blocks), dtype="<u4")
        planes = np.zeros((bits, blocks * _BLOCK // 8), dtype=np.uint8)
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            ones = (values >> (bits - 1 - level)) & 1 == 1
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            counts = _ONES[planes[level]].reshape(blocks, -1).sum(axis=1)
            ranks[level, 1:] = np.cumsum(counts)[:-1]
            values = np.concatenate([np.compress(~ones, values), np.compress(ones, values)])
            zeros[level] = n - np.count_nonzero(ones)
        return cls(n, zeros, ranks, planes)

    def to_bytes(self) -> bytes:
        head = _MAGIC + struct.pack("<IB", self.length, len(self.zeros))
        return b"".join([head, self.zeros.tobytes(), self.ranks.tobytes(), self.planes.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        length, bits = struct.unpack_from("<IB", data, 4)
        blocks, at = length // _BLOCK + 1, 9
        zeros = np.frombuffer(data, "<u4", bits, at)
        ranks = np.frombuffer(data, "<u4", bits * blocks, at + zeros.nbytes).reshape(bits, blocks)
        planes = np.frombuffer(data, np.uint8, offset=at + zeros.nbytes + ranks.nbytes).reshape(bits, -1)
        return cls(length, zeros, ranks, planes)

    def _rank(self, level: int, position: int) -> int:
        """Ones before ``position`` in a plane."""
        block, plane = position // _BLOCK, self.planes[level]
        whole = int(_ONES[plane[block * _BLOCK // 8 : position // 8]].sum())
        part = int(_ONES[plane[position // 8] >> (8 - position % 8)]) if position % 8 else 0
        return int(self.ranks[level, block]) + whole + part

    def _descend(self, level: int, position: int, one: bool) -> int:
        ones = self._rank(level, position)
        return int(self.zeros[level]) + ones if one else position - ones

    def _bit(self, level: int, position: int) -> bool:
        return bool(self.planes[level, position // 8] >> (7 - position % 8) & 1)

    def access(self, position: int) -> int:
        """The value at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level in range(len(self.zeros)):
            bit = self._bit(level, position)
            value = value << 1 | bit
            position = self._descend(level, position, bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the last plane's order has the occurrences of ``value`` before ``end``."""
        first, last, bits = 0, end, len(self.zeros)
        if value >> bits:
            return 0, 0
        for level in range(bits):
            one = bool(value >> (bits - 1 - level) & 1)
            first, last = self._descend(level, first, one), self._descend(level, last, one)
        return first, last

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before ``end`` (default: in the whole sequence)."""
        first, last = self._range(value, self.length if end is None else end)
        return last - first

    def locate(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of ``value``, counted from 0."""
        first, last = self._range(value, self.length)
        if not 0 <= k < last - first:
            raise IndexError(k)
        position = first + k
        for level in reversed(range(len(self.zeros))):
            zeros = int(self.zeros[level])
            one = position >= zeros
            position = self._select(level, position - zeros if one else position, one)
        return position

    def _select(self, level: int, k: int, one: bool) -> int:
        """Position of the k-th one (or zero) of a plane."""
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        size = _BLOCK // 8
        bits = np.unpackbits(self.planes[level, block * size : (block + 1) * size]) == one
        return block * _BLOCK + int(np.flatnonzero(bits)[k - int(before[block])])

    def values(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the last plane to the first."""
        bits = len(self.zeros)
        out = np.zeros(self.length, dtype=np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            before, zeros = np.empty_like(out), int(self.zeros[level])
            before[np.flatnonzero(~ones)] = out[:zeros]
            before[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << (bits - 1 - level))
            out = before
        return out.astype("<u4")
