"""A wavelet matrix over token ids: bit-planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two entries of the rank directory


class WaveletMatrix:
    """Token ids as bit-planes, highest bit first, each sorted by the bits above it.

    After every plane the ids are dealt anew: first those whose bit is 0,
    then those whose bit is 1, both in their order.  Following one id's bits
    through the planes therefore needs only counts of ones, which a small
    directory gives.  ``planes`` holds the planes end to end, ``zeros`` the
    number of zeros of each and ``ones`` the ones before every block.
    """

    def __init__(self, size: int, zeros: list[int], planes: bytes, ones: bytes):
        self.size, self.zeros = size, zeros
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(len(zeros), -1)
        self.ones = np.frombuffer(ones, dtype="<u4").reshape(len(zeros), -1)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """Planes for ids below ``2 ** width``."""
        planes, zeros, ones = [], [], []
        padded = -(-max(len(ids), 1) // BLOCK) * BLOCK // 8
        for bit in range(width - 1, -1, -1):
            high = ids & ids.dtype.type(1 << bit) != 0
            plane = np.zeros(padded, dtype=np.uint8)
            packed = np.packbits(high)
            plane[:len(packed)] = packed
            counts = np.bitwise_count(plane).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            low = ids.take(np.flatnonzero(~high))  # for mixed bits, places are faster than a mask
            ids = np.concatenate((low, ids.take(np.flatnonzero(high))))
            planes.append(plane)
            zeros.append(len(low))
            ones.append(np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u4"))
        return cls(len(ids), zeros, b"".join(planes), b"".join(ones))

    def sequence(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit integers."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            high = np.unpackbits(plane, count=self.size).view(bool)
            dealt, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~high)] = dealt[:zeros]
            ids[np.flatnonzero(high)] = dealt[zeros:] | ids.dtype.type(1 << bit)
        return ids.astype("<u4")

    def __getitem__(self, at: int) -> int:
        """The id at one position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level, at >> 3] >> (7 - (at & 7)) & 1)
            before = self._ones_before(level, at)
            at = zeros + before if bit else at - before
            value = value << 1 | bit
        return value

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (everywhere by default)."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of a token's occurrence number ``k``, from 0."""
        first, last = self._range(token, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            at = self._position(level, bit, at - self.zeros[level] if bit else at)
        return at

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        first = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, first), self._ones_before(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                first, end = zeros + ones[0], zeros + ones[1]
            else:
                first, end = first - ones[0], end - ones[1]
        return first, end

    def _ones_before(self, level: int, at: int) -> int:
        block = min(at // BLOCK, self.ones.shape[1] - 1)
        whole = self.planes[level, block * BLOCK // 8:at // 8]
        rest = int(self.planes[level, at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def _position(self, level: int, bit: int, k: int) -> int:
        """Position of the plane's zero or one number ``k``, from 0."""
        starts = self.ones[level] if bit else np.arange(self.ones.shape[1]) * BLOCK - self.ones[level].astype(int)
        block = int(np.searchsorted(starts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(starts[block])])
