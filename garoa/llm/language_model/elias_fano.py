"""Elias-Fano encoding of non-decreasing sequences, with vectorised lookups.

See Vigna, "Quasi-succinct indices" (WSDM 2013).
"""

from typing import NamedTuple, Self

import numpy as np

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)

# Lookup table: entry ``8 * byte + n`` is the position of that byte's n-th set bit.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_SET_BIT = np.argsort(_BITS == 0, axis=1, kind="stable").ravel()


def _nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Locate each word's n-th set bit by comparing its eight cumulative byte popcounts at once."""
    n = n.astype(np.uint64)
    cum_popcounts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    bit_offset = (
        np.bitwise_count(
            ((n * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cum_popcounts) & _BYTE_MSB_MASK
        )
        << 3
    )
    rank_in_byte = n - ((cum_popcounts << 8) >> bit_offset & 0xFF)
    return (
        bit_offset
        + _NTH_SET_BIT[
            ((words >> bit_offset & 0xFF) << 3 | rank_in_byte).view(np.int64)
        ]
    )


class EliasFano(NamedTuple):
    """A non-decreasing sequence stored in about ``3 + log2(last value / length)`` bits per value.

    The ``width`` low bits of each value are packed into ``low``. The high bits are unary-coded:
    ``high`` has a zero for each possible high part, followed by a one for each value with that part.
    Two rank directories store the number of ones and zeros before each word of ``high``.
    """

    width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, sorted array of values from 0 to 2**56."""
        count, max_value = len(values), int(values[-1])
        width = max((max_value // count).bit_length() - 1, 0)
        low_bits = np.zeros((count, width), np.uint8)
        for bit in range(width):
            low_bits[:, bit] = values >> bit & 1
        low = np.pad(np.packbits(low_bits, bitorder="little"), (0, 8))

        high_bits = np.zeros(((count + (max_value >> width) + 2) // 64 + 1) * 64, bool)
        high_bits[(values >> width) + np.arange(1, count + 1)] = True
        high = np.packbits(high_bits, bitorder="little").view(np.uint64)
        ones = np.pad(np.cumsum(np.bitwise_count(high), dtype=np.uint32), (1, 0))
        zeros = 64 * np.arange(len(ones), dtype=np.uint32) - ones
        return cls(np.array([width]), low, high, ones, zeros)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.width[0])
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        bit_offset = indices * width
        return unaligned_words[bit_offset >> 3] >> (bit_offset & 7) & (1 << width) - 1

    def _others_before(self, n: np.ndarray, ones: bool) -> np.ndarray:
        """Count zeros before the n-th one in ``high`` if ``ones``, else ones before the n-th zero."""
        directory = self.ones_before if ones else self.zeros_before
        word_idx = np.searchsorted(directory, n.astype(np.uint32), side="right") - 1
        bits = self.high[word_idx] if ones else ~self.high[word_idx]
        return 64 * word_idx + _nth_set_bit(bits, n - directory[word_idx]) - n

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = self._others_before(indices, ones=True) - 1
        return high << self.width[0] | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.width[0])
        high = np.minimum(targets >> width, int(self.zeros_before[-1]) - 2)
        low = targets & (1 << width) - 1
        start = self._others_before(high, ones=False)
        stop = self._others_before(high + 1, ones=False)
        bucket_sizes = stop - start
        for bit in reversed(range(int(bucket_sizes.max(initial=0)).bit_length())):
            active = np.flatnonzero(bucket_sizes >= 1 << bit)
            active_start = start[active]
            stride = np.minimum(stop[active] - active_start, 1 << bit)
            stride *= self._low_parts(active_start + stride - 1) < low[active]
            start[active] = active_start + stride
        return start, (start < stop) & (self._low_parts(start) == low)
