"""Compact read-only integer sequences that work in place on mapped memory."""

from __future__ import annotations

import numpy as np

# A number of so many bits lies within eight bytes, whatever bit it starts at.
MOST_BITS = 57
# Values that are packed at a time, to need little memory.
BLOCK = 1 << 16
_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
# Place of the n-th set bit of a byte, at 8 * byte + n.
_BIT = np.array([[*[k for k in range(8) if b >> k & 1], *[0] * 8][:8] for b in range(256)], np.uint8).ravel()


class PackedInts:
    """Integers of a fixed number of bits, at most MOST_BITS, back to back."""

    def __init__(self, words: np.ndarray, bits: int):
        self.bits, self.mask = bits, np.uint64((1 << bits) - 1)
        # The eight bytes from each byte on.
        self.from_byte = np.ndarray(8 * len(words) - 7, "<u8", words, strides=(1,))

    @staticmethod
    def pack(values: np.ndarray, bits: int) -> np.ndarray:
        """The 64-bit words that hold `values`, and spare ones, as reads take eight bytes."""
        if bits > MOST_BITS:
            raise ValueError(f"{bits} bits are more than {MOST_BITS}")
        parts = []
        for start in range(0, len(values), BLOCK):
            raw = values[start : start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
            flags = np.unpackbits(raw[:, : (bits + 7) // 8], axis=1, bitorder="little")[:, :bits]
            parts.append(np.packbits(flags, bitorder="little"))
        size = sum(map(len, parts))
        return np.concatenate([*parts, np.zeros(-size % 8 + 16, np.uint8)]).view("<u8")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.bits
        found = self.from_byte[bit >> 3]
        bit &= 7
        found >>= bit.view(np.uint64)
        found &= self.mask
        return found.view(np.int64)


class EliasFano:
    """A non-decreasing sequence: low bits packed, high bits in unary, with the
    number of ones before each word of the unary part."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, bits: int):
        self.low, self.high, self.ones, self.bits = PackedInts(low, bits), high, ones, bits

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The arguments of the constructor for `values` (at least one)."""
        bits = min(max(int(values[-1]) // len(values), 1).bit_length() - 1, MOST_BITS)
        place = (values >> bits) + np.arange(len(values))
        flags = np.zeros((int(place[-1]) // 64 + 1) * 64, np.uint8)
        flags[place] = 1
        high = np.packbits(flags, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
        return PackedInts.pack(values, bits), high, ones, bits

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at, "right") - 1
        left, bits = (at - self.ones[word]).astype(np.uint64), self.high[word]
        # Set bits up to each byte of the word, all eight in one number, then the first
        # byte with more than `left`.
        count = bits - (bits >> np.uint64(1) & np.uint64(0x5555555555555555))
        count = (count & np.uint64(0x3333333333333333)) + (count >> np.uint64(2) & np.uint64(0x3333333333333333))
        count = (count + (count >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _ONES
        byte = np.bitwise_count((left * _ONES | _HIGH) - count & _HIGH).astype(np.uint64) * np.uint64(8)
        left -= count << np.uint64(8) >> byte & np.uint64(255)
        place = _BIT[(bits >> byte & np.uint64(255)) * np.uint64(8) + left] + byte.astype(np.int64)
        return (word * 64 + place - at << self.bits) | self.low[at]
