"""A compressed full-text index over word numbers.

The index keeps a collection's Burrows-Wheeler transform as a wavelet matrix:
one bit row per binary digit of the symbols, packed 64 to a word with a
running count beside it. Backward search then narrows the range of suffixes
that start with a pattern, one symbol at a time from its end; here many
patterns are searched at once, as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits with a count of ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``symbols`` (numbers from 0), for patterns up to ``depth``."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        rank, known = symbols.astype(np.int64), 1
        while True:
            key = rank * n + np.roll(rank, -min(known, depth - known)) if known < depth else rank
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            known = min(2 * known, depth)
            if known >= depth:
                break
        self.order = order
        self.levels = max(1, int(symbols.max()).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=1 << self.levels))))
        self.rows = []
        last = symbols[order - 1]
        for level in reversed(range(self.levels)):
            bits = (last >> level & 1).astype(np.uint8)
            self.rows.append(BitRow(bits))
            last = np.concatenate((last[bits == 0], last[bits == 1]))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with ``symbol`` put in front of them."""
        both = np.concatenate((low, high))
        start = np.zeros(len(symbol), np.int64)
        for level, row in zip(reversed(range(self.levels)), self.rows):
            one = (symbol >> level & 1).astype(bool)
            ones = row.ones(np.concatenate((both, start)))
            three = np.concatenate((one, one, one))
            moved = np.where(three, row.zeros + ones, np.concatenate((both, start)) - ones)
            both, start = moved[:2 * len(symbol)], moved[2 * len(symbol):]
        base = self.first[symbol] - start
        return both[:len(symbol)] + base, both[len(symbol):] + base


def equal_windows(codes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the places where the same ``length`` symbols start.

    The pieces that ``bounds`` delimits are indexed, then streamed against the
    index: each window is matched from its end until its full length is found
    at least twice or fewer than two matches are left. Returns the places that
    have an equal elsewhere and the number of their group.
    """
    _, symbols = np.unique(codes, return_inverse=True)
    sizes = np.diff(bounds)
    shift = np.repeat(np.arange(len(sizes)), sizes)
    joined = np.zeros(len(codes) + len(sizes), np.int64)  # 0 ends each piece
    joined[np.arange(len(codes)) + shift] = symbols + 1
    index = FMIndex(joined, length)

    per_piece = np.maximum(sizes - length + 1, 0)
    nth = np.arange(per_piece.sum()) - np.repeat(np.cumsum(per_piece) - per_piece, per_piece)
    start = np.repeat(bounds[:-1] + np.arange(len(sizes)), per_piece) + nth
    place = np.repeat(bounds[:-1], per_piece) + nth
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(joined), np.int64)
    for back in reversed(range(length)):
        low, high = index.extend(joined[start + back], low, high)
        twice = high - low > 1
        start, place, low, high = start[twice], place[twice], low[twice], high[twice]
    return place, low
