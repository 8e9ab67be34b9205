"""Counts of word phrases in a trie with hash containers at its leaves.

Words are 64-bit ids and a phrase is a row of them. The trie branches on the
first byte of the first word; a container that grows too large bursts and
branches once more, on the first byte of the second word. When the trie is full,
its largest containers leave it as runs of sorted phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Phrases a container holds before it bursts, and phrases of a whole trie.
BURST, MOST = 1 << 14, 1 << 20
_FIRST_BYTE = np.uint64(56)


class PhraseTrie:
    def __init__(self, width: int, burst: int = BURST, most: int = MOST) -> None:
        self.width, self.burst, self.most = width, burst, most
        self.deep = np.zeros(256, bool)
        self.containers: dict[int, dict[bytes, int]] = {}
        self.size = 0

    def _codes(self, words: np.ndarray) -> np.ndarray:
        """The container of each phrase: 0 to 255, or beyond where burst."""
        first = (words[:, 0] >> _FIRST_BYTE).astype(np.int64)
        second = (words[:, 1] >> _FIRST_BYTE).astype(np.int64)
        return np.where(self.deep[first], 256 + 256 * first + second, first)

    def _put(self, words: np.ndarray, counts: np.ndarray) -> None:
        codes = self._codes(words)
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order].tolist()
        phrases = np.ascontiguousarray(words[order].astype(">u8")).view(f"V{8 * self.width}").ravel().tolist()
        cuts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True]))).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            held = self.containers.setdefault(int(codes[a]), {})
            before = len(held)
            for phrase, n in zip(phrases[a:b], counts[a:b]):
                held[phrase] = held.get(phrase, 0) + n
            self.size += len(held) - before

    def add(self, words: np.ndarray) -> None:
        """Count phrases, one per row of word ids."""
        if not len(words):
            return
        key = words[:, 0].copy()
        for i in range(1, self.width):
            key = key * np.uint64(0x9E3779B97F4A7C15) ^ (key >> np.uint64(29)) ^ words[:, i]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        self._put(words[first], counts)
        for code in [c for c, held in self.containers.items() if c < 256 and len(held) > self.burst]:
            self.deep[code] = True
            self.size -= len(self.containers[code])
            self._put(*self._run(code))

    def _run(self, code: int) -> tuple[np.ndarray, np.ndarray]:
        held = self.containers.pop(code)
        phrases = sorted(held)
        words = np.frombuffer(b"".join(phrases), ">u8").reshape(-1, self.width).astype(np.uint64)
        return words, np.array([held[p] for p in phrases], np.int64)

    def spill(self, down_to: int) -> Iterator[pa.RecordBatch]:
        """Take out the largest containers until ``down_to`` phrases are left.

        Columns are ``prefix`` (the first bytes of the first two words, the same
        for a phrase in every trie), ``w1``, ``w2``, ... and ``n``."""
        for code in sorted(self.containers, key=lambda c: -len(self.containers[c])):
            if self.size <= down_to:
                return
            words, counts = self._run(code)
            self.size -= len(words)
            prefix = (words[:, 0] >> _FIRST_BYTE) * np.uint64(256) + (words[:, 1] >> _FIRST_BYTE)
            yield pa.RecordBatch.from_pydict({
                "prefix": prefix.astype(np.int32),
                **{f"w{i + 1}": np.ascontiguousarray(words[:, i]).view(np.int64) for i in range(self.width)}, "n": counts})

    def overflow(self) -> Iterator[pa.RecordBatch]:
        if self.size > self.most:
            yield from self.spill(self.most // 2)
