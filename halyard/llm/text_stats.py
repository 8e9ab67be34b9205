"""Counts that describe a text, computed for all texts of a step at once."""

from __future__ import annotations

import numpy as np

from halyard.llm.symbols import (SPACES, byte_codes, gram_hashes, mix, running_hash, span_hashes, word_hashes,
                                  word_spans)

SYMBOLS = b"#*$%&|<>"
#: Byte values that each count adds up. Continuation bytes start no character.
KINDS = {
    "word_chars": bytes(b for b in range(256) if not 0x80 <= b < 0xC0 and b not in SPACES),
    "n_symbols": SYMBOLS,
    "n_upper": bytes(range(65, 91)),
    "n_lower": bytes(range(97, 123)),
    "n_digits": bytes(range(48, 58)),
    "n_marks": b".,;:!?",
    "n_shouts": b"!?",
}


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def again(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within owners: whether an earlier place of the same owner has
    the key, and how often the owner has it."""
    joint = mix(keys + mix(owner.astype(np.uint64)))
    _, first, nth, times = np.unique(joint, return_index=True, return_inverse=True, return_counts=True)
    return first[nth] != np.arange(len(keys)), times[nth]


def repeated_words(words: np.ndarray, per_word_text: np.ndarray, n: int = 3) -> np.ndarray:
    """Words per text that lie in a window of ``n`` words found at least
    twice in that text; ``words`` are hashes."""
    texts = len(per_word_text) - 1
    if len(words) < n:
        return np.zeros(texts, np.int64)
    grams = gram_hashes(running_hash(words), n)
    owner = np.repeat(np.arange(texts), np.diff(per_word_text))
    whole = owner[n - 1:] == owner[:len(grams)]
    _, times = again(grams, owner[:len(grams)] + np.where(whole, 0, texts * (1 + np.arange(len(grams)))))
    hit = (times > 1) & whole
    covered = np.zeros(len(words), bool)
    for i in range(n):
        covered[i:len(words) - n + 1 + i] |= hit
    return per_text(covered, per_word_text)


def repeated_lines(data: np.ndarray, bounds: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and those that equal an earlier line."""
    texts = len(bounds) - 1
    breaks = np.flatnonzero(data == 0x0A)
    start = np.concatenate((bounds[:-1], breaks + 1))
    owner = np.concatenate((np.arange(texts), np.searchsorted(bounds, breaks, "right") - 1))
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    stop = np.concatenate((start[1:] - 1, [len(data)]))
    last = np.concatenate((owner[1:] != owner[:-1], [True]))
    stop[last] = bounds[1:][owner[last]]
    full = np.concatenate(([0], np.cumsum(solid)))
    filled = full[stop] > full[start]
    start, stop, owner = start[filled], stop[filled], owner[filled]
    lines = span_hashes(running_hash(byte_codes(data)), start, stop) + (stop - start).astype(np.uint64)
    earlier, _ = again(lines, owner) if len(lines) else (np.zeros(0, bool), None)
    return np.bincount(owner, minlength=texts), np.bincount(owner[earlier], minlength=texts)


def byte_histograms(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each byte value occurs, one row per text."""
    return np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
                    np.int64).reshape(-1, 256)


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """All counts of each text: words, lines, repeats and kinds of characters."""
    starts, ends, words_at = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends)
    solid = np.zeros(len(data) + 1, np.int8)
    solid[starts] = 1
    solid[ends] -= 1
    lines, dup_lines = repeated_lines(data, bounds, np.cumsum(solid[:-1], dtype=np.int8))
    histograms = byte_histograms(data, bounds)
    twice = np.concatenate((hashes[1:] == hashes[:-1], [False])) if len(hashes) else np.zeros(0, bool)
    twice[words_at[1:][words_at[1:] > words_at[:-1]] - 1] = False
    return {"n_words": np.diff(words_at), "n_dup_lines": dup_lines, "n_lines": lines,
            "n_repeat_words": repeated_words(hashes, words_at), "n_stutters": per_text(twice, words_at),
            **{name: histograms[:, list(members)].sum(axis=1) for name, members in KINDS.items()}}
