"""Texts of an Arrow batch as flat numpy arrays.

Python workers receive texts in Arrow batches. These helpers turn a whole
batch into a few flat arrays (bytes, word positions, word hashes), so that
the operators run numpy over a batch instead of Python over each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The characters that separate words: space and the controls 0x09 to 0x0D.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text that one numpy step works on; longer texts go alone.
STEP_BYTES = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_CODES = np.random.default_rng(20_23).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start
    (one more entry marks the end). A null counts as an empty text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"") if len(texts) else pa.array([], pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8) if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_steps(batches: Iterator[pa.RecordBatch], text: str = "text",
               step: int = STEP_BYTES, most: int = 1 << 30) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of at most ``most`` rows with about ``step`` bytes
    of text, each with its bytes and bounds, to bound the memory of the numpy
    work."""
    for batch in batches:
        data, bounds = text_arrays(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + step, "right")) - 1)
            end = min(end, batch.num_rows, row + most)
            yield (batch.slice(row, end - row), data[bounds[row]:bounds[end]],
                   bounds[row:end + 1] - bounds[row])
            row = end


def word_spans(data: np.ndarray, bounds: np.ndarray,
               separator: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words start
    in those lists (one more entry marks the end). ``separator`` says for each
    of the 256 byte values whether it parts words."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=solid[1:-1])
    edge = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edge[::2], edge[1::2]
    # a word never runs over the border of two texts
    inner = bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[solid[inner] & solid[inner + 1]]
    if len(joined):
        starts = np.sort(np.concatenate((starts, joined)))
        ends = np.sort(np.concatenate((ends, joined)))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` ignores the case of A to Z."""
    return span_hashes(running_hash((_LOWER_CODES if lower else _BYTE_CODES)[data]), starts, ends)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of each byte, for hashes of byte strings."""
    return _BYTE_CODES[data]


def _powers(n: int, base: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; tables are kept."""
    if base not in kept or len(kept[base]) < n:
        size = max(n, 2 * STEP_BYTES)
        kept[base] = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, np.uint64(base)))))
    return kept[base][:n]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``codes``; :func:`span_hashes` turns the
    difference of two of them into the hash of the symbols between."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(len(codes), int(_STEP)), out=out[1:])
    return out


def span_hashes(running: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the symbols from each ``start`` to before each ``stop``; it
    depends on the symbols only, not on where they stand."""
    back = _powers(len(running), pow(int(_STEP), -1, 2**64))
    return mix((running[stop] - running[start]) * back[start])


def gram_hashes(running: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` symbols from each place on."""
    grams = running[n:] - running[:-n]
    grams *= _powers(len(grams), pow(int(_STEP), -1, 2**64))
    return grams
