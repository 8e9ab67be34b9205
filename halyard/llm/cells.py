"""Cut sequences into cells that bring equal windows together.

The task behind exact repeat removal: which windows of ``length`` symbols
(bytes or words) also occur elsewhere? A window's *anchor* is the smallest
hash among the short grams inside it. It depends on the window's content
only, so equal windows always have equal anchors, wherever they are.
Consecutive windows mostly share their anchor and form one *cell*. Cells are
the rows that Spark shuffles by anchor: about one per 40 bytes of text, and
no window is left out.
"""

from __future__ import annotations

import numpy as np

from halyard.llm.symbols import gram_hashes, running_hash, span_hashes


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def cells(codes: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Cells of all windows of ``length`` symbols within the sequences that
    ``bounds`` delimits in ``codes``.

    Returns arrays: ``seq`` (number of the sequence), ``start`` (first window,
    counted from the sequence's start), ``count`` (windows in the cell),
    ``anchor``, ``content`` (hash of the cell's symbols) and ``inner`` (a
    window may repeat inside this very cell).
    """
    names = ("seq", "start", "count", "anchor", "content", "inner")
    if len(codes) < length:
        return {n: np.zeros(0, np.int64) for n in names}
    running = running_hash(codes)
    grams = gram_hashes(running, gram)
    width = length - gram + 1
    low = sliding(grams, width, np.minimum)

    sizes = np.diff(bounds)
    fits = sizes >= length
    valid = np.zeros(len(low) + 1, np.int8)
    np.add.at(valid, bounds[:-1][fits], 1)
    np.add.at(valid, np.minimum(bounds[1:][fits] - length + 1, len(low)), -1)
    valid = np.cumsum(valid[:-1]).astype(bool)

    first = np.concatenate(([True], low[1:] != low[:-1])) & valid
    first[1:] |= valid[1:] & ~valid[:-1]
    starts_of = bounds[:-1][fits]
    first[starts_of] = True
    start = np.flatnonzero(first)
    stop = np.concatenate((start[1:], [len(low)]))
    # a run ends where its sequence's windows end
    seq = np.searchsorted(bounds, start, "right") - 1
    stop = np.minimum(stop, bounds[seq + 1] - length + 1)
    # cut longer runs (periodic text) so that a cell stays below two windows
    pieces = -(-(stop - start) // width)
    if (pieces > 1).any():
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, stop = np.repeat(start, pieces) + nth * width, np.repeat(stop, pieces)
        seq = np.repeat(seq, pieces)
        stop = np.minimum(stop, start + width)

    # places whose gram is some window's anchor; two equal ones close together
    # mean that a window can occur twice within one cell
    high = sliding(np.concatenate((np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64))),
                   width, np.maximum)
    at = np.flatnonzero(grams == high)
    again = at[1:][(grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) < width)]
    inner = np.searchsorted(again, stop - 1 + width) > np.searchsorted(again, start)
    count = stop - start
    content = span_hashes(running, start, stop - 1 + length)
    return {"seq": seq, "start": start - bounds[seq], "count": count,
            "anchor": low[start], "content": content, "inner": inner}
