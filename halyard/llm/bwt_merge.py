"""Equal windows of a text collection from merged Burrows-Wheeler transforms.

Each shard of the collection gets its own suffix order and transform. The
shards are then merged without sorting all suffixes again: starting from
"shard after shard", every pass reads the transforms in the current interleave
and deals the rows out by symbol, which sorts them by two symbols more. The
same pass carries the borders between rows that differ so far. After
``length / 2`` passes, the rows between two borders are exactly the places where
the same string of ``length`` bytes starts. A row that stands alone between
two borders can never match again and leaves the interleave.
"""

from __future__ import annotations

import numpy as np

#: Ends each text; this byte never occurs in UTF-8.
END = 0xFF


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` (read as a ring) ordered by their next ``depth``
    bytes, by doubling the ordered length from eight bytes on."""
    n = len(data)
    ring = np.concatenate((data, np.resize(data, 8)))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | ring[i:i + n]
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        step = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if known >= depth or step[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = step
        add = min(known, depth - known)
        key = rank * n + np.roll(rank, -add)
        known += add


def equal_windows(texts: list[np.ndarray], length: int, shards: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Group the places of equal ``length``-byte strings.

    ``texts`` are byte arrays and ``length`` is even. Returns places in the texts joined end to end,
    each text followed by one end mark, and the number of each place's group;
    only places with an equal elsewhere are listed.
    """
    mark = np.array([END], np.uint8)
    cut = max(1, -(-len(texts) // shards))
    places, last, back, base = [], [], [], 0
    for at in range(0, len(texts), cut):
        data = np.concatenate([x for t in texts[at:at + cut] for x in (t, mark)])
        order = suffix_order(data, length)
        before = data[order - 1]
        image = np.empty(len(data), np.int64)
        image[np.argsort(before, kind="stable")] = np.arange(len(data))
        # two steps back at once: the pair of symbols before each row
        places.append(order + base)
        last.append(before[image].astype(np.uint16) << 8 | before)
        back.append(image[image] + base)
        base += len(data)
    places, last, back = np.concatenate(places), np.concatenate(last), np.concatenate(back)
    row, block = np.arange(base), np.zeros(base, np.int64)
    for _ in range(length // 2):
        symbol = last[row]
        dealt = np.argsort(symbol, kind="stable")
        symbol, row, block = symbol[dealt], back[row[dealt]], block[dealt]
        border = np.concatenate(([True], (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1]), [True]))
        shared = ~(border[1:] & border[:-1]) & (symbol & 0xFF != END) & (symbol >> 8 != END)
        row, block = row[shared], np.cumsum(border[:-1])[shared]
        if not len(row):
            break
    return places[row], block
