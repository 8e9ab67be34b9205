"""Many linear support-vector classifiers, fitted in the same passes over the data.

Each step of all searches is one Spark job. A task maps a block of rows to the
features of a kernel once, for all penalties, and nothing mapped is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import RDD

from halyard.operators.networks import minimise_all

Maps = dict[str, Callable[[np.ndarray], np.ndarray]]


def _summed(rows: RDD, f: Callable[[int, np.ndarray, np.ndarray], dict]) -> dict:
    """Sums by key of what ``f`` makes of the vectors and labels of each block."""
    def both(a: dict, b: dict) -> dict:
        return {key: a[key] + b[key] if key in a and key in b else a.get(key, b.get(key)) for key in a.keys() | b.keys()}

    # single precision halves the time of the maps and is ample for choosing among candidates
    return rows.map(lambda r: f(r[0], r[1][:, :-1].astype(np.float32), r[1][:, -1])).treeAggregate({}, both, both)


def hinge_loss(weights: np.ndarray, x: np.ndarray, y: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Summed hinge loss (first row) and its gradient for each column of ``weights``,
    which apply to (x - mean) · scale and end with the offset; ``y`` is -1 or 1."""
    own = weights[:-1] * scale[:, None]
    short = 1 - y[:, None] * (x @ own.astype(x.dtype) + (weights[-1] - mean @ own))
    pull = np.where(short > 0, -y[:, None], 0.0)
    total = pull.sum(axis=0)
    return np.vstack((np.maximum(short, 0).sum(axis=0), scale[:, None] * (x.T @ pull.astype(x.dtype) - np.outer(mean, total)), total))


def margin_accuracies(rows: RDD, held: RDD, maps: Maps, penalties: tuple[float, ...], steps: int = 30) -> dict[tuple[int, str, float], float]:
    """Fit a classifier for every fold, map and penalty c on ``rows`` and judge it on
    ``held``: its share of right predictions, averaged over the classes. Both hold
    (fold, matrix of vectors and a label of 0 or 1). c weighs the errors of
    all rows against the margin, on features of unit deviation."""
    context = rows.context

    def moments(fold: int, x: np.ndarray, y: np.ndarray) -> dict:
        mapped = {name: f(x) for name, f in maps.items()}
        return {(fold, name): np.vstack((m.sum(axis=0, dtype=float), np.square(m).sum(axis=0, dtype=float), np.full(m.shape[1], len(m)))) for name, m in mapped.items()}

    scales, sizes = {}, {}
    for key, (total, squares, n) in _summed(rows, moments).items():
        mean = total / n
        spread = np.sqrt(np.maximum(squares / n - np.square(mean), 0))
        scales[key], sizes[key] = (mean, np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0.0)), n[0]

    def grouped(points: dict) -> dict:
        """The penalties and their weights, side by side, of each fold and map."""
        out: dict = {}
        for (fold, name, c), w in points.items():
            out.setdefault((fold, name), []).append((c, w))
        return {key: ([c for c, _ in found], np.column_stack([w for _, w in found])) for key, found in out.items()}

    def losses(points: dict) -> dict:
        groups = grouped(points)
        sent = context.broadcast({key: (w, *scales[key]) for key, (_, w) in groups.items()})

        def loss(fold: int, x: np.ndarray, y: np.ndarray) -> dict:
            return {(fold, name): hinge_loss(w, f(x), 2 * y - 1, mean, scale) for name, f in maps.items()
                    if (fold, name) in sent.value for w, mean, scale in [sent.value[fold, name]]}

        sums = _summed(rows, loss)
        sent.unpersist()
        out = {}
        for key, (cs, weights) in groups.items():
            for c, w, found in zip(cs, weights.T, (sums[key] / sizes[key]).T):
                pull = np.append(w[:-1], 0.0) / (c * sizes[key])
                out[(*key, c)] = found[0] + pull @ w / 2, found[1:] + pull
        return out

    fitted = minimise_all(losses, {(*key, c): np.zeros(len(mean) + 1) for key, (mean, _) in scales.items() for c in penalties}, steps)
    groups = grouped(fitted)
    sent = context.broadcast({key: (w, *scales[key]) for key, (_, w) in groups.items()})

    def right(fold: int, x: np.ndarray, y: np.ndarray) -> dict:
        out = {}
        for name, f in maps.items():
            w, mean, scale = sent.value[fold, name]
            own = w[:-1] * scale[:, None]
            hits = ((f(x) @ own + (w[-1] - mean @ own) > 0) == (y[:, None] == 1)).astype(float)
            out[fold, name] = np.array([[*hits[y == k].sum(axis=0), (y == k).sum()] for k in (0, 1)])
        return out

    judged = dict.fromkeys(fitted, 0.0)
    for key, counts in _summed(held, right).items():
        seen = counts[counts[:, -1] > 0]
        judged.update({(*key, c): float(a) for c, a in zip(groups[key][0], (seen[:, :-1] / seen[:, -1:]).mean(axis=0))})
    return judged
