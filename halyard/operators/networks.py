"""Feed-forward networks trained on counted rows.

MLlib's network takes no row weights. Here rows with the same inputs and class count
as one row with their number, so training on levels and small counts costs no more
than the distinct rows do. Tasks compute the gradients with numpy and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, cut from one vector."""
    ends = np.cumsum([(n + 1) * m for n, m in zip(sizes, sizes[1:])])
    parts = [part.reshape(-1, m) for part, m in zip(np.split(weights, ends[:-1]), sizes[1:])]
    return [(part[:-1], part[-1]) for part in parts]


def _outputs(weights: np.ndarray, sizes: list[int], x: np.ndarray) -> list[np.ndarray]:
    """The inputs, what each hidden layer makes of them (sigmoid) and the class
    probabilities (softmax)."""
    out, layers = [x], _layers(weights, sizes)
    for matrix, offsets in layers[:-1]:
        out.append(0.5 + 0.5 * np.tanh((out[-1] @ matrix + offsets) / 2))
    last = out[-1] @ layers[-1][0] + layers[-1][1]
    odds = np.exp(last - last.max(axis=1, keepdims=True))
    return [*out, odds / odds.sum(axis=1, keepdims=True)]


def _loss_and_gradient(weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Cross entropy of rows that stand for ``n`` rows each, then its gradient."""
    *values, p = _outputs(weights, sizes, x)
    own = np.arange(len(y)), y
    loss = -(n * np.log(np.maximum(p[own], 1e-300))).sum()
    p[own] -= 1
    error, parts = p * n[:, None], []
    for (matrix, _), value in zip(reversed(_layers(weights, sizes)), reversed(values)):
        parts = [(value.T @ error).ravel(), error.sum(axis=0), *parts]
        error = error @ matrix.T * value * (1 - value)
    return np.concatenate([[loss], *parts])


def _descent(x: np.ndarray, steps: int, memory: int = 10, tol: float = 1e-6) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS with step halving: yields points and is sent the value and the gradient
    there. Ends early when a step gains less than ``tol`` of the value."""
    value, slope = yield x
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for s, y in reversed(pairs):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way *= pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / max(np.linalg.norm(slope), 1e-12)
        for (s, y), share in zip(pairs, reversed(shares)):
            way += s * (share - y @ way / (s @ y))
        length = 1.0
        new, new_slope = yield x - way
        while not new <= value - 1e-4 * length * (slope @ way):
            length /= 2
            if length < 1e-6:
                return x
            new, new_slope = yield x - length * way
        s, y = -length * way, new_slope - slope
        if s @ y > 1e-12:
            pairs = [*pairs, (s, y)][-memory:]
        gain, x, value, slope = value - new, x - length * way, new, new_slope
        if gain <= tol * abs(value):
            break
    return x


def minimise_all(f: Callable[[dict], dict], starts: dict, steps: int) -> dict:
    """The lowest point found from each start. ``f`` takes one point of every search
    that still runs and gives a value and its gradient for each, so that all
    searches share the passes over the data."""
    searches = {key: _descent(x, steps) for key, x in starts.items()}
    points, ends = {key: next(search) for key, search in searches.items()}, {}
    while points:
        found, points = f(points), {}
        for key, value_and_slope in found.items():
            try:
                points[key] = searches[key].send(value_and_slope)
            except StopIteration as end:
                ends[key] = end.value
    return ends


def matrix_blocks(rows: DataFrame) -> RDD:
    """The rows as numpy matrices, one for each batch of them: the vectors in the
    first column, then the numbers in the others."""
    vectors, *numbers = rows.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                block = np.column_stack((np.vstack(pdf[vectors].to_numpy()), pdf[numbers].to_numpy(dtype=float)))
                yield pd.DataFrame({"block": [block.tobytes()], "width": [block.shape[1]]})

    packed = rows.withColumn(vectors, vector_to_array(vectors)).mapInPandas(pack, "block binary, width int")
    return packed.rdd.map(lambda r: np.frombuffer(r["block"]).reshape(-1, r["width"]))


def fit_network(rows: DataFrame, label: str, count: str, hidden: Iterable[int], classes: int = 2,
                steps: int = 60, seed: int = 42) -> Callable[[str], Column]:
    """Train on the vectors in ``features`` and the classes 0, 1, … in ``label``, each
    row standing for ``count`` rows. Returns what gives the class probabilities
    (an array) of a column of vectors."""
    context = rows.sparkSession.sparkContext
    data = (matrix_blocks(rows.select("features", label, count)).map(lambda b: (b[:, :-2], b[:, -2].astype(int), b[:, -1]))
            .persist(StorageLevel.MEMORY_AND_DISK))
    width, total = data.map(lambda b: (b[0].shape[1], b[2].sum())).reduce(lambda a, b: (a[0], a[1] + b[1]))
    sizes = [width, *hidden, classes]

    def mean_loss(points: dict) -> dict:
        sent = context.broadcast(points["network"])
        both = data.map(lambda b: _loss_and_gradient(sent.value, sizes, *b)).treeReduce(np.add) / total
        sent.unpersist()
        return {"network": (both[0], both[1:])}

    rng = np.random.default_rng(seed)
    start = [np.vstack([rng.uniform(-1, 1, (n, m)) * 4 * np.sqrt(6 / (n + m)), np.zeros((1, m))]).ravel()
             for n, m in zip(sizes, sizes[1:])]
    weights = context.broadcast(minimise_all(mean_loss, {"network": np.concatenate(start)}, steps)["network"])
    data.unpersist()

    @F.pandas_udf("array<double>")
    def probabilities(x: pd.Series) -> pd.Series:
        return pd.Series(list(_outputs(weights.value, sizes, np.vstack(x.to_numpy()))[-1]) if len(x) else [])

    return lambda features: probabilities(vector_to_array(features))
