"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: every row draws a seeded uniform number per tree; rows under a
  small cut-off are the candidates, and the 256 smallest draws per tree
  (a window over at most a few hundred rows per tree) form its sample.
* Growing: one ``applyInPandas`` call per tree builds it from its sample
  with a seeded generator; a tree has at most 2·256 nodes.
* Scoring: the forest (trees × nodes numbers, a bounded size) is shipped to
  every task and ``mapInPandas`` walks all trees for a batch of rows at once
  with numpy; anomaly score = 2^(−mean path length / c(ψ)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER = 0.5772156649015329
TREE_SCHEMA = ("tree int, feature array<int>, threshold array<double>, left array<int>, "
               "right array<int>, size array<int>")


def c_factor(n) -> np.ndarray:
    """Average path length of an unsuccessful search among n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(X: np.ndarray, rng: np.random.Generator, limit: int):
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx, depth):
        k = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= limit or len(idx) <= 1:
            return k
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return k
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feat[k], thr[k] = f, t
        lk = node(idx[go_left], depth + 1)
        rk = node(idx[~go_left], depth + 1)
        left[k], right[k] = lk, rk
        return k

    node(np.arange(len(X)), 0)
    return feat, thr, left, right, size


def fit_forest(df: DataFrame, id_col: str, features: list[str], trees: int = 100,
               sample_size: int = 256, seed: int = 42) -> list[dict]:
    """Grow the forest; returns the trees as node lists (bounded size)."""
    n = df.count()
    psi = min(sample_size, n)
    if psi == 0:
        return []
    cut = min(1.0, 4.0 * psi / max(n, 1) + 1e-9)
    draws = df.select(id_col, *features, F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
                      .alias("tree"))
    u = F.conv(F.substring(F.md5(F.concat_ws(":", F.col(id_col).cast("string"),
                                             F.col("tree").cast("string"), F.lit(str(seed)))),
                           1, 13), 16, 10).cast("double") / float(2 ** 52)
    cand = draws.withColumn("_u", u).where(F.col("_u") < cut)
    w = Window.partitionBy("tree").orderBy("_u", id_col)
    sample = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi)
    limit = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        X = pdf.sort_values("_r")[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, t])
        f, th, lf, rt, sz = _grow(X, rng, limit)
        return pd.DataFrame({"tree": [t], "feature": [f], "threshold": [th], "left": [lf],
                             "right": [rt], "size": [sz]})

    rows = sample.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    forest = [r.asDict() for r in sorted(rows, key=lambda r: r["tree"])]
    for t in forest:
        t["psi"] = psi
    return forest


def path_lengths(forest: list[dict], X: np.ndarray) -> np.ndarray:
    """Mean adjusted path length of each row over the forest."""
    total = np.zeros(len(X))
    for t in forest:
        feat = np.asarray(t["feature"])
        thr = np.asarray(t["threshold"])
        left = np.asarray(t["left"])
        right = np.asarray(t["right"])
        size = np.asarray(t["size"])
        node = np.zeros(len(X), dtype=np.int64)
        depth = np.zeros(len(X))
        active = feat[node] >= 0
        while active.any():
            f = feat[node[active]]
            go_left = X[active, f] < thr[node[active]]
            node[active] = np.where(go_left, left[node[active]], right[node[active]])
            depth[active] += 1
            active = feat[node] >= 0
        total += depth + c_factor(size[node])
    return total / max(len(forest), 1)


def score_forest(df: DataFrame, id_col: str, features: list[str], forest: list[dict]) -> DataFrame:
    """(id, anomaly_score) for every row."""
    psi = forest[0]["psi"] if forest else 1
    norm = float(c_factor([psi])[0]) or 1.0
    bc = df.sparkSession.sparkContext.broadcast(forest)
    id_type = df.schema[id_col].dataType.simpleString()

    def score(batches):
        trees = bc.value
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            s = np.power(2.0, -path_lengths(trees, X) / norm) if len(pdf) else np.zeros(0)
            yield pd.DataFrame({id_col: pdf[id_col], "anomaly_score": s})

    return df.select(id_col, *features).mapInPandas(
        score, f"{id_col} {id_type}, anomaly_score double")
