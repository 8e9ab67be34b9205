"""Support-vector classifiers that are fitted together."""

import numpy as np

from halyard.operators import margins
from halyard.operators.kernels import fourier_features


def rings(n, seed):
    rng = np.random.default_rng(seed)
    label = (np.arange(n) % 2).astype(float)
    angle, radius = rng.uniform(0, 2 * np.pi, n), np.where(label == 1, 1.0, 2.0) + rng.normal(0, 0.1, n)
    return np.column_stack((radius * np.cos(angle), radius * np.sin(angle), label))


def test_all_candidates_share_the_passes(spark, monkeypatch):
    context, passes, summed = spark.sparkContext, [], margins._summed
    monkeypatch.setattr(margins, "_summed", lambda *args: passes.append(1) or summed(*args))
    rows = context.parallelize([(fold, rings(300, 2 * fold + part)) for fold in (0, 1) for part in (0, 1)], 2)
    held = context.parallelize([(fold, rings(400, 10 + fold)) for fold in (0, 1)], 2)
    maps = {"linear": lambda x: x, "rbf": lambda x: fourier_features(x, 1.0, 128)}
    got = margins.margin_accuracies(rows, held, maps, (0.1, 0.5, 1.0))
    assert set(got) == {(fold, name, c) for fold in (0, 1) for name in maps for c in (0.1, 0.5, 1.0)}
    assert all(0.95 <= a <= 1 if name == "rbf" else 0.3 < a < 0.7 for (_, name, _), a in got.items())
    assert len(passes) < 150  # twelve fits one by one take at least 30 each


def test_gradient_of_the_hinge_loss():
    rng = np.random.default_rng(3)
    x, y, w = rng.normal(size=(50, 3)), np.sign(rng.normal(size=50)), rng.normal(size=(4, 2))
    mean, scale = x.mean(axis=0), 1 / x.std(axis=0)
    loss = lambda v: margins.hinge_loss(v, x, y, mean, scale)[0]
    found = margins.hinge_loss(w, x, y, mean, scale)[1:]
    for i in range(4):
        step = np.zeros((4, 2))
        step[i] = 1e-6
        np.testing.assert_allclose(found[i], (loss(w + step) - loss(w - step)) / 2e-6, atol=1e-4)
