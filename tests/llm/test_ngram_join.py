"""The exact n-gram join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from halyard.llm import ngram_join as module
from halyard.llm.ngram_join import joined, ngram_join, part_hashes


def by_hand(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def texts(rng, families, copies):
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    template = rng.choices(words, k=60)
    out = [None, "", " \n", "one", "ONE", "one two", "two one"]
    for _ in range(families):
        own = template + rng.choices(words, k=rng.choice([4, 15, 60, 200]))
        for _ in range(copies):
            copy = list(own)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    rng.shuffle(out)
    return list(enumerate(out, 10))


@pytest.mark.parametrize("blocks", [False, True])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    if blocks:  # cut clusters as if one task could hold no more than this
        monkeypatch.setattr(module, "TASK_GRAMS", 1500)
        monkeypatch.setattr(module, "TASK_DOCS", 5)
    rows = texts(random.Random(8), 12, 7)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, cluster string")
    for size, percent in ((3, 90), (2, 75)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join(docs, size, percent).collect()}
        assert got == by_hand(rows, size, percent)


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(5)
    for percent in (75, 80, 90):
        for _ in range(300):
            n = int(rng.integers(10, 900))
            grams = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            lost = int(rng.integers(0, n * (100 - percent) // 100 + 1))
            a, b = np.unique(grams[:n]), np.unique(grams[lost:n])
            if len(b) and 100 * len(b) >= percent * len(a):
                assert np.intersect1d(part_hashes(a, percent), part_hashes(b, percent)).size


def test_joined_is_transitive():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 50)] + [np.array([7], np.uint64)]
    assert joined(sets, 90).tolist() == [0, 0, 0, 3, 4]


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_join(spark.createDataFrame([], schema)).count() == 0
    long = "word " * 300_000  # one text beyond what a step takes in
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "A b c"), (3, long), (4, long + "end")], schema)
    got = sorted((str(r.doc_id), r.component_id) for r in ngram_join(docs).collect())
    assert got == [("3", 3), ("4", 4), ("7", 7), ("7", 7), ("9", 7), ("None", None)]
