"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import Row

from halyard.llm.components import components
from halyard.llm.near_duplicates import linked_groups, near_duplicates
from halyard.llm.ngram_join import ngram_join


def by_hand(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        grams = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(grams)
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    line = " ".join(words[:9])
    base = [[rng.choice(words) for _ in range(rng.choice([8, 30, 120]))] for _ in range(12)]
    texts = [line + "\n" + " ".join(rng.choices(words, k=rng.randint(2, 12))) for _ in range(15)]
    for words_of in base:
        for edits in (0, 0, 1, 2, 4):
            copy = list(words_of)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "two one"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([Row(doc_id=i, text=t, n=1, keys="x") for i, t in rows],
                                 "doc_id long, text string, n int, keys string")
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size, percent).collect()}
        assert got == by_hand(rows, size, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f")], schema)
    got = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [("7", 7, True), ("7", 7, True), ("9", 7, False), ("None", None, True)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_linked_groups_are_transitive():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 50)] + [np.array([7], np.uint64)]
    assert linked_groups(sets, 90).tolist() == [0, 0, 0, 3, 4]


def test_twins_with_a_common_template(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(20000)]
    template = rng.choices(words, k=200)
    rows = []
    for i in range(0, 2000, 2):
        text = template + rng.choices(words, k=200)
        twin = list(text)
        for _ in range(7):
            twin[rng.randrange(400)] = rng.choice(words)
        rows += [(i, " ".join(text)), (i + 1, " ".join(twin))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()}
    want = {r.doc_id: r.component_id for r in ngram_join(docs, 3, 85).collect()}
    assert got == want and sum(i != c for i, c in got.items()) > 900
