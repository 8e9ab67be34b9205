"""Phrase scores against a count in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from halyard.llm.collocations import collocations
from halyard.llm.phrase_trie import PhraseTrie

SCHEMA = "doc_id long, text string, lang string, phrase string"


def by_hand(rows, min_count, top):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update([(w,) for w in words] + list(zip(words, words[1:])) + list(zip(words, words[1:], words[2:])))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {part for p, a in common.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= f[part]}
        ranked = []
        for p, a in common.items():
            if p not in held:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_matches_plain_counts(spark):
    rng = random.Random(6)
    words = ["the", "The", "of", "é", "ÉÉ", "new", "york", "city", "a-b"] + [f"w{i}" for i in range(30)]
    rows = [(None, None, None, "x"), (1, "", "en", "x"), (1, " .\n,", None, "x"), (2, "new york city " * 9000, "de", "x")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.randint(1, 60)))
        rows.append((i % 200, text + "new york city", rng.choice(["en", "de", None, "und"]), "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_count, top in ((10, 2000), (3, 20)):
        got = collocations(docs, min_count=min_count, top=top)
        assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, min_count, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_trie_gives_off_sorted_runs():
    rng = np.random.default_rng(1)
    trie, want, got = PhraseTrie(2, burst=50, most=2000), Counter(), Counter()
    for _ in range(30):
        words = rng.integers(0, 90, (700, 2)).astype(np.uint64) * np.uint64(0x02F1_0000_0000_0001)
        want.update(map(tuple, words.tolist()))
        trie.add(words)
        for run in [*trie.overflow()]:
            phrases = [(a % 2**64, b % 2**64) for a, b in zip(run["w1"].to_pylist(), run["w2"].to_pylist())]
            assert phrases == sorted(phrases)
            got.update(dict(zip(phrases, run["n"].to_pylist())))
        assert trie.size <= 2000 and trie.size == sum(map(len, trie.containers.values()))
    for run in trie.spill(0):
        got.update({(a % 2**64, b % 2**64): n for a, b, n in zip(*(run[c].to_pylist() for c in ("w1", "w2", "n")))})
    assert got == want and trie.size == 0
