"""Repeat removal against a brute-force search over small texts."""

import hashlib
import random

import pytest

from halyard.llm import repeat_removal, repeats
from halyard.llm.repeat_removal import drop_repeated_bytes, drop_repeated_words


def by_hand(rows, length, words):
    """Expected result per document id, window by window."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        symbols = raw.split() if words else [raw[i:i + 1] for i in range(len(raw))]
        gone = [False] * len(symbols)
        for i in range(len(symbols) - length + 1):
            window = tuple(symbols[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        rest = (b" " if words else b"").join(s for s, g in zip(symbols, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(symbols), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return out


def made_up_texts():
    """Texts made up for the test: copies, shared passages, periodic and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(60), prose(12)
    texts = [prose(rng.randint(5, 120)) for _ in range(20)]
    texts += [texts[3], texts[3], prose(20) + " " + passage + "\n" + prose(9), passage[5:] + prose(30)]
    texts += [prose(15) + "\n" + line + "\n" + prose(15) for _ in range(8)]
    edited = texts[4].split(" ")
    for i in range(0, len(edited), 35):
        edited[i] = "other"
    texts += [" ".join(edited), "ha " * 150, "x" * 450, "ab " * 90 + prose(40), None, "", " \n\t ", "é" * 130,
              passage + " " + passage, prose(2500) + passage]
    return list(enumerate(texts))


@pytest.mark.parametrize("words,length", [(False, 100), (True, 20)])
def test_matches_window_by_window_search(spark, words, length):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    drop = drop_repeated_words if words else drop_repeated_bytes
    got = {r.doc_id: (r.n_symbols, r.n_removed, r.n_spans, r.kept_sha256) for r in drop(docs).collect()}
    assert got == by_hand(rows, length, words)


@pytest.mark.parametrize("words,length", [(False, 100), (True, 20)])
def test_a_line_in_many_documents_keeps_groups_small(spark, monkeypatch, words, length):
    limit = 800 if words else 4000
    monkeypatch.setattr(repeats, "GROUP_WORDS" if words else "GROUP_BYTES", limit)
    module, name = (repeat_removal.fm_index, "equal_windows") if words else (repeat_removal, "_merged_transforms")
    index = getattr(module, name)

    def bounded(data, bounds, size):
        assert len(data) <= 4 * limit
        return index(data, bounds, size)

    monkeypatch.setattr(module, name, bounded)
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    line = prose(24)
    rows = [(i, prose(25) + " " + line + " " + prose(25)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drop = drop_repeated_words if words else drop_repeated_bytes
    got = {r.doc_id: (r.n_symbols, r.n_removed, r.n_spans, r.kept_sha256) for r in drop(docs).collect()}
    assert got == by_hand(rows, length, words)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_bytes(empty).count() == 0
    text = "made up for this test " * 3 + "".join(chr(97 + i % 26) for i in range(90))
    rows = [(1, text, 5), (1, text, 5), (None, text, None), (2, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = sorted((str(r.doc_id), r.n_removed) for r in drop_repeated_bytes(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", len(text)), ("None", 0)]
    kept = {r.doc_id: r.kept_text for r in drop_repeated_words(docs.where("doc_id = 1").limit(1), with_text=True).collect()}
    assert kept == {1: " ".join(text.split())}
