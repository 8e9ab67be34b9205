"""Quality, tokens, languages, leaks, licences and mixing on small tables."""

import os
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halyard.llm import decontamination
from halyard.llm.decontamination import MASKS, Items, find_benchmark_text, tokens
from halyard.llm.language import codewords, identify_language
from halyard.llm.licenses import TEMPLATES, find_licenses
from halyard.llm.mixing import _with_slices, mix_sources
from halyard.llm.quality_model import isotonic, score_quality
from halyard.llm.quality_rules import RULES, quality_verdicts
from halyard.llm.symbols import text_arrays
from halyard.llm.token_counts import count_tokens

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string"
#: Texts made up for these tests.
STRANGE = [None, "", " ", "  two  spaces ", "\n\nx\n", "a▁b", "<s> & </s>", "日本語 текст", "\x1c\x00\t", "same\nsame\n same\nsame",
           "é" * 300, "#*$%&|<>", "go go go go go", "x\r\nx\r\n"]


@pytest.fixture(scope="module")
def strange(spark):
    return spark.createDataFrame(list(enumerate(STRANGE)), SCHEMA)


def test_rule_counts_match_plain_python(spark, strange):
    docs = spark.read.parquet(ODD + "/documents.parquet").select("doc_id", "text").where("doc_id % 7 = 0")
    docs = docs.unionAll(strange.select(F.col("doc_id") + 10**6, "text"))
    texts = dict(docs.collect())
    for r in quality_verdicts(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {g for g, n in Counter(grams).items() if n > 1}
        repeat = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeat) > 50 * len(words))
        assert r.kept == (r.rejected_by is None) and (r.rejected_by == "base") == r.base_failed


def test_rule_order_does_not_change_verdicts(spark):
    docs = spark.read.parquet(SMALL + "/documents.parquet")
    one = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert one == {r.doc_id: r.kept for r in quality_verdicts(docs, RULES[::-1], sample_rows=1).collect()}
    labels = spark.read.parquet(SMALL + "/labels.parquet").where("quality = 0").collect()
    assert not any(one[r.doc_id] for r in labels)


def test_token_counts_match_the_library(spark, strange):
    import sentencepiece
    whole = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = strange.unionAll(spark.read.parquet(ODD + "/documents.parquet").select(F.col("doc_id") + 100, "text").limit(200))
    texts = dict(docs.collect())
    for r in count_tokens(docs, MODEL, limit=300).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text)))
        assert r.over_limit == (r.n_tokens > 300)


def test_languages_of_held_out_texts(spark, strange):
    docs = spark.read.parquet(ODD + "/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    rows = identify_language(docs, ~held).join(docs, "doc_id").where(held).where("lang is not null and text is not null").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    alone = identify_language(strange.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()
    assert {(r.lang_pred, r.score) for r in alone} == {("und", 0.0)}
    mixed = docs.select("doc_id", "text", "lang").unionAll(strange.select(-F.col("doc_id") - 1, "text", F.lit(None)))
    got = {-r.doc_id - 1: r.lang_pred for r in identify_language(mixed, F.lit(True)).where("doc_id < 0").collect()}
    assert {i for i, p in got.items() if p == "und"} == {i for i, t in enumerate(STRANGE) if not any(c.isalpha() for c in t or "")}


def test_codewords_differ():
    for n in (2, 4, 12):
        code = codewords(n)
        assert len({tuple(c) for c in code.tolist()}) == n


def test_quality_scores_on_held_out_labels(spark, strange):
    docs, labels = (spark.read.parquet(f"{SMALL}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(docs, labels, F.col("doc_id") % 4 == 0).join(labels, "doc_id").where("held_out").collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in rows) >= 0.93 * len(rows)
    none = score_quality(strange, labels.limit(0), F.lit(False)).collect()
    assert len(none) == len(STRANGE) and {r.score for r in none} == {0.5}


def test_isotonic_pools_falling_neighbours():
    at, level = isotonic([0, 1, 2, 3], [0.0, 1.0, 0.0, 1.0], [1, 1, 1, 1])
    assert at.tolist() == [0, 1.5, 3] and level.tolist() == [0, 0.5, 1]


def test_benchmark_text_is_found_with_changed_words(spark, strange):
    item = "which of these seven small rivers reaches the northern sea first after the long and very dry summer"
    changed = item.replace("small", "large").replace("long", "short").upper()
    items = spark.createDataFrame([(1, item), (2, item), (3, "too short"), (4, None)], "item_id long, text string")
    docs = strange.unionAll(spark.createDataFrame(
        [(50, "before. " + item + ", after"), (51, "x " * 40 + changed), (52, item[:40]), (53, " ".join(item.split()[::-1]))], SCHEMA))
    want = {(50, 1, 18), (50, 2, 18), (51, 1, 16), (51, 2, 16)}
    for size in (32_000_000, 60):
        got = find_benchmark_text(docs, items, slice_bytes=size).collect()
        assert {(r.doc_id, r.item_id, r.matched) for r in got} == want
    assert find_benchmark_text(docs, items.limit(0)).count() == 0


def held(item, texts):
    """Numbers of the texts that hold the item."""
    return set(Items.of_texts([1], [item], MASKS).overlaps(*tokens(*text_arrays(pa.array(texts))), 0.7)[0].tolist())


def test_every_pattern_of_changed_words_is_found():
    for n in range(9, 17):
        words = [f"w{i}" for i in range(n)]
        texts = [" ".join("other" if i in changed else w for i, w in enumerate(words))
                 for changed in combinations(range(n), n * 3 // 10)]
        assert held(" ".join(words), texts) == set(range(len(texts)))
    assert held("three short words", ["before three short words after", "three long words"]) == {0}


def test_long_passages_and_shifted_parts_are_found():
    words = [f"w{i}" for i in range(120)]
    part, inserted, dropped = words[20:100], words[:60] + ["new"] + words[60:], words[:60] + words[61:]
    texts = [" ".join(["x"] * 9 + t + ["y"] * 9) for t in (part, inserted, dropped, words[:30])]
    assert held(" ".join(words), texts) == {0, 1, 2}
    assert held(" ".join(words[:20]), [" ".join(words[:10] + ["new"] + words[10:20]), " ".join(words[:10])]) == {0}


def test_items_with_a_common_opening_are_taken_in_portions(monkeypatch):
    # made-up questions that all open alike, and a text that repeats the opening
    opening = "which of the following statements is "
    items = [opening + " ".join(f"w{i * k % 97}" for k in range(1, 25)) for i in range(1, 60)]
    text = (opening + "true ") * 40 + items[7] + " " + opening + items[50].removeprefix(opening).replace("w4 ", "other ")
    laid = []
    enough = Items.enough
    monkeypatch.setattr(Items, "enough", lambda self, ways, *rest: laid.append(ways.shape[1]) or enough(self, ways, *rest))

    def found():
        laid.clear()
        got = Items.of_texts(range(59), items, MASKS).overlaps(*tokens(*text_arrays(pa.array(["", text]))), 0.7)
        return sorted(map(tuple, got.T.tolist()))

    want = found()
    assert {(1, 7), (1, 50)} == {row[:2] for row in want} and len(laid) == 1
    whole = laid[0]
    monkeypatch.setattr(decontamination, "MOST_HITS", 2000)
    monkeypatch.setattr(decontamination, "MOST_TOKENS", 5000)
    assert found() == want and max(laid) < whole / 8


def test_each_license_template_names_itself(spark):
    rows, names = [], {}
    for i, (name, text) in enumerate(TEMPLATES):
        words = text.split()
        names[2 * i] = name
        rows.append((2 * i, "some words before " + text + " and some after"))
        if len(words) > 25:  # with a word changed
            names[2 * i + 1] = name
            rows.append((2 * i + 1, " ".join([*words[:3], "changed", *words[4:]])))
    got = find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.license for r in got} == names and len(got) == len(names)


def test_license_notices(spark, strange):
    docs = strange.unionAll(spark.createDataFrame([
        (60, "words of the text\nReleased under the MIT license. more words"),
        (61, "Licensed under CC BY-SA 4.0.\nLicensed under the Apache License, Version 2.0!"),
        (62, "This work is licensed under the GNU General Public License, version 3."),
        (63, "The license of the work is not known.")], SCHEMA))
    got = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert got == {(60, "MIT"), (61, "CC-BY-SA-4.0"), (61, "Apache-2.0"), (62, "GPL-3.0")}


def test_license_notices_with_edits_in_the_middle(spark):
    rows, want = [], set()
    for name, wording in TEMPLATES:
        words = wording.split()
        half = len(words) // 2
        if len(words) > 25:
            for middle in (["other"], ["other", words[half]], []):
                want.add((len(rows), name, 1))
                rows.append((len(rows), " ".join(["Some", "text.", *words[:half], *middle, *words[half + 1:], "More", "text."])))
    got = {(r.doc_id, r.license, r.notices) for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(want) == 36 and got == want


def test_mix_meets_targets(spark, strange):
    sizes = {"a": [100] * 30, "b": [40] * 5, "c": [10, 500, 90], None: [25] * 8}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)] + [(999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows) and got[999].taken == 0
    # 4000 words: 6000 to share at 3, 1, 2, 3; b, c and null stop at twice their size
    targets = {"a": 4000.0, "b": 400.0, "c": 1200.0, None: 400.0}
    for source, want in targets.items():
        mine = [got[i] for i, _, s in rows if s == source]
        assert {r.target for r in mine} == {want} and sum(r.taken for r in mine) == want
        assert all(r.size * (want // r.source_size) <= r.taken <= 2 * r.size for r in mine)
    assert got == {r.doc_id: r for r in mix_sources(docs.repartition(7)).collect()}
    empty = mix_sources(strange.limit(0).withColumn("source", F.lit("a")))
    assert empty.count() == 0


def test_language_of_many_short_texts(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("the cat")).alias("text"),
                                      F.lit("en").alias("lang"))
    got = identify_language(docs, F.lit(True)).groupBy("lang_pred").count().collect()
    assert dict(map(tuple, got)) == {"en": 20_000, "und": 10_000}


def test_slices_of_a_source_are_even(spark):
    u = (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weight = F.when(F.col("id") % 3 == 0, 0.05).when(F.col("id") % 3 == 1, 0.4).otherwise(1.0)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"), F.lit(1).alias("size"),
                                      weight.alias("weight"), (-F.log(u) / weight).alias("key"))
    rows = _with_slices(docs, 20).groupBy("slice").agg(F.count("*"), F.min("key"), F.max("key")).orderBy("slice").collect()
    assert len(rows) == 20 and all(1700 < r[1] < 2300 for r in rows)
    assert all(a[3] <= b[2] for a, b in zip(rows, rows[1:]))
