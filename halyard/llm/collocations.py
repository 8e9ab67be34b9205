"""Phrases whose words occur together more often than by chance.

Every task counts phrases in a trie of its own and gives off sorted runs; runs
with the same prefix meet in one partition, where their counts are added up. A
common phrase of three words consists of two common phrases of two, so the
second reading of the texts counts only such places. A bitmap of fixed size tells
them; the places that it lets through by mistake are counted and then dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.phrase_trie import PhraseTrie
from halyard.llm.symbols import mix, text_steps, word_hashes, word_spans
from halyard.session import fresh_path
from halyard.sources.tables import table_path

#: Bits of the bitmap of common pairs and words (16 MB).
BITS = 1 << 27
STEP = 1 << 19
UNKNOWN = "und"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True


def language_id(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") | 1


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per step: language names, each text's language, the texts' bytes, where
    words start and end, their language, their ids and whether the next word
    stands in the same piece. Equal words of two languages have different ids."""
    for batch, data, bounds in text_steps(batches, step=STEP):
        langs = batch.column("lang").fill_null(UNKNOWN).dictionary_encode()
        names = langs.dictionary.to_pylist()
        starts, ends, at = word_spans(data, bounds, _ENDS_WORD)
        owner = np.repeat(langs.indices.to_numpy(), np.diff(at))
        codes = np.array([language_id(n) for n in names], np.uint64)
        ids = mix(word_hashes(data, starts, ends, lower=True) + codes[owner]) | np.uint64(1)
        piece = np.concatenate(([0], np.cumsum(_ENDS_PIECE[data], dtype=np.int32)))
        follows = np.zeros(len(ids), bool)
        follows[:-1] = piece[starts[1:]] == piece[ends[:-1]]
        last = at[1:][at[1:] > at[:-1]] - 1
        follows[last] = False
        yield names, codes, data, starts, ends, owner, ids, follows


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (``w2`` is 0), pairs, and all words of a language (its own id)."""
    trie = PhraseTrie(2)
    for _, codes, _, _, _, owner, ids, follows in _words(batches):
        none = np.zeros(len(ids), np.uint64)
        trie.add(np.stack([codes[owner], none], axis=1))
        trie.add(np.stack([ids, none], axis=1))
        first = np.flatnonzero(follows)
        trie.add(np.stack([ids[first], ids[first + 1]], axis=1))
        yield from trie.overflow()
    yield from trie.spill(0)




def _count_triples(common):
    def known(place: np.ndarray) -> np.ndarray:
        return common.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, told = PhraseTrie(3), set()
        for names, codes, data, starts, ends, owner, ids, follows in _words(batches):
            signed = ids.view(np.int64)
            place = (ids[:-1] ^ (ids[1:] >> np.uint64(20))) & np.uint64(BITS - 1)
            pair = follows.copy()
            pair[:-1] &= known(place.astype(np.int64))
            first = np.flatnonzero(pair[:-1] & pair[1:])
            trie.add(np.stack([ids[first], ids[first + 1], ids[first + 2]], axis=1))

            distinct, where = np.unique(signed, return_index=True)
            where = where[known(distinct & (BITS - 1))]
            where = [i for i, w in zip(where.tolist(), signed[where].tolist()) if w not in told]
            spelt = [(int(signed[i]), names[owner[i]], data[starts[i]:ends[i]].tobytes().lower().decode()) for i in where]
            spelt += [(c, n, None) for c, n in zip(codes.view(np.int64).tolist(), names) if c not in told]
            if len(told) > 1 << 20:
                told.clear()
            told.update(w for w, _, _ in spelt)
            if spelt:
                w, lang, word = zip(*spelt)
                w, none = np.array(w, np.int64), np.zeros(len(w), np.int64)
                prefix = (w.view(np.uint64) >> np.uint64(56)).astype(np.int32) * 256
                yield pa.RecordBatch.from_pydict({"prefix": prefix, "w1": w, "w2": none, "w3": none, "n": none,
                                                  "lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.string())})
            for run_of in trie.overflow():
                yield _unspelt(run_of)
        for run_of in trie.spill(0):
            yield _unspelt(run_of)
    return run


def _unspelt(batch: pa.RecordBatch) -> pa.RecordBatch:
    none = pa.nulls(batch.num_rows, pa.string())
    return batch.append_column("lang", none).append_column("word", none)


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Bitmap of the pairs and of their words. It has a fixed size."""
    place = F.explode(F.array(_pair_place_column(), F.col("w1").bitwiseAND(BITS - 1), F.col("w2").bitwiseAND(BITS - 1)))
    parts = (pairs.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << 15) - 1)).alias("bits")).toArrow())
    bits = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for part, row in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bits[part] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def _pair_place_column() -> Column:
    return F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 20)).bitwiseAND(BITS - 1)


def _score(a: str, left: str, right: str) -> Column:
    wide = "cast({} as decimal(15, 0))".format
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide(a)} * {wide(a)})) div ({wide(left)} * {wide(right)})")


def collocations(documents: DataFrame, min_count: int = 10, overlap: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language.

    Texts are cut into pieces at line breaks and ``.,;:!?`` and into words at
    spaces and tabs; A to Z count as small letters. A phrase that occurs ``a``
    times, at least ``min_count``, is cut where the score 1,000,000 a² / (l r) is
    lowest, with ``l`` and ``r`` the counts of the parts before and after. A pair
    is left out if a common phrase of three words holds it and has at least
    ``overlap`` percent of its count.

    Returns ``lang`` (a null counts as ``und``), ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``. Equal scores
    rank by count, then by phrase. Null and empty texts have no words; repeated
    rows count again; other columns are ignored."""
    spark = documents.sparkSession
    texts = documents.select("lang", "text")
    path = fresh_path(spark, "pairs")
    (texts.mapInArrow(_count_pairs, "prefix int, w1 long, w2 long, n long").repartition("prefix")
     .groupBy("prefix", "w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).write.parquet(path))
    counted = spark.read.parquet(path)
    pairs = counted.where("w2 <> 0")

    common = spark.sparkContext.broadcast(_bitmap(pairs))
    path = fresh_path(spark, "triples")
    key = ["prefix", "w1", "w2", "w3", "lang", "word"]
    (texts.mapInArrow(_count_triples(common), "prefix int, w1 long, w2 long, w3 long, n long, lang string, word string")
     .repartition("prefix").groupBy(key).agg(F.sum("n").alias("n"))
     .where((F.col("n") >= min_count) | F.col("lang").isNotNull()).write.parquet(path))
    second = spark.read.parquet(path)
    triples = second.where("lang is null").select("w1", "w2", "w3", F.col("n").alias("a"))

    single = counted.where("w2 = 0").select("w1", "n").join(second.where("lang is not null").select("w1", "lang", "word"), "w1")
    sums = single.where("word is null").select("lang", "n")

    def words(i: int) -> DataFrame:
        return single.where("word is not null").select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"),
                                                       F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))

    inside = (triples.select("a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"))
              .groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer")))
    twos = (pairs.select("w1", "w2", F.col("n").alias("a")).join(inside, ["w1", "w2"], "left")
            .where(F.coalesce(100 * F.col("longer") < overlap * F.col("a"), F.lit(True)))
            .join(words(1), "w1").join(words(2), "w2")
            .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"))
            .withColumn("score", _score("a", "l", "r")))
    threes = (triples.join(pairs.select("w1", "w2", F.col("n").alias("n12")), ["w1", "w2"])
              .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["w2", "w3"])
              .join(words(1), "w1").join(words(2), "w2").join(words(3), "w3")
              .withColumns({"early": _score("a", "n1", "n23"), "late": _score("a", "n12", "n3")}))
    early = F.col("early") <= F.col("late")
    threes = threes.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                           F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
                           F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least("early", "late").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (twos.unionAll(threes).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(sums, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
