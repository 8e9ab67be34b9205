"""Turn a table of raw documents into a training mix.

Five stages, each a function of (spark, docs, data_dir) that returns a table.
Every stage's result is written as Parquet and read again as the next one's
input, so that a failure costs one stage at most. All but the last return the
columns of the documents table (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``); other columns are left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.decontamination import find_benchmark_text
from halyard.llm.language import UNKNOWN, identify_language
from halyard.llm.mixing import mix_sources
from halyard.llm.near_duplicates import near_duplicates
from halyard.llm.repeat_removal import drop_repeated_bytes
from halyard.session import fresh_path
from halyard.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _named(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells rows apart even where ids are missing or
    repeat. Only rows that are equal share one, and they are treated alike."""
    return docs.select(COLUMNS).withColumn("row_key", F.xxhash64("doc_id", "text", "source"))


def _stored(df: DataFrame) -> DataFrame:
    """Written and read again, so that Spark knows its size before joining."""
    path = fresh_path(df.sparkSession, "pipeline")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that fit no language better than
    all others together; fill in a missing language."""
    found = identify_language(docs, F.lit(True), carry=COLUMNS[1:])
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. One without an id stays;
    rows that repeat an id stay or go together."""
    copies = _stored(near_duplicates(docs).where("not kept").select("doc_id"))
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti")


def without_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes or more that an earlier document has;
    documents of which no word is left go."""
    kept = drop_repeated_bytes(docs, carry=["lang", "source"], with_text=True)
    return (kept.withColumn("text", F.col("kept_text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without an id."""
    docs = _named(docs)
    leaks = find_benchmark_text(docs.select(F.col("row_key").alias("doc_id"), "text"),
                                spark.read.parquet(table_path(data_dir, "benchmark")))
    leaks = _stored(leaks.select(F.col("doc_id").alias("row_key")).distinct())
    return docs.join(leaks, "row_key", "left_anti").select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``: how many words to
    read from each, starting over at its end. Equal rows are taken alike."""
    docs = _named(docs)
    mix = (mix_sources(docs.select(F.col("row_key").alias("doc_id"), "text", "source"))
           .groupBy(F.col("doc_id").alias("row_key")).agg(F.max("taken").alias("taken")).where("taken > 0"))
    return docs.join(mix, "row_key").select(*COLUMNS, "taken")


STAGES = [
    ("language identification", with_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated text removal", without_repeated_text),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = _stored(stage(spark, docs, data_dir))
    return docs
