"""The corpus pipeline on a table with nulls and repeated rows."""

import os

import corpus_pipeline

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_keep_columns_and_shrink(spark):
    docs = spark.read.parquet(ODD + "/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline._stored(stage(spark, docs, ODD))
        assert docs.columns == corpus_pipeline.COLUMNS, name
        assert 0.8 * before < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.mixed_sources(spark, docs, ODD)
    assert mixed.columns == [*corpus_pipeline.COLUMNS, "taken"] and 0 < mixed.count() <= before


def test_empty_table(spark):
    docs = spark.read.parquet(ODD + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline._stored(stage(spark, docs, ODD))
    assert docs.count() == 0


def test_missing_and_repeated_ids(spark):
    item = spark.read.parquet(ODD + "/benchmark.parquet").where("length(text) > 80").first()["text"]
    rows = [(None, "before " + item + " after", "en", "a", 0), (None, "another text without an id", "en", "a", 0),
            (5, "two rows have this id", "en", "a", 0), (5, "but they differ in their text", "en", "b", 0),
            (6, None, "en", "b", 0), (7, "equal rows", None, None, 0), (7, "equal rows", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clean = corpus_pipeline.without_benchmark_text(spark, docs, ODD)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where("text is null or text not like 'before%'").collect()))
    mixed = corpus_pipeline.mixed_sources(spark, docs, ODD)
    assert mixed.groupBy(corpus_pipeline.COLUMNS).count().join(
        docs.groupBy(corpus_pipeline.COLUMNS).count(), ["text", "count"]).count() == mixed.distinct().count() >= 4
