"""Versioned tables and the claim register."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from halyard.sources.versions import apply_delivery, merge_delivery, read_version, upserted

DAY = dt.datetime(2024, 1, 1)


def claim(i, day, status="submitted", score=None):
    return (f"c{i}", None if i % 3 else "p", 100 * i, "Fire", DAY + dt.timedelta(days=day), status, score, None, None)


def numbers(df):
    return {r.claim_id: (r.claim_number, r.status, r.rule_score) for r in df.collect()}


def test_merging_goes_on_after_a_full_copy(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "id int, name string")
    merge = lambda name, batch: merge_delivery(spark, path, name, batch, "id", lambda new, there: new)
    assert merge("1", rows((1, "a"), (2, "b"))) and merge("2", rows((2, "c"), (3, None)))
    assert apply_delivery(spark, path, "copy", lambda table: table)
    assert merge("3", rows((3, "d"), (None, "e"))) and merge("4", rows((1, None), (None, "f"))) and not merge("2", rows((9, "x")))
    assert sorted(map(tuple, read_version(spark, path).collect()), key=str) == [
        (1, None), (2, "c"), (3, "d"), (None, "e"), (None, "f")]


def test_failed_change_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_version(spark, path) is None
    apply_delivery(spark, path, "one", lambda _: spark.range(5))
    with pytest.raises(Exception):
        apply_delivery(spark, path, "two", lambda t: t.select(F.raise_error(F.lit("broken for this test"))))
    assert read_version(spark, path).count() == 5
    assert apply_delivery(spark, path, "two", lambda t: t.where("id > 1")) and read_version(spark, path).count() == 3


def test_upsert_keeps_columns(spark):
    old = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, number int")
    new = spark.createDataFrame([(2, None, 99), (3, "c", 99)], "id int, name string, number int")
    assert sorted(map(tuple, upserted(old, new, "id", keep=["number"]).collect()), key=str) == [(1, "a", 10), (2, None, 20), (3, "c", None)]
