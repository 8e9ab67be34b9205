"""The churn history against one run of the churn table per cutoff."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, _close
from halyard.plans import churn
from halyard.plans.churn_history import MONTH_ENDS, churn_history_build


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[:3]))


@pytest.mark.parametrize("data_dir", [SMALL, ODD])
def test_equals_single_runs(spark, data_dir):
    got = churn_history_build(spark, data_dir).cache()
    assert [r[0] for r in got.select("cutoff").distinct().orderBy("cutoff").collect()] == list(MONTH_ENDS)
    for cutoff in MONTH_ENDS[::4]:
        want = churn.churn_dataset_of(*churn._tables(spark, data_dir), cutoff=cutoff).select(F.lit(cutoff).alias("cutoff"), "*")
        assert got.dtypes == want.dtypes
        assert all(_close(a, b, 1e-9) for a, b in zip(rows(got.where(F.col("cutoff") == cutoff)), rows(want), strict=True))


def test_cutoffs_are_independent(spark):
    near = [dt.date(2024, 3, 5), dt.date(2024, 3, 1)]
    both = churn_history_build(spark, SMALL, [*near, near[0]])
    assert rows(both.where(F.col("cutoff") == near[1])) == rows(churn_history_build(spark, SMALL, near[1:]))
    assert both.count() == 2 * spark.read.parquet(SMALL + "/subscriptions.parquet").count()


def test_default_is_a_year_of_month_ends():
    assert len(MONTH_ENDS) == 12 and all((d + dt.timedelta(days=1)).day == 1 for d in MONTH_ENDS)
    assert (MONTH_ENDS[0], MONTH_ENDS[-1]) == (dt.date(2023, 7, 31), dt.date(2024, 6, 30))
