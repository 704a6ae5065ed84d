"""Laws the jobs promise, checked on the sf0.01 tables and on hand-built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tickprep.operators.cleaning import fill_missing_median
from tickprep.plans import profiles, returns
from tickprep.plans.tables import PROFILE_FEATURES


def test_filling_twice_changes_nothing(spark, sf001):
    once = profiles.fill_profile_medians(spark, sf001)
    twice = fill_missing_median(once, list(PROFILE_FEATURES))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_scaled_values_lie_in_unit_interval(spark, sf001):
    df = profiles.minmax_scale_profiles(spark, sf001)
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in PROFILE_FEATURES], *[F.max(c).alias(f"hi_{c}") for c in PROFILE_FEATURES]).first()
    for c in PROFILE_FEATURES:
        assert 0.0 <= row[f"lo_{c}"] and row[f"hi_{c}"] <= 1.0


def test_residuals_sum_to_about_zero(spark, sf001):
    sums = returns.ols_residuals_by_symbol(spark, sf001).groupBy("symbol").agg(
        F.sum("residual").alias("s"), F.max(F.abs("residual")).alias("m"), F.count(F.lit(1)).alias("n")
    ).collect()
    for r in sums:
        assert abs(r["s"]) <= 1e-9 * r["n"] * max(r["m"], 1e-12) + 1e-12


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    base = sorted(tuple(r) for r in returns.exact_return_quantiles_by_symbol(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        other = sorted(tuple(r) for r in returns.exact_return_quantiles_by_symbol(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_a_checkpoint_is_written_once(spark):
    from tickprep.session import checkpointed, written

    df = spark.range(20).withColumn("half", F.col("id") / 2)
    first = checkpointed(df)
    assert written(first) is first
    derived = first.where("id > 3")
    again = written(derived)
    assert again is not derived and written(again) is again
    assert sorted(r["id"] for r in again.collect()) == list(range(4, 20))
