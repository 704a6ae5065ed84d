"""Physical plans: Python runs only for HTML, and no window gathers unpartitioned row data."""

from __future__ import annotations

import re

import pytest

from tickprep.plans import bars, feeds, landed, profiles, returns

JOBS = [
    returns.regression_sensitivity_by_symbol,
    returns.rolling_volatility_by_symbol,
    returns.price_level_from_returns,
    returns.largest_moves_top10,
    returns.ols_residuals_by_symbol,
    profiles.fill_medians_by_city,
    bars.bar_positions,
    feeds.ingest_daily_bars,
    landed.read_landed_prices_auto_dates,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_windows_are_partitioned(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(returns.missing_trading_days(spark, sf0001))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "daily_return" not in schema and "loaded_at" not in schema


APPLIES = [
    returns.flag_return_outliers_iqr,
    returns.flag_return_outliers_zscore,
    returns.winsorize_returns,
    returns.outlier_flag_summary,
    returns.regression_metrics_by_symbol,
    profiles.fill_medians_by_city,
]


@pytest.mark.parametrize("job", APPLIES, ids=[j.__name__ for j in APPLIES])
def test_applying_fitted_parameters_does_not_shuffle_the_rows(spark, sf0001, job):
    """Per-group parameters reach the rows by a broadcast, never by a sort-merge join."""
    plan = _plan(job(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_strict_loading_parses_each_day_once(spark, sf0001):
    plan = _plan(feeds.load_feed_replies_strictly(spark, sf0001))
    assert plan.count("from_json(MapType(") == 1
