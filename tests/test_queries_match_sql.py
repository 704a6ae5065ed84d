"""Every job that has a SQL statement beside it returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickprep.plans import bars, feeds, forecast, history, landed, landed_types, profiles, returns
from tickprep.streaming import jobs as streams

PAIRS = [
    (returns.current_returns, returns.CURRENT_RETURNS_TABLE_SQL),
    (returns.shift_returns_before_cutoff, returns.SHIFT_RETURNS_BEFORE_CUTOFF_SQL),
    (returns.apply_return_shocks, returns.APPLY_RETURN_SHOCKS_SQL),
    (returns.derived_return_columns, returns.DERIVED_RETURN_COLUMNS_SQL),
    (returns.flag_return_outliers_iqr, returns.FLAG_RETURN_OUTLIERS_IQR_SQL),
    (returns.flag_return_outliers_zscore, returns.FLAG_RETURN_OUTLIERS_ZSCORE_SQL),
    (returns.list_iqr_flagged_returns, returns.LIST_IQR_FLAGGED_RETURNS_SQL),
    (returns.outlier_flag_summary, returns.OUTLIER_FLAG_SUMMARY_SQL),
    (returns.outlier_rule_agreement, returns.OUTLIER_RULE_AGREEMENT_SQL),
    (returns.winsorize_returns, returns.WINSORIZE_RETURNS_SQL),
    (returns.return_treatment_variants, returns.RETURN_TREATMENT_VARIANTS_SQL),
    (returns.return_ols_fit_by_symbol, returns.RETURN_OLS_FIT_BY_SYMBOL_SQL),
    (returns.ols_residuals_by_symbol, returns.OLS_RESIDUALS_BY_SYMBOL_SQL),
    (returns.regression_metrics_by_symbol, returns.REGRESSION_METRICS_BY_SYMBOL_SQL),
    (returns.regression_sensitivity_by_symbol, returns.REGRESSION_SENSITIVITY_BY_SYMBOL_SQL),
    (returns.summary_sensitivity_by_symbol, returns.SUMMARY_SENSITIVITY_BY_SYMBOL_SQL),
    (returns.return_histogram_by_symbol, returns.RETURN_HISTOGRAM_BY_SYMBOL_SQL),
    (returns.return_boxplot_by_variant, returns.RETURN_BOXPLOT_BY_VARIANT_SQL),
    (returns.exact_return_quantiles_by_symbol, returns.EXACT_RETURN_QUANTILES_BY_SYMBOL_SQL),
    (returns.rolling_volatility_by_symbol, returns.ROLLING_VOLATILITY_BY_SYMBOL_SQL),
    (returns.volatility_baseline_error, returns.VOLATILITY_BASELINE_ERROR_SQL),
    (forecast.volatility_feature_table, forecast.VOLATILITY_FEATURE_TABLE_SQL),
    (history.point_in_time_volatility, history.POINT_IN_TIME_VOLATILITY_SQL),
    (history.returns_from_price_bars, history.RETURNS_FROM_PRICE_BARS_SQL),
    (returns.price_level_from_returns, returns.PRICE_LEVEL_FROM_RETURNS_SQL),
    (returns.missing_trading_days, returns.MISSING_TRADING_DAYS_SQL),
    (returns.largest_moves_top10, returns.LARGEST_MOVES_TOP10_SQL),
    (returns.stage_return_snapshots, returns.STAGE_RETURN_SNAPSHOTS_SQL),
    (returns.flagged_return_evidence, returns.FLAGGED_RETURN_EVIDENCE_SQL),
    (returns.treatment_holdout_errors, returns.TREATMENT_HOLDOUT_ERRORS_SQL),
    (feeds.load_feed_replies_strictly, feeds.LOAD_FEED_REPLIES_STRICTLY_SQL),
    (feeds.reconcile_price_feeds, feeds.RECONCILE_PRICE_FEEDS_SQL),
    (profiles.fill_profile_medians, profiles.FILL_PROFILE_MEDIANS_SQL),
    (profiles.drop_sparse_profile_columns, profiles.DROP_SPARSE_PROFILE_COLUMNS_SQL),
    (profiles.minmax_scale_profiles, profiles.MINMAX_SCALE_PROFILES_SQL),
    (profiles.clean_profile_features, profiles.CLEAN_PROFILE_FEATURES_SQL),
    (profiles.compare_profile_missingness, profiles.COMPARE_PROFILE_MISSINGNESS_SQL),
    (profiles.compare_profile_ranges, profiles.COMPARE_PROFILE_RANGES_SQL),
    (profiles.fill_medians_by_city, profiles.FILL_MEDIANS_BY_CITY_SQL),
    (profiles.scale_fit_on_history, profiles.SCALE_FIT_ON_HISTORY_SQL),
    (profiles.validate_cleaned_profiles, profiles.VALIDATE_CLEANED_PROFILES_SQL),
    (profiles.profile_summary_stats, profiles.PROFILE_SUMMARY_STATS_SQL),
    (profiles.table_missingness_profile, profiles.TABLE_MISSINGNESS_PROFILE_SQL),
    (profiles.numeric_column_roles, profiles.NUMERIC_COLUMN_ROLES_SQL),
    (profiles.storage_roundtrip_check, profiles.STORAGE_ROUNDTRIP_CHECK_SQL),
    (profiles.convert_by_suffix, profiles.CONVERT_BY_SUFFIX_SQL),
    (bars.volume_summary_by_symbol, bars.VOLUME_SUMMARY_BY_SYMBOL_SQL),
    (bars.bar_column_stats_by_symbol, bars.BAR_COLUMN_STATS_BY_SYMBOL_SQL),
    (bars.validate_bar_rules, bars.VALIDATE_BAR_RULES_SQL),
    (bars.bar_positions, bars.BAR_POSITIONS_SQL),
    (bars.write_bars_if_absent, bars.WRITE_BARS_IF_ABSENT_SQL),
    (landed_types.ingest_landed_prices, landed_types.INGEST_LANDED_PRICES_SQL),
    (landed_types.landed_file_schemas, landed_types.LANDED_FILE_SCHEMAS_SQL),
    (bars.write_snapshot_pair, bars.WRITE_SNAPSHOT_PAIR_SQL),
    (bars.duplicate_row_counts, bars.DUPLICATE_ROW_COUNTS_SQL),
    (feeds.parse_price_payloads, feeds.PARSE_PRICE_PAYLOADS_SQL),
    (feeds.payload_reply_status, feeds.PAYLOAD_REPLY_STATUS_SQL),
    (feeds.choose_bar_source, feeds.CHOOSE_BAR_SOURCE_SQL),
    (feeds.validate_payload_frame, feeds.VALIDATE_PAYLOAD_FRAME_SQL),
    (feeds.ingest_daily_bars, feeds.INGEST_DAILY_BARS_SQL),
    (feeds.quarantined_daily_bars, feeds.QUARANTINED_DAILY_BARS_SQL),
    (landed.read_landed_profiles_csv, landed.READ_LANDED_PROFILES_CSV_SQL),
    (landed.read_landed_prices_auto_dates, landed.READ_LANDED_PRICES_AUTO_DATES_SQL),
    (landed.describe_landed_readings, landed.DESCRIBE_LANDED_READINGS_SQL),
    (landed.readings_category_summary, landed.READINGS_CATEGORY_SUMMARY_SQL),
    (streams.stream_current_returns, returns.CURRENT_RETURNS_TABLE_SQL),
    (streams.stream_daily_delivery_counts, streams.DAILY_DELIVERY_COUNTS_SQL),
    (streams.stream_ingest_payloads, feeds.STREAM_INGEST_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    """The same agreement on the small tables full of NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "job",
    [returns.winsorize_returns, returns.summary_sensitivity_by_symbol, returns.return_boxplot_by_variant, returns.regression_sensitivity_by_symbol],
    ids=lambda f: f.__name__,
)
def test_quantiles_for_groups_of_any_size_give_the_same_jobs(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(returns, "PER_SYMBOL", "exact")
    assert_same(job(spark, sf001), sf001, dict(PAIRS)[job])
