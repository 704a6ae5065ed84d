"""Jobs over the daily return deliveries (``return_series``).

Most jobs start from the current returns: one row per (symbol,
trade_date), the latest delivery winning.  A symbol then has at most one row
per trading day, some 260 a year however often it was delivered, so the exact
quantiles behind the outlier rules come from one aggregate per symbol.
Each job has a DuckDB statement beside it (``*_SQL``) that states the same
result over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null, round_half_even
from tickprep.operators.columns import conditional_shift, filter_by_flag
from tickprep.operators.ordering import (
    day_positions,
    missing_weekdays,
    rolling_stddev,
    running_sum_by_day,
    top_k_by_day,
)
from tickprep.operators.outliers import (
    flag_iqr,
    flag_summary,
    flag_zscore,
    flag_agreement,
    iqr_fences,
    iqr_flag,
    treatment_params,
    treatment_variants,
    variant_rows,
    winsorize,
    zscore_flag,
    zscore_params,
)
from tickprep.operators.keys import join_fitted, null_safe_join
from tickprep.operators.profile import boxplot_of_small_groups, histogram
from tickprep.operators.quantiles import approx_quantiles, gathered_quantiles, quantile_of, sorted_values
from tickprep.operators.regression import complete_pairs, line_of, ols_fit, ols_residuals, regression_metrics
from tickprep.operators.series import override_by_key
from tickprep.plans.tables import broadcast_if_small, current_returns_of, table
from tickprep.session import checkpointed, fresh_dir, stamp
from tickprep.sources.storage import snapshot_path
from tickprep.streaming.upsert import upsert_latest

X, Y = "daily_return", "daily_return_2"
BY = ["symbol"]
# One current row per symbol and day bounds the size of a symbol, so its values can be sorted in one task.
PER_SYMBOL = "gathered"
QUANTILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)

# Current returns in SQL, the first step of most statements below.
CURRENT_RETURNS_SQL = """
WITH src AS (
  SELECT symbol, trade_date,
         CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return,
         CASE WHEN isnan(daily_return_2) THEN NULL ELSE daily_return_2 END AS daily_return_2,
         loaded_at
  FROM return_series
), cur AS (
  SELECT symbol, trade_date, daily_return, daily_return_2, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, daily_return DESC NULLS LAST, daily_return_2 DESC NULLS LAST) AS rn
    FROM src) WHERE rn = 1
)"""

_QUARTILES_SQL = """, q AS (
  SELECT symbol, quantile_cont(daily_return, 0.25) AS q1, quantile_cont(daily_return, 0.75) AS q3
  FROM cur WHERE daily_return IS NOT NULL GROUP BY symbol
), fences AS (
  SELECT symbol, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
), zp AS (
  SELECT symbol, avg(daily_return) AS m, stddev_pop(daily_return) AS sd FROM cur GROUP BY symbol
), flagged AS (
  SELECT c.*, coalesce(c.daily_return < f.lower OR c.daily_return > f.upper, false) AS outlier_iqr,
         coalesce(CASE WHEN z.sd > 0 THEN abs((c.daily_return - z.m) / z.sd) > 3 END, false) AS outlier_z,
         f.lower, f.upper
  FROM cur c LEFT JOIN fences f USING (symbol) LEFT JOIN zp z USING (symbol)
)"""

_VARIANTS_SQL = """, vq AS (
  SELECT symbol,
    quantile_cont(daily_return, 0.25) FILTER (WHERE daily_return IS NOT NULL) AS q1,
    quantile_cont(daily_return, 0.75) FILTER (WHERE daily_return IS NOT NULL) AS q3,
    quantile_cont(daily_return, 0.05) FILTER (WHERE daily_return IS NOT NULL) AS x_lo,
    quantile_cont(daily_return, 0.95) FILTER (WHERE daily_return IS NOT NULL) AS x_hi,
    quantile_cont(daily_return_2, 0.05) FILTER (WHERE daily_return_2 IS NOT NULL) AS y_lo,
    quantile_cont(daily_return_2, 0.95) FILTER (WHERE daily_return_2 IS NOT NULL) AS y_hi
  FROM cur GROUP BY symbol
), vp AS (
  SELECT symbol, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, x_lo, x_hi, y_lo, y_hi FROM vq
), variants AS (
  SELECT 'all' AS variant, symbol, trade_date, daily_return, daily_return_2 FROM cur
  UNION ALL
  SELECT 'filtered_iqr', c.symbol, c.trade_date, c.daily_return, c.daily_return_2
  FROM cur c LEFT JOIN vp USING (symbol)
  WHERE NOT coalesce(c.daily_return < vp.lower OR c.daily_return > vp.upper, false)
  UNION ALL
  SELECT 'winsorized', c.symbol, c.trade_date,
    CASE WHEN c.daily_return IS NULL THEN NULL WHEN c.daily_return < vp.x_lo THEN vp.x_lo
         WHEN c.daily_return > vp.x_hi THEN vp.x_hi ELSE c.daily_return END,
    CASE WHEN c.daily_return_2 IS NULL THEN NULL WHEN c.daily_return_2 < vp.y_lo THEN vp.y_lo
         WHEN c.daily_return_2 > vp.y_hi THEN vp.y_hi ELSE c.daily_return_2 END
  FROM cur c LEFT JOIN vp USING (symbol)
)"""

_FIT_SQL = """, pairs AS (
  SELECT {keys}, trade_date, daily_return AS x, daily_return_2 AS y FROM {src}
  WHERE daily_return IS NOT NULL AND daily_return_2 IS NOT NULL
), fit AS (
  SELECT {keys}, count(*) AS rows,
    CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE covar_pop(y, x) / var_pop(x) END AS slope,
    avg(x) AS mx, avg(y) AS my
  FROM pairs GROUP BY {keys}
), fit2 AS (
  SELECT {keys}, rows, slope, my - slope * mx AS intercept FROM fit
), resid AS (
  SELECT p.*, f.rows, f.slope, f.intercept, p.y - (f.intercept + f.slope * p.x) AS r
  FROM pairs p JOIN fit2 f USING ({keys})
), metrics AS (
  SELECT {keys}, any_value(rows) AS rows, any_value(slope) AS slope, any_value(intercept) AS intercept,
    sum(r * r) AS ssr, var_pop(y) * count(*) AS sst, avg(abs(r)) AS mae
  FROM resid GROUP BY {keys}
)"""

_R2_SQL = """CASE WHEN rows < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN ssr = 0 THEN 1.0 ELSE 0.0 END
  ELSE 1.0 - ssr / sst END"""


def current_returns(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert the deliveries into a stored current table and return that table.

    One row per (symbol, trade_date): the latest ``loaded_at`` wins, ties to
    the larger ``daily_return`` then ``daily_return_2`` (NULL lowest); NaN is
    NULL.  The table is stored under the shared folder, partitioned by
    trade month, and a later load only rewrites the months it touches.
    """
    target = table_path or fresh_dir(spark, "current_returns")
    deliveries = table(spark, base, "return_series")
    return upsert_returns(spark, deliveries, target)


def upsert_returns(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Merge a batch of deliveries into the stored current-returns table at ``target``."""
    from tickprep.plans.tables import current_from_deliveries

    batch = current_from_deliveries(deliveries)
    return upsert_latest(
        spark,
        target,
        batch,
        keys=["symbol", "trade_date"],
        order=["loaded_at", X, Y],
        values=[X, Y, "loaded_at"],
        partition=F.date_format("trade_date", "yyyy-MM"),
    )


CURRENT_RETURNS_TABLE_SQL = CURRENT_RETURNS_SQL + "\nSELECT * FROM cur"


def shift_returns_before_cutoff(
    spark: SparkSession, base: str, cutoff: str = "2022-05-01", delta: float = -0.0015
) -> DataFrame:
    """Add ``delta`` to ``daily_return`` on every delivery dated before ``cutoff``; all rows kept."""
    rs = table(spark, base, "return_series")
    return conditional_shift(rs, X, F.col("trade_date") < F.lit(dt.date.fromisoformat(cutoff)), delta)


SHIFT_RETURNS_BEFORE_CUTOFF_SQL = """
SELECT symbol, trade_date,
  CASE WHEN trade_date < DATE '2022-05-01' THEN daily_return + (-0.0015) ELSE daily_return END AS daily_return,
  daily_return_2, loaded_at
FROM return_series"""


def _overrides(spark: SparkSession, base: str) -> DataFrame:
    # Repeated entries are copies of one another, so one of each suffices.
    return table(spark, base, "shock_overrides").select("symbol", "trade_date", "override_return").distinct()


def apply_return_shocks(spark: SparkSession, base: str) -> DataFrame:
    """Replace ``daily_return`` with the hand-entered override on matching current rows."""
    cur = current_returns_of(spark, base)
    updated, _ = override_by_key(cur, broadcast_if_small(_overrides(spark, base)), ["symbol", "trade_date"], X, "override_return")
    return updated


def unmatched_overrides(spark: SparkSession, base: str) -> DataFrame:
    """Overrides whose (symbol, trade_date) matches no current row (for example a Saturday)."""
    _, unmatched = override_by_key(
        current_returns_of(spark, base), _overrides(spark, base), ["symbol", "trade_date"], X, "override_return"
    )
    return unmatched


UNMATCHED_OVERRIDES_SQL = CURRENT_RETURNS_SQL + """
SELECT DISTINCT o.symbol, o.trade_date, o.override_return FROM shock_overrides o
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.symbol = o.symbol AND c.trade_date = o.trade_date)"""

APPLY_RETURN_SHOCKS_SQL = CURRENT_RETURNS_SQL + """, o AS (SELECT DISTINCT symbol, trade_date, override_return FROM shock_overrides)
SELECT c.symbol, c.trade_date,
  CASE WHEN o.override_return IS NOT NULL THEN o.override_return ELSE c.daily_return END AS daily_return,
  c.daily_return_2, c.loaded_at
FROM cur c LEFT JOIN o USING (symbol, trade_date)"""


def derived_return_columns(spark: SparkSession, base: str) -> DataFrame:
    """Absolute and squared return, a 0.6/0.4 mix of both returns, and percent rounded to cents."""
    cur = current_returns_of(spark, base)
    x, y = F.col(X), F.col(Y)
    return cur.select(
        "symbol",
        "trade_date",
        F.abs(x).alias("abs_return"),
        (x * x).alias("squared_return"),
        (F.lit(0.6) * x + F.lit(0.4) * y).alias("mix"),
        round_half_even(F.lit(100.0) * x, 2).alias("return_pct"),
    )


DERIVED_RETURN_COLUMNS_SQL = CURRENT_RETURNS_SQL + """
SELECT symbol, trade_date, abs(daily_return) AS abs_return, daily_return * daily_return AS squared_return,
  0.6 * daily_return + 0.4 * daily_return_2 AS mix,
  round_even((100.0 * daily_return) * 100.0, 0) / 100.0 + 0.0 AS return_pct
FROM cur"""


def flag_return_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Flag current returns strictly outside their symbol's 1.5 IQR fences."""
    cur = current_returns_of(spark, base, X, reused=True)
    return flag_iqr(cur, X, BY, 1.5, "outlier_iqr", method=PER_SYMBOL).select("symbol", "trade_date", X, "outlier_iqr")


FLAG_RETURN_OUTLIERS_IQR_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """
SELECT symbol, trade_date, daily_return, outlier_iqr FROM flagged"""


def flag_return_outliers_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Flag current returns whose population z-score within the symbol exceeds 3."""
    cur = current_returns_of(spark, base, X, reused=True)
    return flag_zscore(cur, X, BY, 3.0, "outlier_z").select("symbol", "trade_date", X, "outlier_z")


FLAG_RETURN_OUTLIERS_ZSCORE_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """
SELECT symbol, trade_date, daily_return, outlier_z FROM flagged"""


def list_iqr_flagged_returns(spark: SparkSession, base: str) -> DataFrame:
    """Only the current returns the IQR rule flags, with the fences used."""
    cur = current_returns_of(spark, base, X, reused=True)
    flagged = flag_iqr(cur, X, BY, 1.5, "outlier_iqr", keep_fences=True, method=PER_SYMBOL)
    return filter_by_flag(flagged, "outlier_iqr", True, ["symbol", "trade_date", X, "lower", "upper"])


LIST_IQR_FLAGGED_RETURNS_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """
SELECT symbol, trade_date, daily_return, lower, upper FROM flagged WHERE outlier_iqr"""


def _both_flags(cur: DataFrame) -> DataFrame:
    fences = iqr_fences(cur, X, BY, 1.5, PER_SYMBOL)
    params = null_safe_join(fences, zscore_params(cur, X, BY), BY, "full")
    joined = join_fitted(cur, params, BY, "left")
    x = nan_to_null(X)
    return joined.select(
        "symbol",
        "trade_date",
        iqr_flag(x, F.col("lower"), F.col("upper")).alias("outlier_iqr"),
        zscore_flag(x, F.col("z_mean"), F.col("z_sd"), 3.0).alias("outlier_z"),
    )


def outlier_flag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and rule (``iqr``, ``zscore``): flagged count and fraction of all current rows."""
    flags = _both_flags(current_returns_of(spark, base, X, reused=True))
    return flag_summary(flags, {"iqr": "outlier_iqr", "zscore": "outlier_z"}, BY)


OUTLIER_FLAG_SUMMARY_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """
SELECT symbol, 'iqr' AS rule, CAST(count_if(outlier_iqr) AS BIGINT) AS flagged_count,
  count_if(outlier_iqr) / count(*) AS flagged_fraction FROM flagged GROUP BY symbol
UNION ALL
SELECT symbol, 'zscore', CAST(count_if(outlier_z) AS BIGINT), count_if(outlier_z) / count(*) FROM flagged GROUP BY symbol"""


def outlier_rule_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: rows where the IQR and z-score rules disagree, and whether there are none."""
    flags = _both_flags(current_returns_of(spark, base, X, reused=True))
    return flag_agreement(flags, "outlier_iqr", "outlier_z", BY)


OUTLIER_RULE_AGREEMENT_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """
SELECT symbol, CAST(count_if(outlier_iqr <> outlier_z) AS BIGINT) AS disagreements,
  count_if(outlier_iqr <> outlier_z) = 0 AS agree FROM flagged GROUP BY symbol"""


def winsorize_returns(spark: SparkSession, base: str) -> DataFrame:
    """Clip both returns of each symbol to their own 5th and 95th percentiles."""
    cur = current_returns_of(spark, base, X, Y, reused=True)
    return winsorize(cur, [X, Y], BY, 0.05, 0.95, PER_SYMBOL).select("symbol", "trade_date", X, Y)


WINSORIZE_RETURNS_SQL = CURRENT_RETURNS_SQL + _VARIANTS_SQL + """
SELECT symbol, trade_date, daily_return, daily_return_2 FROM variants WHERE variant = 'winsorized'"""


def _variants(spark: SparkSession, base: str) -> DataFrame:
    cur = current_returns_of(spark, base, X, Y, reused=True)
    return treatment_variants(cur, X, Y, BY, k=1.5, lower=0.05, upper=0.95, method=PER_SYMBOL)


def return_treatment_variants(spark: SparkSession, base: str) -> DataFrame:
    """The current returns three times: ``all``, ``filtered_iqr`` and ``winsorized``."""
    return _variants(spark, base).select("variant", "symbol", "trade_date", X, Y)


RETURN_TREATMENT_VARIANTS_SQL = CURRENT_RETURNS_SQL + _VARIANTS_SQL + "\nSELECT * FROM variants"


def return_ols_fit_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of the second return on the first, per symbol."""
    return ols_fit(current_returns_of(spark, base), X, Y, BY).select("symbol", "rows", "slope", "intercept")


RETURN_OLS_FIT_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + _FIT_SQL.format(keys="symbol", src="cur") + """
SELECT symbol, rows, slope, intercept FROM fit2"""


def ols_residuals_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per complete pair: fitted second return, residual and position within the symbol."""
    resid = ols_residuals(current_returns_of(spark, base, X, Y, reused=True), X, Y, BY)
    return day_positions(resid, BY, "trade_date", "position").select(
        "symbol", "trade_date", "prediction", "residual", "position"
    )


OLS_RESIDUALS_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + _FIT_SQL.format(keys="symbol", src="cur") + """
SELECT symbol, trade_date, intercept + slope * x AS prediction, r AS residual,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS BIGINT) AS position
FROM resid"""


def regression_metrics_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """In-sample R squared and mean absolute error of each symbol's line."""
    return regression_metrics(current_returns_of(spark, base, X, Y, reused=True), X, Y, BY).select("symbol", "rows", "r2", "mae")


REGRESSION_METRICS_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + _FIT_SQL.format(keys="symbol", src="cur") + f"""
SELECT symbol, rows, {_R2_SQL} AS r2, mae FROM metrics"""


def regression_sensitivity_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and treatment: rows, slope, intercept, R squared and MAE of the line.

    A symbol has at most one row per trading day, so one aggregate gathers its
    returns, and bounds, treatments, fits and errors all come from that array.
    """
    x, y = nan_to_null(X), nan_to_null(Y)
    pair = F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))
    # The arrays are small but take work, so their partitions are not merged.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per = current_returns_of(spark, base, X, Y).repartition(tasks, *BY).groupBy(*BY).agg(sorted_values(X).alias("xs"), sorted_values(Y).alias("ys"), F.collect_list(pair).alias("pairs"))
    q1, q3 = quantile_of(F.col("xs"), 0.25), quantile_of(F.col("xs"), 0.75)
    bounds = {"lower": q1 - 1.5 * (q3 - q1), "upper": q3 + 1.5 * (q3 - q1)}
    bounds |= {f"{c}_{side}": quantile_of(F.col(f"{c}s"), p) for c in "xy" for side, p in (("low", 0.05), ("high", 0.95))}
    clipped = lambda p, c: F.greatest(F.least(p[c], F.col(f"{c}_high")), F.col(f"{c}_low")).alias(c)
    treated = {
        "all": F.col("pairs"),
        "filtered_iqr": F.filter("pairs", lambda p: (p["x"] >= F.col("lower")) & (p["x"] <= F.col("upper"))),
        "winsorized": F.transform("pairs", lambda p: F.struct(clipped(p, "x"), clipped(p, "y"))),
    }
    variants = F.explode(F.array(*[F.struct(F.lit(name).alias("variant"), pairs.alias("pairs")) for name, pairs in treated.items()]))
    lines = per.withColumns(bounds).select(*BY, variants.alias("v")).select(*BY, "v.variant", line_of(F.col("v.pairs")).alias("line"))
    return lines.where("line IS NOT NULL").select(*BY, "variant", "line.*")


REGRESSION_SENSITIVITY_BY_SYMBOL_SQL = (
    CURRENT_RETURNS_SQL
    + _VARIANTS_SQL
    + _FIT_SQL.format(keys="symbol, variant", src="variants")
    + f"""
SELECT symbol, variant, rows, slope, intercept, {_R2_SQL} AS r2, mae FROM metrics"""
)


def summary_sensitivity_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and treatment: rows, mean, exact median and sample std of the first return."""
    cur = current_returns_of(spark, base, X, reused=True)
    params = treatment_params(cur, X, by=BY, method=PER_SYMBOL)
    per = variant_rows(cur, params, X, by=BY).groupBy("symbol", "variant").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(X).alias("mean"), F.stddev_samp(X).alias("std"), sorted_values(X).alias("_s")
    )
    return per.select("symbol", "variant", "rows", "mean", quantile_of(F.col("_s"), 0.5).alias("median"), "std")


SUMMARY_SENSITIVITY_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + _VARIANTS_SQL + """
SELECT symbol, variant, count(*) AS rows, avg(daily_return) AS mean,
  quantile_cont(daily_return, 0.5) AS median, stddev_samp(daily_return) AS std
FROM variants GROUP BY symbol, variant"""


def return_histogram_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """A 30-bin equal-width histogram of the first return per symbol."""
    return histogram(current_returns_of(spark, base, X, reused=True), X, BY, 30)


RETURN_HISTOGRAM_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + """, v AS (
  SELECT symbol, daily_return AS x FROM cur WHERE daily_return IS NOT NULL
), span AS (
  SELECT symbol,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY symbol
), bins AS (
  SELECT symbol, b AS bin, lo + (b - 1) * ((hi - lo) / 30.0) AS lower,
    CASE WHEN b = 30 THEN hi ELSE lo + b * ((hi - lo) / 30.0) END AS upper
  FROM span, range(1, 31) t(b)
)
SELECT bins.symbol, CAST(bin AS INTEGER) AS bin, lower, upper,
  CAST(count(v.x) AS BIGINT) AS count
FROM bins LEFT JOIN v ON v.symbol = bins.symbol
  AND v.x >= bins.lower AND (v.x < bins.upper OR (bins.bin = 30 AND v.x <= bins.upper))
GROUP BY bins.symbol, bin, lower, upper"""


def return_boxplot_by_variant(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of the first return per symbol and treatment."""
    cur = current_returns_of(spark, base, X, reused=True)
    params = treatment_params(cur, X, by=BY, method=PER_SYMBOL)
    return boxplot_of_small_groups(variant_rows(cur, params, X, by=BY), X, ["symbol", "variant"], 1.5)


RETURN_BOXPLOT_BY_VARIANT_SQL = CURRENT_RETURNS_SQL + _VARIANTS_SQL + """, bq AS (
  SELECT symbol, variant, quantile_cont(daily_return, 0.25) AS q1, quantile_cont(daily_return, 0.5) AS median,
    quantile_cont(daily_return, 0.75) AS q3
  FROM variants WHERE daily_return IS NOT NULL GROUP BY symbol, variant
)
SELECT symbol, variant, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_low,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
  CAST(count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS fliers
FROM (SELECT v.symbol, v.variant, v.daily_return AS x, bq.q1, bq.median, bq.q3
      FROM variants v JOIN bq USING (symbol, variant) WHERE v.daily_return IS NOT NULL)
GROUP BY symbol, variant"""


def exact_return_quantiles_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated 5/25/50/75/95 % quantiles of the first return per symbol."""
    return gathered_quantiles(current_returns_of(spark, base, X), X, QUANTILE_PROBS, BY)


EXACT_RETURN_QUANTILES_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + """
SELECT symbol, unnest(ps) AS p, unnest(qs) AS value FROM (
  SELECT symbol, [0.05, 0.25, 0.5, 0.75, 0.95]::DOUBLE[] AS ps,
    quantile_cont(daily_return, [0.05, 0.25, 0.5, 0.75, 0.95]) AS qs
  FROM cur WHERE daily_return IS NOT NULL GROUP BY symbol)"""


def approx_return_quantiles_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based 5/25/50/75/95 % quantiles per symbol, rank error at most n / 10000."""
    return approx_quantiles(current_returns_of(spark, base), X, QUANTILE_PROBS, BY, accuracy=10_000)


def approx_outlier_flags(spark: SparkSession, base: str) -> DataFrame:
    """IQR flags per symbol from sketch quartiles, cheap for very large symbols."""
    cur = current_returns_of(spark, base, X, reused=True)
    return flag_iqr(cur, X, BY, 1.5, "outlier", method="approx").select("symbol", "trade_date", "outlier")


def rolling_volatility_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Sample std of the first return over each row and the 19 rows before it."""
    cur = current_returns_of(spark, base, X, reused=True)
    return rolling_stddev(cur, BY, "trade_date", X, 20, "volatility").select("symbol", "trade_date", "volatility")


ROLLING_VOLATILITY_BY_SYMBOL_SQL = CURRENT_RETURNS_SQL + """
SELECT symbol, trade_date,
  CASE WHEN count(*) OVER w = 20 AND count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS volatility
FROM cur
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""


def volatility_baseline_error(spark: SparkSession, base: str, test_from: str = "2025-01-01") -> DataFrame:
    """RMSE and MAE of the previous-20-row volatility as a forecast of next-day |return|."""
    cur = current_returns_of(spark, base, X, reused=True)
    fc = rolling_stddev(cur, BY, "trade_date", X, 20, "forecast", include_current=False)
    err = fc.select(
        "symbol", "trade_date", (F.col("forecast") - F.abs(F.col(X))).alias("e")
    ).where((F.col("trade_date") >= F.lit(dt.date.fromisoformat(test_from))) & F.col("e").isNotNull())
    return err.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
    )


VOLATILITY_BASELINE_ERROR_SQL = CURRENT_RETURNS_SQL + """, f AS (
  SELECT symbol, trade_date, abs(daily_return) AS realized,
    CASE WHEN count(*) OVER w = 20 AND count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS forecast
  FROM cur
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, count(*) AS rows, sqrt(avg((forecast - realized) * (forecast - realized))) AS rmse,
  avg(abs(forecast - realized)) AS mae
FROM f WHERE trade_date >= DATE '2025-01-01' AND forecast IS NOT NULL AND realized IS NOT NULL
GROUP BY symbol"""


def price_level_from_returns(spark: SparkSession, base: str, start: float = 100.0) -> DataFrame:
    """A level path per symbol: ``start`` plus the running sum of returns (NULL counts as 0)."""
    cur = current_returns_of(spark, base, X, reused=True)
    summed = running_sum_by_day(cur, BY, "trade_date", X, "_cum")
    level = F.when(F.col(X).isNotNull(), F.lit(float(start)) + F.col("_cum"))
    return summed.select("symbol", "trade_date", X, level.alias("level"))


PRICE_LEVEL_FROM_RETURNS_SQL = CURRENT_RETURNS_SQL + """
SELECT symbol, trade_date, daily_return,
  CASE WHEN daily_return IS NOT NULL THEN 100.0 + sum(coalesce(daily_return, 0.0)) OVER (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS level
FROM cur"""


def missing_trading_days(spark: SparkSession, base: str) -> DataFrame:
    """Monday-to-Friday days inside each symbol's span that have no delivery at all."""
    rs = table(spark, base, "return_series").select("symbol", "trade_date").distinct()
    return missing_weekdays(rs, BY, "trade_date")


MISSING_TRADING_DAYS_SQL = """
WITH span AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM return_series GROUP BY symbol),
days AS (
  SELECT symbol, CAST(d AS DATE) AS trade_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
)
SELECT symbol, trade_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM return_series r WHERE r.symbol = days.symbol AND r.trade_date = days.trade_date)"""


def largest_moves_top10(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per symbol, the ``k`` days with the largest absolute first return (later day first on ties)."""
    cur = current_returns_of(spark, base).where(F.col(X).isNotNull())
    order = [F.abs(F.col(X)).desc(), F.col("trade_date").desc()]
    top = top_k_by_day(cur, BY, "trade_date", order, k, "rank")
    return top.select("symbol", F.col("rank").cast("int").alias("rank"), "trade_date", X)


LARGEST_MOVES_TOP10_SQL = CURRENT_RETURNS_SQL + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, trade_date, daily_return FROM (
  SELECT symbol, trade_date, daily_return,
    row_number() OVER (PARTITION BY symbol ORDER BY abs(daily_return) DESC, trade_date DESC) AS rank
  FROM cur WHERE daily_return IS NOT NULL) WHERE rank <= 10"""


def stage_return_snapshots(
    spark: SparkSession, base: str, zone: str | None = None, snapshot_stamp: str | None = None
) -> DataFrame:
    """Write the current returns to ``<zone>/current_returns_<stamp>`` (Parquet) and return them.

    Writing the same stamp again replaces the folder with the same rows.
    """
    zone = zone or fresh_dir(spark, "snapshots")
    path = snapshot_path(zone, "current_returns", snapshot_stamp or stamp(), "")
    current_returns_of(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STAGE_RETURN_SNAPSHOTS_SQL = CURRENT_RETURNS_TABLE_SQL


def flagged_return_evidence(spark: SparkSession, base: str) -> DataFrame:
    """What surrounds each return flagged by the IQR rule, to tell a feed error from a market event.

    Beside the return stand how often it was delivered and with how many
    different values, and how many symbols were flagged and traded that day.
    """
    cur = current_returns_of(spark, base, X, reused=True)
    flags = flag_iqr(cur, X, BY, 1.5, "flagged", method=PER_SYMBOL)
    days = flags.groupBy("trade_date").agg(F.count_if("flagged").alias("day_flagged"), F.count(X).alias("day_symbols"))
    deliveries = table(spark, base, "return_series").groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(nan_to_null(X)).alias("delivered_values")
    )
    return flags.where("flagged").join(deliveries, ["symbol", "trade_date"]).join(days, "trade_date").select(
        "symbol", "trade_date", X, "deliveries", "delivered_values", "day_flagged", "day_symbols"
    )


FLAGGED_RETURN_EVIDENCE_SQL = CURRENT_RETURNS_SQL + _QUARTILES_SQL + """, days AS (
  SELECT trade_date, CAST(count_if(outlier_iqr) AS BIGINT) AS day_flagged, count(daily_return) AS day_symbols FROM flagged GROUP BY trade_date
), d AS (
  SELECT symbol, trade_date, count(*) AS deliveries, count(DISTINCT daily_return) AS delivered_values FROM src GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, daily_return, deliveries, delivered_values, day_flagged, day_symbols
FROM flagged JOIN d USING (symbol, trade_date) JOIN days USING (trade_date) WHERE outlier_iqr"""


def treatment_holdout_errors(spark: SparkSession, base: str, test_from: str = "2025-01-01") -> DataFrame:
    """Per symbol and outlier treatment: errors on later days of the line fitted on treated earlier days."""
    pairs = complete_pairs(current_returns_of(spark, base, X, Y), X, Y)
    pairs = checkpointed(pairs.withColumn("later", F.col("trade_date") >= F.lit(dt.date.fromisoformat(test_from))))
    treated = treatment_variants(pairs.where("NOT later").drop("later"), X, Y, BY, method=PER_SYMBOL)
    fit = ols_fit(treated, X, Y, ["symbol", "variant"]).withColumnRenamed("rows", "train_rows")
    error = F.col(Y) - (F.col("intercept") + F.col("slope") * F.col(X))
    errors = pairs.where("later").join(fit, "symbol").select("symbol", "variant", "train_rows", error.alias("e"))
    return errors.groupBy("symbol", "variant", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae")
    )


TREATMENT_HOLDOUT_ERRORS_SQL = (
    CURRENT_RETURNS_SQL.replace("), cur AS (", "), every AS (")
    + """, complete AS (SELECT * FROM every WHERE daily_return IS NOT NULL AND daily_return_2 IS NOT NULL),
cur AS (SELECT * FROM complete WHERE trade_date < DATE '2025-01-01')"""
    + _VARIANTS_SQL
    + _FIT_SQL.format(keys="symbol, variant", src="variants")
    + """, e AS (
  SELECT f.symbol, f.variant, f.rows, c.daily_return_2 - (f.intercept + f.slope * c.daily_return) AS e
  FROM complete c JOIN fit2 f USING (symbol) WHERE c.trade_date >= DATE '2025-01-01'
)
SELECT symbol, variant, rows AS train_rows, count(*) AS test_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM e GROUP BY symbol, variant, rows"""
)
