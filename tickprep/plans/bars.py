"""Jobs over the second price feed (``fallback_bars``) and the duplicate audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null
from tickprep.operators.keys import latest_per_key
from tickprep.operators.ordering import day_positions
from tickprep.operators.profile import column_stats, duplicate_count
from tickprep.operators.validate import validate_ohlcv
from tickprep.plans.tables import profiles_of, table
from tickprep.session import checkpointed, fresh_dir, stamp
from tickprep.sources.storage import snapshot_path, write_by_suffix, write_if_absent

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "loaded_at"]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_date): the latest ``loaded_at``, then the larger close (NULL lowest)."""
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "bar_date")]
    clean = bars.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})
    return latest_per_key(clean, ["symbol", "bar_date"], ["loaded_at", "close"], values)


def volume_summary_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: count, mean, min, max and total of traded volume over every row."""
    bars = table(spark, base, "fallback_bars")
    v = F.col("volume")
    return bars.groupBy("symbol").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.min(v).alias("minimum"),
        F.max(v).alias("maximum"),
        F.coalesce(F.sum(v), F.lit(0).cast("bigint")).alias("total"),
    )


VOLUME_SUMMARY_BY_SYMBOL_SQL = """
SELECT symbol, count(volume) AS count, avg(volume) AS mean, min(volume) AS minimum, max(volume) AS maximum,
  CAST(coalesce(sum(volume), 0) AS BIGINT) AS total
FROM fallback_bars GROUP BY symbol"""


def bar_column_stats_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and price column: min, exact median, max, mean and sample std."""
    bars = table(spark, base, "fallback_bars")
    return column_stats(bars, PRICE_COLUMNS, ["min", "median", "max", "mean", "std"], ["symbol"])


BAR_COLUMN_STATS_BY_SYMBOL_SQL = """
WITH l AS (
  SELECT symbol, 'open' AS column_name, CASE WHEN isnan(open) THEN NULL ELSE open END AS x FROM fallback_bars
  UNION ALL SELECT symbol, 'high', CASE WHEN isnan(high) THEN NULL ELSE high END FROM fallback_bars
  UNION ALL SELECT symbol, 'low', CASE WHEN isnan(low) THEN NULL ELSE low END FROM fallback_bars
  UNION ALL SELECT symbol, 'close', CASE WHEN isnan(close) THEN NULL ELSE close END FROM fallback_bars
  UNION ALL SELECT symbol, 'adj_close', CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END FROM fallback_bars
), s AS (
  SELECT symbol, column_name, min(x) AS mn, median(x) AS md, max(x) AS mx, avg(x) AS mean, stddev_samp(x) AS std
  FROM l GROUP BY symbol, column_name
)
SELECT symbol, column_name, statistic, value FROM s
UNPIVOT INCLUDE NULLS (value FOR statistic IN (mn AS 'min', md AS 'median', mx AS 'max', mean AS 'mean', std AS 'std'))"""


def validate_bar_rules(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: bars breaking the positive-price, range and volume rules (NULL breaks a rule)."""
    return validate_ohlcv(table(spark, base, "fallback_bars"), ["symbol"])


VALIDATE_BAR_RULES_SQL = """
SELECT symbol, count(*) AS rows,
  CAST(count_if(NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false)) AS BIGINT) AS bad_price,
  CAST(count_if(NOT coalesce(high >= low, false)) AS BIGINT) AS bad_range,
  CAST(count_if(NOT coalesce(volume >= 0, false)) AS BIGINT) AS bad_volume,
  count_if(NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false)) = 0
    AND count_if(NOT coalesce(high >= low, false)) = 0 AND count_if(NOT coalesce(volume >= 0, false)) = 0 AS passed
FROM fallback_bars GROUP BY symbol"""


def bar_positions(spark: SparkSession, base: str) -> DataFrame:
    """Latest bar per (symbol, date), numbered from 0 within its symbol in date order."""
    bars = checkpointed(latest_bars(table(spark, base, "fallback_bars")).select("symbol", "bar_date", "close"))
    return day_positions(bars, ["symbol"], "bar_date", "position")


BAR_POSITIONS_SQL = """
WITH b AS (
  SELECT symbol, bar_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY loaded_at DESC, close DESC NULLS LAST) AS rn
    FROM fallback_bars) WHERE rn = 1
)
SELECT symbol, bar_date, close, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS BIGINT) AS position
FROM b"""


def write_bars_if_absent(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the bars as Parquet only when nothing exists at ``target``; return what is stored there."""
    path = target or f"{fresh_dir(spark, 'bars')}/fallback_bars.parquet"
    write_if_absent(table(spark, base, "fallback_bars"), path)
    return spark.read.parquet(path).select(*BAR_COLUMNS)


WRITE_BARS_IF_ABSENT_SQL = "SELECT * FROM fallback_bars"


def write_snapshot_pair(
    spark: SparkSession,
    base: str,
    raw_zone: str | None = None,
    processed_zone: str | None = None,
    snapshot_stamp: str | None = None,
    prefix: str = "fallback_bars",
) -> DataFrame:
    """Save the bars as a raw CSV and a processed Parquet copy under one stamp; return the rows written."""
    bars = table(spark, base, "fallback_bars")
    tag = snapshot_stamp or stamp()
    root = fresh_dir(spark, "zones") if raw_zone is None or processed_zone is None else None
    raw_zone = raw_zone or f"{root}/raw"
    processed_zone = processed_zone or f"{root}/processed"
    write_by_suffix(bars, snapshot_path(raw_zone, prefix, tag, ".csv"))
    parquet_path = write_by_suffix(bars, snapshot_path(processed_zone, prefix, tag, ".parquet"))
    return spark.read.parquet(parquet_path).select(*BAR_COLUMNS)


WRITE_SNAPSHOT_PAIR_SQL = "SELECT * FROM fallback_bars"


def duplicate_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per table: rows and rows that repeat an earlier row (NULL equals NULL, NaN equals NaN)."""
    rs = table(spark, base, "return_series")
    bars = table(spark, base, "fallback_bars")
    prof = table(spark, base, "profile_records")
    parts = [
        duplicate_count(rs).select(F.lit("return_series").alias("table_name"), "rows", "duplicates"),
        duplicate_count(bars).select(F.lit("fallback_bars").alias("table_name"), "rows", "duplicates"),
        duplicate_count(prof, [c for c in prof.columns if c != "record_id"]).select(
            F.lit("profile_records").alias("table_name"), "rows", "duplicates"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DUPLICATE_ROW_COUNTS_SQL = """
SELECT 'return_series' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM return_series)) AS BIGINT) AS duplicates FROM return_series
UNION ALL
SELECT 'fallback_bars', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fallback_bars)) FROM fallback_bars
UNION ALL
SELECT 'profile_records', count(*), count(*) - (SELECT count(*) FROM (
  SELECT DISTINCT age, income, score, zipcode, city, extra_data, captured_at FROM profile_records)) FROM profile_records"""
