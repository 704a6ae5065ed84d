"""Jobs over the landed CSV files (``landed_csv``, one text line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import text_to_bigint, text_to_double, token_to_null, wall_clock_timestamp
from tickprep.operators.profile import category_summary, summary_stats
from tickprep.plans.tables import table
from tickprep.session import fresh_dir, stamp
from tickprep.sources.landed_csv import field, field_any_case, records_by_header
from tickprep.sources.storage import write_snapshot

DATE_HEADER_NAMES = ("date", "datetime", "timestamp")


def read_landed_profiles_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed profile rows; missing-value tokens are NULL and zip codes stay text as written."""
    rec = records_by_header(table(spark, base, "landed_csv"), "profiles")
    f = F.col("fields")
    return rec.select(
        "file_name",
        "line_no",
        text_to_bigint(field(f, "age")).alias("age"),
        text_to_bigint(field(f, "income")).alias("income"),
        text_to_double(field(f, "score")).alias("score"),
        token_to_null(field(f, "zipcode")).alias("zipcode"),
        token_to_null(field(f, "city")).alias("city"),
        text_to_double(field(f, "extra_data")).alias("extra_data"),
    )


def read_landed_prices_auto_dates(spark: SparkSession, base: str) -> DataFrame:
    """Typed price rows; the column named date, datetime or timestamp (any case) becomes ``ts``."""
    rec = records_by_header(table(spark, base, "landed_csv"), "prices")
    f = F.col("fields")
    return rec.select(
        "file_name",
        "line_no",
        wall_clock_timestamp(field_any_case(f, DATE_HEADER_NAMES)).alias("ts"),
        field(f, "ticker").alias("ticker"),
        text_to_double(field(f, "price")).alias("price"),
        text_to_bigint(field(f, "volume")).alias("volume"),
    )


def readings(spark: SparkSession, base: str) -> DataFrame:
    """``(category, value)`` of every reading line; an empty category is missing."""
    rec = records_by_header(table(spark, base, "landed_csv"), "readings")
    f = F.col("fields")
    category = field(f, "category")
    return rec.select(
        F.when(category == "", F.lit(None).cast("string")).otherwise(category).alias("category"),
        text_to_bigint(field(f, "value")).alias("value"),
    )


def describe_landed_readings(spark: SparkSession, base: str, out_zone: str | None = None) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the reading values, also saved as CSV."""
    stats = summary_stats(readings(spark, base), ["value"]).select("statistic", "value")
    zone = out_zone or fresh_dir(spark, "processed")
    path = write_snapshot(stats, zone, "readings_summary", stamp(), ".csv")
    return spark.read.options(header="true").schema("statistic string, value double").csv(path)


READINGS_SQL = """
WITH lines AS (SELECT * FROM landed_csv WHERE starts_with(file_name, 'readings_') AND line_no > 0),
f AS (SELECT string_split(line, ',') AS parts FROM lines),
r AS (
  SELECT nullif(parts[1], '') AS category,
    CASE WHEN parts[2] IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(parts[2] AS BIGINT) END AS value
  FROM f
)"""

DESCRIBE_LANDED_READINGS_SQL = READINGS_SQL + """, s AS (
  SELECT CAST(count(value) AS DOUBLE) AS c, avg(value) AS mean, stddev_samp(value) AS std, CAST(min(value) AS DOUBLE) AS mn,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    CAST(max(value) AS DOUBLE) AS mx FROM r
)
SELECT statistic, CAST(value AS DOUBLE) AS value FROM s
UNPIVOT (value FOR statistic IN (c AS 'count', mean AS 'mean', std AS 'std', mn AS 'min', q1 AS '25%', q2 AS '50%', q3 AS '75%', mx AS 'max'))"""


def readings_category_summary(spark: SparkSession, base: str, out_zone: str | None = None) -> DataFrame:
    """Per category as written: count, mean, min, max and total of the value; saved as CSV."""
    summary = category_summary(readings(spark, base), "category", "value")
    zone = out_zone or fresh_dir(spark, "processed")
    write_snapshot(summary, zone, "readings_by_category", stamp(), ".csv")
    return summary


READINGS_CATEGORY_SUMMARY_SQL = READINGS_SQL + """
SELECT category, count(value) AS count, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum,
  CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM r WHERE category IS NOT NULL GROUP BY category"""

READ_LANDED_PROFILES_CSV_SQL = """
WITH lines AS (SELECT * FROM landed_csv WHERE starts_with(file_name, 'profiles_') AND line_no > 0),
p AS (
  SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),') AS raw FROM lines
), f AS (
  SELECT file_name, line_no, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
      THEN replace(x[2:-3], '""', '"') ELSE x[1:-2] END) AS parts FROM p
), t AS (
  SELECT file_name, line_no, list_transform(parts, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE x END) AS v FROM f
)
SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS age, TRY_CAST(v[2] AS BIGINT) AS income,
  TRY_CAST(v[3] AS DOUBLE) AS score, v[4] AS zipcode, v[5] AS city, TRY_CAST(v[6] AS DOUBLE) AS extra_data
FROM t"""

READ_LANDED_PRICES_AUTO_DATES_SQL = """
WITH lines AS (SELECT * FROM landed_csv WHERE starts_with(file_name, 'prices_') AND line_no > 0),
f AS (SELECT file_name, line_no, string_split(line, ',') AS parts FROM lines)
SELECT file_name, line_no,
  TRY_CAST(regexp_replace(trim(parts[1]), '^(.*\\d{2}:\\d{2}(?::\\d{2}(?:\\.\\d+)?)?)\\s*(?:Z|[+-]\\d{2}:?\\d{2})$', '\\1') AS TIMESTAMP) AS ts,
  parts[2] AS ticker,
  CASE WHEN parts[3] IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(parts[3] AS DOUBLE) END AS price,
  CASE WHEN parts[4] IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(parts[4] AS BIGINT) END AS volume
FROM f"""
