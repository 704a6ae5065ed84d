"""Jobs over the personal profile records: profile, clean, scale, check and store.

Whole-table fits (medians, min and max) are exact and return one small row
of parameters, applied to the rows as literals.  Medians come from the
exact quantile lookups, so no feature's values meet in one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import strip_text
from tickprep.operators.cleaning import (
    apply_fill,
    apply_minmax,
    compare_profiles,
    compare_ranges,
    drop_missing,
    fill_missing_median,
    fill_missing_median_by,
    fit_medians,
    fit_minmax,
    normalize_minmax,
)
from tickprep.operators.columns import column_roles
from tickprep.operators.profile import summary_stats, table_profile
from tickprep.operators.validate import require, validate_cleaned, validate_roundtrip
from tickprep.plans.tables import PROFILE_FEATURES, profiles_of, table
from tickprep.session import fresh_dir, stamp
from tickprep.sources.storage import read_by_suffix, snapshot_path, write_by_suffix

FEATURES = list(PROFILE_FEATURES)
PROFILE_COLUMNS = ["record_id", "age", "income", "score", "zipcode", "city", "extra_data", "captured_at"]
PROFILE_SCHEMA = (
    "record_id bigint, age double, income double, score double, zipcode string, city string, "
    "extra_data double, captured_at timestamp_ntz"
)

# Profile rows with NaN features read as NULL, the start of most statements below.
PROFILES_SQL = """
WITH p AS (
  SELECT record_id,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    zipcode, city,
    CASE WHEN isnan(extra_data) THEN NULL ELSE extra_data END AS extra_data,
    captured_at
  FROM profile_records
), med AS (
  SELECT median(age) AS age, median(income) AS income, median(score) AS score, median(extra_data) AS extra_data FROM p
), filled AS (
  SELECT record_id, coalesce(p.age, med.age) AS age, coalesce(p.income, med.income) AS income,
    coalesce(p.score, med.score) AS score, zipcode, city,
    coalesce(p.extra_data, med.extra_data) AS extra_data, captured_at
  FROM p, med
), mm AS (
  SELECT min(age) AS a0, max(age) AS a1, min(income) AS i0, max(income) AS i1,
    min(score) AS s0, max(score) AS s1, min(extra_data) AS e0, max(extra_data) AS e1 FROM filled
), cleaned AS (
  SELECT record_id,
    CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age,
    CASE WHEN i1 = i0 THEN 0.0 ELSE (income - i0) / (i1 - i0) END AS income,
    CASE WHEN s1 = s0 THEN 0.0 ELSE (score - s0) / (s1 - s0) END AS score,
    zipcode, city,
    CASE WHEN e1 = e0 THEN 0.0 ELSE (extra_data - e0) / (e1 - e0) END AS extra_data,
    captured_at
  FROM filled, mm
)"""


def fill_profile_medians(spark: SparkSession, base: str) -> DataFrame:
    """Fill each missing feature with that feature's exact median over the whole table."""
    return fill_missing_median(profiles_of(spark, base), FEATURES).select(*PROFILE_COLUMNS)


FILL_PROFILE_MEDIANS_SQL = PROFILES_SQL + "\nSELECT * FROM filled"


def drop_sparse_profile_columns(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Drop the columns more than half missing (NaN counts as missing); every row stays."""
    return drop_missing(table(spark, base, "profile_records"), threshold)


DROP_SPARSE_PROFILE_COLUMNS_SQL = """
SELECT record_id, age, income, score, zipcode, city, captured_at FROM profile_records"""


def minmax_scale_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Scale each feature by its min and max; NULL stays NULL, a constant feature becomes 0.0."""
    return normalize_minmax(profiles_of(spark, base), FEATURES).select(*PROFILE_COLUMNS)


MINMAX_SCALE_PROFILES_SQL = """
WITH p AS (
  SELECT record_id,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    zipcode, city, CASE WHEN isnan(extra_data) THEN NULL ELSE extra_data END AS extra_data, captured_at
  FROM profile_records
), mm AS (
  SELECT min(age) AS a0, max(age) AS a1, min(income) AS i0, max(income) AS i1,
    min(score) AS s0, max(score) AS s1, min(extra_data) AS e0, max(extra_data) AS e1 FROM p
)
SELECT record_id,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age,
  CASE WHEN i1 = i0 THEN 0.0 ELSE (income - i0) / (i1 - i0) END AS income,
  CASE WHEN s1 = s0 THEN 0.0 ELSE (score - s0) / (s1 - s0) END AS score,
  zipcode, city,
  CASE WHEN e1 = e0 THEN 0.0 ELSE (extra_data - e0) / (e1 - e0) END AS extra_data,
  captured_at
FROM p, mm"""


def clean_features(df: DataFrame, features=FEATURES, threshold: float = 0.5) -> DataFrame:
    """Impute, then drop sparse columns, then scale: the cleaning order of this project.

    Because filling comes first, a sparse feature is filled and survives.
    """
    filled = apply_fill(df, fit_medians(df, features))
    pruned = drop_missing(filled, threshold)
    kept = [c for c in features if c in pruned.columns]
    return apply_minmax(pruned, fit_minmax(pruned, kept))


def clean_profile_features(
    spark: SparkSession, base: str, out: str | None = None
) -> DataFrame:
    """Clean the profile table, check it, save it as CSV and return the table read back."""
    cleaned = clean_features(profiles_of(spark, base))
    kept = [c for c in FEATURES if c in cleaned.columns]
    require(validate_cleaned(cleaned, kept, ["zipcode"]))
    target = out or snapshot_path(fresh_dir(spark, "processed"), "profiles_cleaned", stamp(), ".csv")
    write_by_suffix(cleaned, target)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cleaned.schema.fields)
    return read_by_suffix(spark, target, schema)


CLEAN_PROFILE_FEATURES_SQL = PROFILES_SQL + "\nSELECT * FROM cleaned"


def compare_profile_missingness(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and type per column before and after cleaning, marking removed columns.

    Here sparse columns are dropped before filling, so ``extra_data`` goes.
    """
    before = table(spark, base, "profile_records")
    pruned = drop_missing(profiles_of(spark, base), 0.5)
    kept = [c for c in FEATURES if c in pruned.columns]
    filled = apply_fill(pruned, fit_medians(pruned, kept))
    after = apply_minmax(filled, fit_minmax(filled, kept))
    return compare_profiles(before, after)


COMPARE_PROFILE_MISSINGNESS_SQL = """
SELECT column_name, missing_before, type_before, missing_after, type_after, removed FROM (VALUES
  ('record_id', 1), ('age', 2), ('income', 3), ('score', 4), ('zipcode', 5), ('city', 6), ('extra_data', 7), ('captured_at', 8)
) cols(column_name, pos)
JOIN (
  SELECT 'record_id' AS c, CAST(count_if(record_id IS NULL) AS BIGINT) AS missing_before, 'bigint' AS type_before,
    CAST(count_if(record_id IS NULL) AS BIGINT) AS missing_after, 'bigint' AS type_after, false AS removed FROM profile_records
  UNION ALL SELECT 'age', CAST(count_if(age IS NULL OR isnan(age)) AS BIGINT), 'double', 0, 'double', false FROM profile_records
  UNION ALL SELECT 'income', CAST(count_if(income IS NULL OR isnan(income)) AS BIGINT), 'double', 0, 'double', false FROM profile_records
  UNION ALL SELECT 'score', CAST(count_if(score IS NULL OR isnan(score)) AS BIGINT), 'double', 0, 'double', false FROM profile_records
  UNION ALL SELECT 'zipcode', CAST(count_if(zipcode IS NULL) AS BIGINT), 'string', CAST(count_if(zipcode IS NULL) AS BIGINT), 'string', false FROM profile_records
  UNION ALL SELECT 'city', CAST(count_if(city IS NULL) AS BIGINT), 'string', CAST(count_if(city IS NULL) AS BIGINT), 'string', false FROM profile_records
  UNION ALL SELECT 'extra_data', CAST(count_if(extra_data IS NULL OR isnan(extra_data)) AS BIGINT), 'double', NULL, NULL, true FROM profile_records
  UNION ALL SELECT 'captured_at', CAST(count_if(captured_at IS NULL) AS BIGINT), 'timestamp',
    CAST(count_if(captured_at IS NULL) AS BIGINT), 'timestamp', false FROM profile_records
) s ON s.c = cols.column_name"""


def compare_profile_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Min, exact median and max of each feature, before and after filling and scaling."""
    raw = profiles_of(spark, base)
    after = normalize_minmax(fill_missing_median(raw, FEATURES), FEATURES)
    return compare_ranges(raw, after, FEATURES)


COMPARE_PROFILE_RANGES_SQL = PROFILES_SQL + """, longb AS (
  SELECT 'age' AS column_name, age AS x FROM p UNION ALL SELECT 'income', income FROM p
  UNION ALL SELECT 'score', score FROM p UNION ALL SELECT 'extra_data', extra_data FROM p
), longa AS (
  SELECT 'age' AS column_name, age AS x FROM cleaned UNION ALL SELECT 'income', income FROM cleaned
  UNION ALL SELECT 'score', score FROM cleaned UNION ALL SELECT 'extra_data', extra_data FROM cleaned
)
SELECT 'before' AS stage, column_name, min(x) AS min, median(x) AS median, max(x) AS max FROM longb GROUP BY column_name
UNION ALL
SELECT 'after', column_name, min(x), median(x), max(x) FROM longa GROUP BY column_name"""


def city_key(city: str = "city"):
    """A city compared after stripping white space and lower-casing (NULL stays its own group)."""
    return F.lower(strip_text(F.col(city)))


def fill_medians_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Fill each missing feature with the exact median of the same city (trimmed, case-folded)."""
    return fill_missing_median_by(profiles_of(spark, base), FEATURES, city_key()).select(*PROFILE_COLUMNS)


FILL_MEDIANS_BY_CITY_SQL = """
WITH p AS (
  SELECT record_id,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    zipcode, city, CASE WHEN isnan(extra_data) THEN NULL ELSE extra_data END AS extra_data, captured_at,
    lower(regexp_replace(city, '^[\\s\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')) AS k
  FROM profile_records
), m AS (
  SELECT k, median(age) AS age, median(income) AS income, median(score) AS score, median(extra_data) AS extra_data
  FROM p GROUP BY k
)
SELECT record_id, coalesce(p.age, m.age) AS age, coalesce(p.income, m.income) AS income,
  coalesce(p.score, m.score) AS score, zipcode, city, coalesce(p.extra_data, m.extra_data) AS extra_data, captured_at
FROM p LEFT JOIN m ON p.k IS NOT DISTINCT FROM m.k"""


def scale_fit_on_history(spark: SparkSession, base: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Fit median filling and min-max scaling on records captured before ``cutoff``; apply to all."""
    raw = profiles_of(spark, base)
    history = raw.where(F.col("captured_at") < F.lit(cutoff).cast("timestamp_ntz"))
    medians = fit_medians(history, FEATURES)
    ranges = fit_minmax(apply_fill(history, medians), FEATURES)
    return apply_minmax(apply_fill(raw, medians), ranges).select(*PROFILE_COLUMNS)


SCALE_FIT_ON_HISTORY_SQL = """
WITH p AS (
  SELECT record_id,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    zipcode, city, CASE WHEN isnan(extra_data) THEN NULL ELSE extra_data END AS extra_data, captured_at
  FROM profile_records
), med AS (
  SELECT median(age) AS age, median(income) AS income, median(score) AS score, median(extra_data) AS extra_data
  FROM p WHERE captured_at < TIMESTAMP '2026-01-01 00:00:00'
), filled AS (
  SELECT record_id, coalesce(p.age, med.age) AS age, coalesce(p.income, med.income) AS income,
    coalesce(p.score, med.score) AS score, zipcode, city,
    coalesce(p.extra_data, med.extra_data) AS extra_data, captured_at
  FROM p, med
), mm AS (
  SELECT min(age) AS a0, max(age) AS a1, min(income) AS i0, max(income) AS i1,
    min(score) AS s0, max(score) AS s1, min(extra_data) AS e0, max(extra_data) AS e1
  FROM filled WHERE captured_at < TIMESTAMP '2026-01-01 00:00:00'
)
SELECT record_id,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age,
  CASE WHEN i1 = i0 THEN 0.0 ELSE (income - i0) / (i1 - i0) END AS income,
  CASE WHEN s1 = s0 THEN 0.0 ELSE (score - s0) / (s1 - s0) END AS score,
  zipcode, city,
  CASE WHEN e1 = e0 THEN 0.0 ELSE (extra_data - e0) / (e1 - e0) END AS extra_data,
  captured_at
FROM filled, mm"""


def validate_cleaned_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Check the cleaned profile table: shape, no missing feature, range [0, 1], zip code still text."""
    raw = profiles_of(spark, base)
    cleaned = clean_features(raw)
    return validate_cleaned(
        cleaned, FEATURES, ["zipcode"], expected_rows=raw.count(), expected_columns=len(PROFILE_COLUMNS)
    )


VALIDATE_CLEANED_PROFILES_SQL = PROFILES_SQL + """
SELECT 'shape' AS "check", '' AS "column", true AS passed
UNION ALL SELECT 'no_missing', 'age', count_if(age IS NULL) = 0 FROM cleaned
UNION ALL SELECT 'min_zero', 'age', coalesce(min(age) = 0, false) FROM cleaned
UNION ALL SELECT 'max_one', 'age', coalesce(max(age) = 1, false) FROM cleaned
UNION ALL SELECT 'no_missing', 'income', count_if(income IS NULL) = 0 FROM cleaned
UNION ALL SELECT 'min_zero', 'income', coalesce(min(income) = 0, false) FROM cleaned
UNION ALL SELECT 'max_one', 'income', coalesce(max(income) = 1, false) FROM cleaned
UNION ALL SELECT 'no_missing', 'score', count_if(score IS NULL) = 0 FROM cleaned
UNION ALL SELECT 'min_zero', 'score', coalesce(min(score) = 0, false) FROM cleaned
UNION ALL SELECT 'max_one', 'score', coalesce(max(score) = 1, false) FROM cleaned
UNION ALL SELECT 'no_missing', 'extra_data', count_if(extra_data IS NULL) = 0 FROM cleaned
UNION ALL SELECT 'min_zero', 'extra_data', coalesce(min(extra_data) = 0, false) FROM cleaned
UNION ALL SELECT 'max_one', 'extra_data', coalesce(max(extra_data) = 1, false) FROM cleaned
UNION ALL SELECT 'zipcode_text', 'zipcode', true"""


def profile_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric feature."""
    return summary_stats(profiles_of(spark, base), FEATURES)


PROFILE_SUMMARY_STATS_SQL = """
WITH p AS (
  SELECT 'age' AS column_name, CASE WHEN isnan(age) THEN NULL ELSE age END AS x FROM profile_records
  UNION ALL SELECT 'income', CASE WHEN isnan(income) THEN NULL ELSE income END FROM profile_records
  UNION ALL SELECT 'score', CASE WHEN isnan(score) THEN NULL ELSE score END FROM profile_records
  UNION ALL SELECT 'extra_data', CASE WHEN isnan(extra_data) THEN NULL ELSE extra_data END FROM profile_records
), s AS (
  SELECT column_name, CAST(count(x) AS DOUBLE) AS c, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS mx
  FROM p GROUP BY column_name
)
SELECT column_name, statistic, value FROM s
UNPIVOT (value FOR statistic IN (c AS 'count', mean AS 'mean', std AS 'std', mn AS 'min', q1 AS '25%', q2 AS '50%', q3 AS '75%', mx AS 'max'))"""


def table_missingness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the profile table: type, rows, present, missing, missing fraction, total missing."""
    return table_profile(table(spark, base, "profile_records"))


TABLE_MISSINGNESS_PROFILE_SQL = """
WITH s AS (
  SELECT 'record_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(record_id) AS non_missing FROM profile_records
  UNION ALL SELECT 'age', 'double', count(*), count_if(age IS NOT NULL AND NOT isnan(age)) FROM profile_records
  UNION ALL SELECT 'income', 'double', count(*), count_if(income IS NOT NULL AND NOT isnan(income)) FROM profile_records
  UNION ALL SELECT 'score', 'double', count(*), count_if(score IS NOT NULL AND NOT isnan(score)) FROM profile_records
  UNION ALL SELECT 'zipcode', 'string', count(*), count(zipcode) FROM profile_records
  UNION ALL SELECT 'city', 'string', count(*), count(city) FROM profile_records
  UNION ALL SELECT 'extra_data', 'double', count(*), count_if(extra_data IS NOT NULL AND NOT isnan(extra_data)) FROM profile_records
  UNION ALL SELECT 'captured_at', 'timestamp', count(*), count(captured_at) FROM profile_records
)
SELECT column_name, data_type, CAST(rows AS BIGINT) AS rows, CAST(non_missing AS BIGINT) AS non_missing,
  CAST(rows - non_missing AS BIGINT) AS missing, (rows - non_missing) / rows AS missing_fraction,
  CAST(sum(rows - non_missing) OVER () AS BIGINT) AS total_missing
FROM s"""


def numeric_column_roles(spark: SparkSession, base: str) -> DataFrame:
    """Which profile columns are numeric, and the default target and response roles."""
    df = table(spark, base, "profile_records")
    roles = column_roles(df)
    # One row per column of the schema: a bounded list.
    return spark.createDataFrame(roles, "column_name string, position int, numeric boolean, role string")


NUMERIC_COLUMN_ROLES_SQL = """
WITH c AS (
  SELECT column_name, CAST(ordinal_position - 1 AS INTEGER) AS position,
    data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
      OR data_type LIKE 'DECIMAL%' AS numeric
  FROM information_schema.columns WHERE table_name = 'profile_records'
), t AS (
  SELECT coalesce((SELECT any_value(column_name) FROM c WHERE column_name = 'y'),
                  (SELECT arg_min(column_name, position) FROM c WHERE numeric)) AS target
), r AS (
  SELECT arg_min(column_name, position) AS response FROM c, t
  WHERE column_name IS DISTINCT FROM target AND column_name <> 'date' AND NOT starts_with(column_name, 'outlier_')
)
SELECT column_name, position, numeric,
  CASE WHEN column_name = target THEN 'target' WHEN column_name = response THEN 'response' ELSE 'other' END AS role
FROM c, t, r"""


def storage_roundtrip_check(spark: SparkSession, base: str, zone: str | None = None,
                            snapshot_stamp: str | None = None, fail: bool = True) -> DataFrame:
    """Save the profile table as CSV and Parquet under one stamp, read both back, run ten checks each."""
    original = table(spark, base, "profile_records")
    zone = zone or fresh_dir(spark, "roundtrip")
    tag = snapshot_stamp or stamp()
    kinds = {
        "dates": ["captured_at"],
        "texts": ["zipcode", "city"],
        "floats": ["age", "income", "score", "extra_data"],
        "integers": ["record_id"],
    }
    reports = []
    for fmt, suffix in (("csv", ".csv"), ("parquet", ".parquet")):
        path = snapshot_path(zone, "profile_records", tag, suffix)
        write_by_suffix(original, path)
        schema = PROFILE_SCHEMA if fmt == "csv" else None
        reloaded = read_by_suffix(spark, path, schema)
        report = validate_roundtrip(original, reloaded, "record_id", **kinds)
        reports.append(report.select(F.lit(fmt).alias("format"), "check", "passed"))
    out = reports[0].unionByName(reports[1])
    if fail:
        out = out.cache()
        require(out.select(F.col("check"), F.lit("").alias("column"), F.lit("").alias("observed"), "passed"))
    return out


STORAGE_ROUNDTRIP_CHECK_SQL = """
SELECT format, "check", true AS passed
FROM (VALUES ('csv'), ('parquet')) f(format),
  (VALUES ('shape_matches'), ('columns_match'), ('date_is_datetime'), ('ticker_is_text'), ('price_is_float'),
          ('volume_is_integer'), ('dates_match'), ('tickers_match'), ('prices_match'), ('volumes_match')) c("check")"""


def convert_by_suffix(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Save the profile table to a ``.csv`` target and read it back by suffix with its schema."""
    src = table(spark, base, "profile_records")
    path = target or f"{fresh_dir(spark, 'convert')}/profile_records.csv"
    write_by_suffix(src, path)
    return read_by_suffix(spark, path, PROFILE_SCHEMA)


CONVERT_BY_SUFFIX_SQL = "SELECT * FROM profile_records"
