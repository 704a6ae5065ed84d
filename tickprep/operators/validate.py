"""Validation reports.

Checks never stop at the first failure: each returns a small report of
``(check, column, observed, passed)`` rows built from schema facts and one
aggregate over the data, and ``require`` turns a report into an error.  A
rule whose outcome is NULL counts as broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType, StringType, TimestampNTZType, TimestampType

from tickprep.functions import is_missing, nan_to_null
from tickprep.operators.columns import is_numeric_type
from tickprep.session import checkpointed

REPORT_SCHEMA = "check string, column string, observed string, passed boolean"


class ValidationError(AssertionError):
    """A report held a failed check."""


def broken(rule: Column) -> Column:
    """True where a rule is false or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def require(report: DataFrame) -> DataFrame:
    """Raise ``ValidationError`` listing the failed checks; return the report otherwise."""
    failed = report.where(~F.col("passed")).collect()  # a report has a few rows per column
    if failed:
        raise ValidationError(f"failed checks: {[r.asDict() for r in failed]}")
    return report


def _schema_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    # Facts about the schema: a bounded list, one entry per column.
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate_frame(
    df: DataFrame,
    required: Sequence[str],
    numeric: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Required columns, numeric and date types, non-empty data, missing counts and duplicate rows."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    facts = [("required_column", c, "present" if c in types else "absent", c in types) for c in required]
    facts += [
        ("numeric_type", c, types[c].simpleString() if c in types else "absent", c in types and is_numeric_type(types[c]))
        for c in numeric
    ]
    facts += [
        (
            "date_type",
            c,
            types[c].simpleString() if c in types else "absent",
            c in types and isinstance(types[c], (DateType, TimestampType, TimestampNTZType)),
        )
        for c in dates
    ]
    present = [c for c in required if c in types]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(present)],
    )
    from tickprep.operators.profile import duplicate_count

    dups = duplicate_count(df).select(F.col("duplicates").alias("_dups"))
    data = counts
    entries = [F.struct(F.lit("non_empty").alias("check"), F.lit("").alias("column"), F.col("_rows").cast("string").alias("observed"), (F.col("_rows") > 0).alias("passed"))]
    entries += [
        F.struct(F.lit("missing").alias("check"), F.lit(c).alias("column"), F.col(f"_m{i}").cast("string").alias("observed"), F.lit(True).alias("passed"))
        for i, c in enumerate(present)
    ]
    data_rows = data.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")
    dup_rows = dups.select(
        F.lit("duplicate_rows").alias("check"), F.lit("").alias("column"), F.col("_dups").cast("string").alias("observed"), F.lit(True).alias("passed")
    )
    return _schema_rows(spark, facts).unionByName(data_rows).unionByName(dup_rows)


def ohlcv_rules(
    open_: str = "open", high: str = "high", low: str = "low", close: str = "close", volume: str = "volume"
) -> dict[str, Column]:
    """The price rules: four prices above 0, high not below low, volume not negative."""
    prices = [F.col(c) > 0 for c in (open_, high, low, close)]
    positive = prices[0] & prices[1] & prices[2] & prices[3]
    return {
        "positive_prices": positive,
        "high_not_below_low": F.col(high) >= F.col(low),
        "volume_not_negative": F.col(volume) >= 0,
    }


def first_broken_rule(rules: dict[str, Column]) -> Column:
    """Name of the first broken rule of a row, or NULL when the row passes all of them."""
    expr = F.lit(None).cast("string")
    for name, rule in reversed(list(rules.items())):
        expr = F.when(broken(rule), F.lit(name)).otherwise(expr)
    return expr


def validate_ohlcv(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``rows, bad_price, bad_range, bad_volume, passed``; every row counts."""
    rules = ohlcv_rules()
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(broken(rules["positive_prices"])).cast("long").alias("bad_price"),
            F.count_if(broken(rules["high_not_below_low"])).cast("long").alias("bad_range"),
            F.count_if(broken(rules["volume_not_negative"])).cast("long").alias("bad_volume"),
        )
        .withColumn("passed", (F.col("bad_price") == 0) & (F.col("bad_range") == 0) & (F.col("bad_volume") == 0))
    )


def validate_entities(
    df: DataFrame,
    key: str,
    non_empty: Sequence[str],
    min_rows: int = 400,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Per group: enough rows, no empty values in ``non_empty``, a unique ``key``.

    Returns ``(by..., check, observed bigint, passed)``.  ``groups`` lists the
    groups to report on, so that one without any row is reported too.
    """
    by = list(by)
    empty = {c: F.count_if(F.coalesce(F.length(F.col(c)) == 0, F.lit(True))) for c in non_empty}
    per = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.col(key)).alias("_distinct"),
        *[e.alias(f"_e_{c}") for c, e in empty.items()],
    )
    if groups is not None:
        per = groups.join(per, by, "left").fillna(0, [c for c in per.columns if c not in by])
    entries = [F.struct(F.lit("min_rows").alias("check"), F.col("_rows").cast("long").alias("observed"), (F.col("_rows") >= min_rows).alias("passed"))]
    entries += [
        F.struct(F.lit(f"{c}_non_empty").alias("check"), F.col(f"_e_{c}").cast("long").alias("observed"), (F.col(f"_e_{c}") == 0).alias("passed"))
        for c in non_empty
    ]
    dup = F.col("_rows") - F.col("_distinct")
    entries.append(F.struct(F.lit(f"{key}_unique").alias("check"), dup.cast("long").alias("observed"), (dup == 0).alias("passed")))
    return per.select(*by, F.explode(F.array(*entries)).alias("_s")).select(*by, "_s.*")


def floats_close(a: Column, b: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """``|a - b| <= atol + rtol |b|``, with ``b`` the reloaded value; two missing values match."""
    a = F.nanvl(a, F.lit(None).cast("double"))
    b = F.nanvl(b, F.lit(None).cast("double"))
    return F.when(a.isNull() & b.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b), F.lit(False))
    )


def _bucket_sums(df: DataFrame, key: str, columns: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Per bucket of keys: the number of rows and the sums of both halves of their hashes, which no order of rows changes."""
    plain = [nan_to_null(F.col(f"`{c}`")) if isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else F.col(f"`{c}`") for c in columns]
    missing = F.concat(F.lit(""), *[F.when(c.isNull(), "0").otherwise("1") for c in plain])
    rows = df.select(_bucket(key, buckets), F.xxhash64(missing, *plain).alias("_h"))
    return rows.groupBy("_bucket").agg(
        F.struct(F.count(F.lit(1)), F.sum(F.shiftright("_h", 32)), F.sum(F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF)))).alias(name),
        F.count(F.lit(1)).alias(f"{name}_rows"),
    )


def _bucket(key: str, buckets: int) -> Column:
    """The bucket of a row; rows without a key are in a bucket of their own that never counts as equal."""
    return F.when(F.col(f"`{key}`").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(buckets))).alias("_bucket")


def differing_buckets(original: DataFrame, reloaded: DataFrame, key: str, buckets: int) -> DataFrame:
    """(_bucket, differs, original_rows, reloaded_rows): which buckets of keys hold different rows."""
    shared = [c for c in original.columns if c in reloaded.columns]
    o, r = _bucket_sums(original, key, shared, buckets, "original"), _bucket_sums(reloaded, key, shared, buckets, "reloaded")
    return o.join(r, "_bucket", "full_outer").select(
        "_bucket", ((F.col("_bucket") < 0) | ~F.col("original").eqNullSafe(F.col("reloaded"))).alias("differs"),
        F.coalesce("original_rows", F.lit(0)).alias("original_rows"), F.coalesce("reloaded_rows", F.lit(0)).alias("reloaded_rows"),
    )


def validate_roundtrip(
    original: DataFrame,
    reloaded: DataFrame,
    key: str,
    dates: Sequence[str],
    texts: Sequence[str],
    floats: Sequence[str],
    integers: Sequence[str],
    buckets: int = 1 << 14,
) -> DataFrame:
    """Ten checks that a reloaded copy equals the original, matched by ``key``.

    Shape, column order, four type classes (date, text, float, integer) and
    four value comparisons, floats with a tolerance.  Returns ``(check, passed)``.

    Checksums of ``buckets`` ranges of hashed keys are compared first.  Rows
    are joined only where these differ, so equal copies are never joined.
    """
    spark = original.sparkSession
    o_types = {f.name: f.dataType for f in original.schema.fields}
    r_types = {f.name: f.dataType for f in reloaded.schema.fields}
    same_cols = original.columns == reloaded.columns

    def kind_ok(cols, test):
        return all(c in r_types and test(r_types[c]) for c in cols)

    facts = [
        ("columns_match", same_cols),
        ("date_is_datetime", kind_ok(dates, lambda t: isinstance(t, (DateType, TimestampType, TimestampNTZType)))),
        ("ticker_is_text", kind_ok(texts, lambda t: isinstance(t, StringType))),
        ("price_is_float", kind_ok(floats, lambda t: isinstance(t, (DoubleType, FloatType)))),
        ("volume_is_integer", kind_ok(integers, lambda t: isinstance(t, IntegralType))),
    ]
    compared = checkpointed(differing_buckets(original, reloaded, key, buckets))
    sums = compared.agg(F.sum("original_rows").alias("o"), F.sum("reloaded_rows").alias("r"), F.max("differs").alias("differ")).first()
    shape_ok = sums["o"] == sums["r"] and len(original.columns) == len(reloaded.columns)
    facts.insert(0, ("shape_matches", shape_ok))
    if not sums["differ"]:
        facts += [(f"{kind}_match", True) for kind in ("dates", "tickers", "prices", "volumes")]
        return spark.createDataFrame(facts, "check string, passed boolean")
    differing = F.broadcast(compared.where("differs").select("_bucket"))  # at most one row per bucket
    original, reloaded = (df.withColumn("_bucket", _bucket(key, buckets)).join(differing, "_bucket", "left_semi").drop("_bucket") for df in (original, reloaded))
    o = original.select(*[F.col(c).alias(f"o_{c}") for c in original.columns])
    r = reloaded.select(*[F.col(c).alias(f"r_{c}") for c in reloaded.columns])
    j = o.join(r, F.col(f"o_{key}") == F.col(f"r_{key}"), "full_outer")
    both = F.col(f"o_{key}").isNotNull() & F.col(f"r_{key}").isNotNull()

    def all_rows(cond: Column) -> Column:
        return F.coalesce(F.bool_and(both & F.coalesce(cond, F.lit(False))), F.lit(True))

    def eq(c: str) -> Column:
        return F.col(f"o_{c}").eqNullSafe(F.col(f"r_{c}"))

    def and_all(conds):
        out = F.lit(True)
        for cnd in conds:
            out = out & cnd
        return out

    shared = [c for c in original.columns if c in r_types]
    value_checks = {
        "dates_match": and_all([eq(c) for c in dates if c in shared]),
        "tickers_match": and_all([eq(c) for c in texts if c in shared]),
        "prices_match": and_all([floats_close(F.col(f"o_{c}"), F.col(f"r_{c}")) for c in floats if c in shared]),
        "volumes_match": and_all([eq(c) for c in integers if c in shared]),
    }
    agg = j.agg(*[all_rows(cond).alias(name) for name, cond in value_checks.items()])
    entries = [F.struct(F.lit(name).alias("check"), F.lit(ok).alias("passed")) for name, ok in facts]
    entries += [F.struct(F.lit(name).alias("check"), F.col(name).alias("passed")) for name in value_checks]
    return agg.select(F.explode(F.array(*entries)).alias("_s")).select("_s.check", "_s.passed")


def validate_cleaned(
    df: DataFrame,
    features: Sequence[str],
    text: Sequence[str],
    expected_rows: int | None = None,
    expected_columns: int | None = None,
    absent: Sequence[str] = (),
    expected_rows_col: Column | None = None,
) -> DataFrame:
    """Checks on a cleaned table: shape, no missing feature, min 0 and max 1, text still text.

    Returns ``(check, column, passed)``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        x = F.col(c)
        aggs += [
            F.count_if(is_missing(x, True)).alias(f"_m{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    shape = F.lit(True)
    if expected_rows is not None:
        shape = shape & (F.col("_rows") == F.lit(expected_rows))
    if expected_rows_col is not None:
        shape = shape & (F.col("_rows") == expected_rows_col)
    if expected_columns is not None:
        shape = shape & F.lit(len(df.columns) == expected_columns)
    from pyspark.sql.types import StringType

    entries = [F.struct(F.lit("shape").alias("check"), F.lit("").alias("column"), shape.alias("passed"))]
    for c in absent:
        entries.append(F.struct(F.lit("absent").alias("check"), F.lit(c).alias("column"), F.lit(c not in types).alias("passed")))
    for i, c in enumerate(features):
        # A constant column scales to 0 on every row.
        top = (F.col(f"_hi{i}") == 1) | ((F.col(f"_lo{i}") == 0) & (F.col(f"_hi{i}") == 0))
        entries += [
            F.struct(F.lit("no_missing").alias("check"), F.lit(c).alias("column"), (F.col(f"_m{i}") == 0).alias("passed")),
            F.struct(F.lit("min_zero").alias("check"), F.lit(c).alias("column"), F.coalesce(F.col(f"_lo{i}") == 0, F.lit(False)).alias("passed")),
            F.struct(F.lit("max_one").alias("check"), F.lit(c).alias("column"), F.coalesce(top, F.lit(False)).alias("passed")),
        ]
    for c in text:
        entries.append(
            F.struct(F.lit(f"{c}_text").alias("check"), F.lit(c).alias("column"), F.lit(isinstance(types.get(c), StringType)).alias("passed"))
        )
    return one.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")
