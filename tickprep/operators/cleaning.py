"""Median filling, sparse-column removal and min-max scaling.

Each transform is a fit and an apply.  A fit over the whole table returns
one small row of parameters (one or two numbers per column), which is
collected and applied as literals so Catalyst can fold them.  A fit per
group stays a distributed table that is joined back.  Medians are exact and
interpolated, from the quantile lookups that never gather a group in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tickprep.functions import is_missing, nan_to_null
from tickprep.operators.columns import resolve_columns, stack_labeled
from tickprep.operators.keys import join_fitted
from tickprep.operators.profile import _stack, column_stats, table_profile
from tickprep.operators.quantiles import exact_quantiles


def fit_medians(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, float]:
    """Exact median of each column over the whole table.

    Raises ``ValueError`` for a column with no non-missing value.
    """
    cols = resolve_columns(df, columns)
    if not cols:
        return {}
    q = exact_quantiles(_stack(df, [], cols), "x", [0.5], by=["column_name"])
    found = {r["column_name"]: r["value"] for r in q.collect()}
    empty = [c for c in cols if found.get(c) is None]
    if empty:
        raise ValueError(f"columns with no value to take a median of: {empty}")
    return {c: float(found[c]) for c in cols}


def apply_fill(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace missing values (NULL or NaN) with the given constants; columns become double."""
    return df.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(v))) for c, v in values.items()}
    )


def fill_missing_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps with each column's exact median over the whole table."""
    return apply_fill(df, fit_medians(df, columns))


def fill_missing_median_by(df: DataFrame, columns: Sequence[str], key: Column) -> DataFrame:
    """Fill gaps with the exact median of the same group; a group with no value stays missing.

    ``key`` is an expression (for instance a normalised city) and a NULL key
    is a group of its own.
    """
    cols = resolve_columns(df, columns)
    keyed = df.withColumn("__key", key)
    q = exact_quantiles(_stack(keyed, ["__key"], cols), "x", [0.5], by=["__key", "column_name"])
    medians = q.groupBy("__key").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"__m_{c}") for c in cols]
    )
    joined = join_fitted(keyed, medians, ["__key"], "left")
    filled = joined.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.col(f"__m_{c}")) for c in cols}
    )
    return filled.select(*df.columns)


def missing_fractions(df: DataFrame) -> dict[str, float]:
    """Missing fraction of every column (NaN counts as missing), from one aggregate.

    A table with no rows gives NaN for every column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(F.col(f"`{f.name}`"), isinstance(f.dataType, (DoubleType, FloatType)))).alias(f"__m{i}")
        for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs).first()
    rows = row["__rows"]
    return {f.name: (row[f"__m{i}"] / rows if rows else float("nan")) for i, f in enumerate(fields)}


def drop_missing(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop the columns whose missing fraction is above ``threshold``; every row stays.

    A column exactly at the threshold is kept.  With no rows every fraction
    is NaN and, as NaN is not at most the threshold, every column goes.
    """
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    fractions = missing_fractions(df)
    keep = [c for c in df.columns if fractions[c] <= threshold]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def fit_minmax(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, tuple[float, float]]:
    """(min, max) of each column over the whole table, from one aggregate."""
    cols = resolve_columns(df, columns)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"__lo{i}"), F.max(x).alias(f"__hi{i}")]
    row = df.agg(*aggs).first()
    empty = [c for i, c in enumerate(cols) if row[f"__lo{i}"] is None]
    if empty:
        raise ValueError(f"columns with no value to scale by: {empty}")
    return {c: (float(row[f"__lo{i}"]), float(row[f"__hi{i}"])) for i, c in enumerate(cols)}


def scale_expr(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0.0 on every row (missing included) when ``hi == lo``."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def apply_minmax(df: DataFrame, params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Scale columns with fitted (min, max) pairs; later data may fall outside [0, 1]."""
    return df.withColumns(
        {
            c: scale_expr(nan_to_null(F.col(c).cast("double")), F.lit(lo), F.lit(hi))
            for c, (lo, hi) in params.items()
        }
    )


def normalize_minmax(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Scale each column to [0, 1] by its own min and max over the whole table."""
    return apply_minmax(df, fit_minmax(df, columns))


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column of ``before``: missing count and type before and after, and whether it was removed."""
    b = table_profile(before).select(
        "column_name", F.col("missing").alias("missing_before"), F.col("data_type").alias("type_before")
    )
    a = table_profile(after).select(
        "column_name", F.col("missing").alias("missing_after"), F.col("data_type").alias("type_after")
    )
    return b.join(a, "column_name", "left").select(
        "column_name",
        "missing_before",
        "type_before",
        "missing_after",
        "type_after",
        F.col("type_after").isNull().alias("removed"),
    )


def compare_ranges(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(stage, column_name, min, median, max)`` of each column before and after a treatment."""
    stats = ("min", "median", "max")

    def wide(df: DataFrame) -> DataFrame:
        return column_stats(df, columns, stats).groupBy("column_name").agg(
            *[F.max(F.when(F.col("statistic") == s, F.col("value"))).alias(s) for s in stats]
        )

    return stack_labeled({"before": wide(before), "after": wide(after)}, "stage")
