"""Descriptive statistics, profiles, duplicates and the numbers behind plots.

Each operator builds one aggregate for all of its columns (never a job per
column) and reshapes the single result into a small long-form report.
Quantiles are exact and interpolated, from the lookups in
``tickprep.operators.quantiles``, which never gather a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tickprep.functions import is_missing, nan_to_null
from tickprep.operators.keys import join_fitted, null_safe_join
from tickprep.operators.quantiles import exact_quantiles, quantile_of, sorted_values

SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def type_name(dtype) -> str:
    """The Spark SQL name of a type; zone-less and zoned timestamps are both ``timestamp``."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name
_SUMMARY_PROBS = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def _stack(df: DataFrame, by: Sequence[str], columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """``(by..., column_name, x)``: one row per input row and column, values as double."""
    return df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), nan_to_null(F.col(c).cast("double")).alias("x")) for c in columns])
        ).alias("_s"),
    ).select(*by, f"_s.{name}", "_s.x")


def column_stats(
    df: DataFrame, columns: Sequence[str], stats: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """One row per (group, column, statistic) with ``value`` as double.

    Statistics: ``count``, ``mean``, ``std`` (sample), ``min``, ``max``,
    ``median``, ``25%``, ``50%``, ``75%``.  NULL and NaN are skipped; ``std``
    needs two values; a group with no value has NULL statistics and count 0.
    """
    by = list(by)
    stacked = _stack(df, by, columns)
    keys = by + ["column_name"]
    x = F.col("x")
    simple = {
        "count": F.count(x).cast("double"),
        "mean": F.avg(x),
        "std": F.stddev_samp(x),
        "min": F.min(x),
        "max": F.max(x),
    }
    probs = {"median": 0.5, **_SUMMARY_PROBS}
    wanted_simple = [s for s in stats if s in simple]
    wanted_q = [s for s in stats if s in probs]
    unknown = [s for s in stats if s not in simple and s not in probs]
    if unknown:
        raise ValueError(f"unknown statistics: {unknown}")
    base = stacked.groupBy(*keys).agg(*[simple[s].alias(s) for s in wanted_simple]) if wanted_simple else stacked.select(*keys).distinct()
    if wanted_q:
        q = exact_quantiles(stacked, "x", sorted({probs[s] for s in wanted_q}), by=keys)
        qwide = q.groupBy(*keys).agg(
            *[F.max(F.when(F.col("p") == F.lit(probs[s]), F.col("value"))).alias(s) for s in wanted_q]
        )
        base = null_safe_join(base, qwide, keys, "left")
    long = base.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(f"`{s}`").cast("double").alias("value")) for s in stats])).alias("_s"),
    )
    return long.select(*keys, "_s.statistic", "_s.value")


def summary_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``count, mean, std, min, 25%, 50%, 75%, max`` of each column, one row per statistic."""
    return column_stats(df, columns, SUMMARY_STATISTICS, by)


def category_summary(df: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """Per category: ``count, mean, minimum, maximum, total`` of the value, sorted by category.

    Rows with a missing category are dropped, ``count`` skips missing
    values, and a category with only missing values totals 0.
    """
    v = F.col(value)
    return (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.min(v).alias("minimum"),
            F.max(v).alias("maximum"),
            F.coalesce(F.sum(v), F.lit(0).cast(df.schema[value].dataType)).alias("total"),
        )
        .orderBy(category)
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, row count, present and missing counts, missing fraction, total missing.

    NaN counts as missing in floating columns.  One aggregate covers all columns.
    """
    fields = df.schema.fields
    floating = {f.name: isinstance(f.dataType, (DoubleType, FloatType)) for f in fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~is_missing(F.col(f"`{f.name}`"), floating[f.name])).alias(f"_p{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    rows = one.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col(f"_p{i}").cast("long").alias("non_missing"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("_s"),
    ).select(
        F.col("_s.column_name"),
        F.col("_s.data_type"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("_s.non_missing"),
        (F.col("_rows") - F.col("_s.non_missing")).cast("long").alias("missing"),
    )
    total = F.sum("missing").over(_whole())
    return rows.select(
        "*",
        (F.col("missing") / F.col("rows")).alias("missing_fraction"),
        total.cast("long").alias("total_missing"),
    )


def _whole():
    from pyspark.sql import Window

    # The profile has one row per column, so a window over all of it is tiny.
    return Window.partitionBy()


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row; which columns are NULL counts too."""
    cols = [F.col(f"`{c}`") for c in columns]
    missing = F.concat(F.lit(""), *[F.when(c.isNull(), "0").otherwise("1") for c in cols])
    return [F.xxhash64(missing, *cols).alias("_h1"), F.xxhash64(F.lit(1), missing, *cols).alias("_h2")]


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``rows`` and ``duplicates`` (rows minus distinct rows; NULL equals NULL, NaN equals NaN).

    Only fingerprints of rows are counted, so a row that comes once moves 16
    bytes.  Rows whose fingerprint repeats are then compared in full; grouping
    them combines copies before they move.  ``df`` is read twice.
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).alias("duplicates"))
    counted = df.select(*row_fingerprint(cols)).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
    repeated = counted.where("_c > 1")
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    marked = df.select(*[F.col(f"`{c}`") for c in cols], *row_fingerprint(cols))
    again = marked.join(repeated.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi").groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    return total.crossJoin(again.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("duplicates")))  # one row each


def histogram(df: DataFrame, value: str, by: Sequence[str] = (), bins: int = 30) -> DataFrame:
    """Equal-width bins per group: ``bin`` (1..bins), ``lower``, ``upper``, ``count``.

    Bins span each group's min and max (min +- 0.5 for a constant group);
    bin b covers ``[lower, upper)`` and the last bin also holds the max.
    Every bin gets a row, empty ones with count 0.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    by = list(by)
    vals = df.select(*by, nan_to_null(F.col(value)).alias("x")).where(F.col("x").isNotNull())
    span = vals.groupBy(*by).agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    const = F.col("_mn") == F.col("_mx")
    span = span.select(
        *by,
        F.when(const, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(const, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def lower_edge(b):
        return F.col("_lo") + (b - F.lit(1)).cast("double") * F.col("_w")

    def upper_edge(b):
        return F.when(b == F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + b.cast("double") * F.col("_w"))

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    binned = join_fitted(vals, span, by, "inner").withColumn("_g", guess)
    # Move the guess by one where rounding put it on the wrong side of an edge.
    fixed = (
        F.when((F.col("x") < lower_edge(F.col("_g"))) & (F.col("_g") > 1), F.col("_g") - 1)
        .when((F.col("x") >= upper_edge(F.col("_g"))) & (F.col("_g") < bins), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = binned.groupBy(*by, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = span.select(*by, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select(*by, "bin", lower_edge(F.col("bin")).alias("lower"), upper_edge(F.col("bin")).alias("upper"))
    return null_safe_join(spine, counts, by + ["bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"), "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Per group: ``q1, median, q3, whisker_low, whisker_high, fliers``.

    Whiskers end at the furthest observation inside the fences
    ``q1 - whis IQR`` and ``q3 + whis IQR``; fliers lie outside the whiskers.
    """
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by)
    return boxplot_from_quartiles(df, value, by, q, whis)


def boxplot_from_quartiles(
    df: DataFrame, value: str, by: Sequence[str], quartiles: DataFrame, whis: float = 1.5
) -> DataFrame:
    """Box-plot numbers from rows and their group's ``(by..., p, value)`` quartiles (p in 0.25, 0.5, 0.75)."""
    by = list(by)
    vals = df.select(*by, nan_to_null(F.col(value)).alias("x")).where(F.col("x").isNotNull())
    qw = quartiles.groupBy(*by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(float(whis)) * iqr
    hi_fence = F.col("q3") + F.lit(float(whis)) * iqr
    # A value is outside the whiskers exactly when it is outside the fences,
    # so whiskers and fliers come from one aggregate.
    x = F.col("x")
    stats = join_fitted(vals, qw, by, "inner").groupBy(*by).agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("long").alias("fliers"),
    )
    return null_safe_join(qw, stats, by).select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", "fliers")


def boxplot_of_small_groups(df: DataFrame, value: str, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """What ``boxplot_stats`` returns, by one aggregate; every group must be small enough for one task."""
    s, iqr = F.col("_s"), F.col("q3") - F.col("q1")
    low, high = F.col("q1") - F.lit(float(whis)) * iqr, F.col("q3") + F.lit(float(whis)) * iqr
    per = df.groupBy(*by).agg(sorted_values(value).alias("_s")).where(F.size("_s") > 0)
    per = per.select("*", *[quantile_of(s, p).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    return per.select(
        *by, "q1", "median", "q3",
        F.array_min(F.filter(s, lambda x: x >= low)).alias("whisker_low"),
        F.array_max(F.filter(s, lambda x: x <= high)).alias("whisker_high"),
        F.size(F.filter(s, lambda x: (x < low) | (x > high))).cast("long").alias("fliers"),
    )
