"""Keyed replacement, per-key source choice, date spines and ordered heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.operators.keys import null_safe_join


def override_by_key(
    df: DataFrame, overrides: DataFrame, keys: Sequence[str], column: str, value: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``column`` with ``overrides[value]`` on rows whose keys match.

    Returns the updated rows (one per input row; other rows unchanged) and
    the overrides that match no row.  Repeated identical overrides count
    once; ``overrides`` must hold one value per key.
    """
    keys = list(keys)
    ov = overrides.select(*keys, F.col(value).alias("__override")).distinct()
    joined = null_safe_join(df, ov, keys, "left")
    updated = joined.withColumn(
        column, F.when(F.col("__override").isNotNull(), F.col("__override")).otherwise(F.col(column))
    ).select(*df.columns)
    unmatched = null_safe_join(ov, df.select(*keys).distinct(), keys, "left_anti").withColumnRenamed("__override", value)
    return updated, unmatched


def source_fallback(
    primary: DataFrame, fallback: DataFrame, keys: Sequence[str], source_col: str = "source"
) -> DataFrame:
    """Per key group, the primary rows if there are any, else the fallback rows; never a mix.

    Both inputs must have the same columns.  ``source_col`` records
    ``primary`` or ``fallback``.
    """
    keys = list(keys)
    covered = primary.select(*keys).distinct()
    backup = fallback.join(covered, keys, "left_anti")
    return primary.withColumn(source_col, F.lit("primary")).unionByName(
        backup.withColumn(source_col, F.lit("fallback"))
    )


def date_spine(
    ranges: DataFrame, by: Sequence[str], start: Column, end: Column, name: str = "date", business_days: bool = True
) -> DataFrame:
    """Every date from ``start`` to ``end`` (inclusive) per row of ``ranges``.

    With ``business_days`` only Monday to Friday are kept; holidays are not
    skipped.  The range is cut into calendar years first, so no single row
    expands into more than one year of dates.
    """
    by = list(by)
    r = ranges.select(*by, start.alias("_lo"), end.alias("_hi"))
    years = r.select(*by, "_lo", "_hi", F.explode(F.sequence(F.year("_lo"), F.year("_hi"))).alias("_yr"))
    lo = F.greatest(F.col("_lo"), F.make_date(F.col("_yr"), F.lit(1), F.lit(1)))
    hi = F.least(F.col("_hi"), F.make_date(F.col("_yr"), F.lit(12), F.lit(31)))
    spine = years.where(lo <= hi).select(*by, F.explode(F.sequence(lo, hi)).alias(name))
    return spine.where(F.weekday(name) < 5) if business_days else spine


def date_calendar(spark, start: str, end: str | None = None, periods: int | None = None, business_days: bool = True,
                  name: str = "date") -> DataFrame:
    """A single date spine from ``start``, either to ``end`` or for ``periods`` dates."""
    import datetime as dt

    first = dt.date.fromisoformat(start)
    if end is None and periods is None:
        raise ValueError("give end or periods")
    if end is not None:
        last = dt.date.fromisoformat(end)
    else:
        # Enough calendar days to hold the wanted number of weekdays, trimmed below.
        last = first + dt.timedelta(days=(periods * 7) // 5 + 7 if business_days else periods - 1)
    one = spark.range(1).select(F.lit(first).alias("_s"), F.lit(last).alias("_e"))
    spine = date_spine(one, [], F.col("_s"), F.col("_e"), name, business_days)
    return spine.orderBy(name).limit(periods) if periods is not None else spine


def head(df: DataFrame, n: int = 5, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (planned as a top-k), or any ``n`` rows without it."""
    if n < 0:
        raise ValueError("n must not be negative")
    return (df.orderBy(*order_by) if order_by else df).limit(n)
