"""Ordered work within a group (positions, running sums, rolling windows, top-k).

A plain ``Window.partitionBy(symbol)`` moves a symbol's whole history to one
task, and one symbol may hold a third of all rows.  These helpers rely on a
property that daily series have: after deduplication a group has at most
one row per day, so a (group, year) bucket never holds more than 366 rows,
however large the table grows.  Windows run per bucket, and whatever
crosses a bucket edge travels through a small table of per-bucket totals
(offsets) or through a few copied rows from the previous bucket (halos).

Group keys must be non-NULL, and ``(by..., date)`` must be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def _year_offsets(df: DataFrame, by: list[str], date_col: str, amount: Column, name: str) -> DataFrame:
    """Per (group, year): the sum of ``amount`` over all earlier years of the group."""
    totals = df.groupBy(*by, F.year(date_col).alias("_yr")).agg(F.sum(amount).alias("_t"))
    earlier = Window.partitionBy(*by).orderBy("_yr").rowsBetween(_UNBOUNDED, -1)
    return totals.select(*by, "_yr", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias(name))


def day_positions(df: DataFrame, by: Sequence[str], date_col: str, name: str = "position") -> DataFrame:
    """Add the 0-based position of each row within its group in date order."""
    by = list(by)
    offsets = _year_offsets(df, by, date_col, F.lit(1), "_off")
    within = df.withColumn("_yr", F.year(date_col)).withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*by, "_yr").orderBy(date_col)) - 1
    )
    return (
        within.join(offsets, by + ["_yr"])
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_yr", "_off", "_rn")
    )


def running_sum_by_day(
    df: DataFrame, by: Sequence[str], date_col: str, value: str, name: str, null_as_zero: bool = True
) -> DataFrame:
    """Add the sum of ``value`` over the group's rows up to and including this one, in date order."""
    by = list(by)
    amount = F.coalesce(F.col(value), F.lit(0.0)) if null_as_zero else F.col(value)
    offsets = _year_offsets(df, by, date_col, amount, "_off")
    upto = Window.partitionBy(*by, "_yr").orderBy(date_col).rowsBetween(_UNBOUNDED, 0)
    within = df.withColumn("_yr", F.year(date_col)).withColumn("_cs", F.sum(amount).over(upto))
    return (
        within.join(offsets, by + ["_yr"])
        .withColumn(name, F.col("_off") + F.col("_cs"))
        .drop("_yr", "_off", "_cs")
    )


def trailing_windows(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    back: int,
    columns: Mapping[str, Callable[[WindowSpec], Column]],
    bucket_rows: int = 1024,
    ahead: int = 0,
) -> DataFrame:
    """Add columns computed over windows that reach at most ``back`` rows before and ``ahead`` rows after the current one.

    ``columns`` maps each new column to a function of the window spec
    (partitioned per bucket, ordered by position); the functions may use
    the 0-based position ``_pos`` within the group.  Rows are bucketed by
    position; each bucket also receives the last ``back`` rows of the
    previous bucket and the first ``ahead`` rows of the next one (its halo),
    so every window is computed inside one bucket of at most ``bucket_rows``
    plus halo rows, and several columns cost one positions pass and one
    window pass together.
    """
    by = list(by)
    if back < 0 or ahead < 0:
        raise ValueError("back and ahead must not be negative")
    if bucket_rows < max(back, ahead):
        raise ValueError("bucket_rows must cover the window")
    pos = day_positions(df, by, date_col, "_pos")
    bucket = F.floor(F.col("_pos") / F.lit(bucket_rows)).cast("long")
    # A row near an edge of its bucket is also sent to the neighbour as halo; one explode
    # (rather than a union of branches) keeps positions to a single pass.
    in_tail = F.col("_pos") % bucket_rows >= bucket_rows - back
    in_head = F.col("_pos") % bucket_rows < ahead
    buckets = F.array_compact(F.array(bucket, F.when(in_tail, bucket + 1), F.when(in_head, bucket - 1)))
    spread = pos.withColumn("_b", F.explode(buckets))
    ordered = Window.partitionBy(*by, "_b").orderBy("_pos")
    return (
        spread.withColumn("_own", F.col("_b") == bucket)
        .withColumns({name: make(ordered) for name, make in columns.items()})
        .where(F.col("_own"))
        .drop("_pos", "_b", "_own")
    )


def rolling_stddev_of(value: str, rows: int, include_current: bool = True) -> Callable[[WindowSpec], Column]:
    """A column function for ``trailing_windows``: the sample std over ``rows`` rows.

    With ``include_current`` the window is this row and the ``rows - 1``
    before it; otherwise it is the ``rows`` rows before this one.  The
    result is NULL unless the window is full and holds two non-NULL values.
    """
    if rows < 1:
        raise ValueError("rows must be positive")
    back = rows - 1 if include_current else rows

    def make(ordered: WindowSpec) -> Column:
        frame = ordered.rowsBetween(-back, 0) if include_current else ordered.rowsBetween(-rows, -1)
        v = F.col(value)
        return F.when((F.col("_pos") >= back) & (F.count(v).over(frame) >= 2), F.stddev_samp(v).over(frame))

    return make


def rolling_stddev(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    value: str,
    rows: int,
    name: str,
    include_current: bool = True,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Sample std of ``value`` over a window of ``rows`` rows in date order (see ``rolling_stddev_of``)."""
    back = rows - 1 if include_current else rows
    return trailing_windows(
        df, by, date_col, back, {name: rolling_stddev_of(value, rows, include_current)}, bucket_rows
    )


def top_k_by_day(
    df: DataFrame, by: Sequence[str], date_col: str, order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked from 1.

    The group's top ``k`` lies within the union of each (group, year)
    bucket's top ``k``, so the first pass keeps at most ``k`` rows per
    bucket and the final ranking sees at most ``k`` rows per year.
    """
    by = list(by)
    if k < 1:
        raise ValueError("k must be positive")
    per_year = Window.partitionBy(*by, F.year(date_col)).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(per_year)).where(F.col("_r") <= k).drop("_r")
    per_group = Window.partitionBy(*by).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(per_group)).where(F.col(name) <= k)


def missing_weekdays(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Monday-to-Friday dates between each group's first and last date that have no row.

    Holidays are not skipped.  The spine is generated per (group, year), so
    no single row expands into more than one year of dates.
    """
    from tickprep.operators.series import date_spine

    by = list(by)
    span = df.groupBy(*by).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    spine = date_spine(span, by, F.col("_lo"), F.col("_hi"), date_col, business_days=True)
    present = df.select(*by, date_col)
    return spine.join(present, by + [date_col], "left_anti")


def ranked_positions(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (), name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add each row's 0-based position within its group under ``order``, for any order key.

    No group is gathered in one task: rows are range-partitioned by
    ``(by..., order...)`` (the sampler splits a large group over several
    partitions), numbered within each sorted partition, and shifted by the
    row counts of the group's earlier partitions, read from a small table of
    (partition, group) slices.  The numbered rows are checkpointed so every
    pass sees the same numbering; rows tied under ``order`` get distinct,
    consecutive positions.
    """
    from tickprep.session import checkpointed

    by = list(by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_last() for c in by] + [
        (F.col(o) if isinstance(o, str) else o) for o in order
    ]
    tagged = checkpointed(
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    slices = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(_UNBOUNDED, -1)
    slices = slices.select("_pid", *by, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # At most one slice per (partition, group): partitions plus groups rows in all.
    small = slices.count() <= 2_000_000
    keys = ["_pid"] + by
    cond = None
    right = slices.select(*[F.col(k).alias(f"_s{k}") for k in keys], "_first", "_off")
    for k in keys:
        term = tagged[k].eqNullSafe(right[f"_s{k}"])
        cond = term if cond is None else cond & term
    joined = tagged.join(F.broadcast(right) if small else right, cond)
    return joined.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long")).drop(
        "_pid", "_mid", "_first", "_off", *[f"_s{k}" for k in keys]
    )


def sort_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (), position: str | None = None
) -> DataFrame:
    """Sort ascending (missing values last); with ``position``, also number rows from 0 per group."""
    cols = [F.col(c).asc_nulls_last() for c in by] + [
        (F.col(o).asc_nulls_last() if isinstance(o, str) else o) for o in order
    ]
    if position is None:
        return df.orderBy(*cols)
    ordered = [(F.col(o).asc_nulls_last() if isinstance(o, str) else o) for o in order]
    return ranked_positions(df, ordered, by, position).orderBy(*cols)
