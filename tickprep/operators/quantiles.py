"""Exact and approximate quantiles per group.

Every exact quantile ``p`` of ``n`` values is interpolated between the values
at ranks ``floor(p (n - 1))`` and the next one.  There are three ways to get it:

``exact`` works for groups of any size, by radix selection.  Each value has a
64-bit key in the order of the values.  A first pass counts the values by the
leading bits of their keys, which tells which leading bits a wanted rank has.
The next pass counts only values with those bits, by the bits that follow, and
so on until one value is left, after three passes at the latest.  Only counts
are shuffled, never the values.

``gathered`` sorts each group in one aggregate.  It is for groups whose size
the key bounds, such as one value per trading day.

``approx`` uses Spark's mergeable sketch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null
from tickprep.operators.keys import PARAM_BROADCAST_ROWS, null_safe_join
from tickprep.session import checkpointed

METHODS = ("exact", "gathered", "approx")
SKETCH_ACCURACY = 10_000


def _validate_probs(probs: Sequence[float]) -> list[float]:
    out = [float(p) for p in probs]
    if not out:
        raise ValueError("at least one probability is needed")
    for p in out:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} is outside [0, 1]")
    return out


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """``lo + (hi - lo) * frac``, the linear interpolation used for every quantile here."""
    return lo + (hi - lo) * frac


def sorted_values(value: str) -> Column:
    """Aggregate: the non-missing values of a group in order.  For groups that fit one task."""
    return F.sort_array(F.collect_list(nan_to_null(F.col(value).cast("double"))))


def quantile_of(values: Column, p: float) -> Column:
    """The interpolated quantile ``p`` of a sorted array; NULL when it is empty."""
    last = F.size(values) - 1
    rank = F.lit(float(p)) * last
    low = F.floor(rank).cast("int")
    return interpolate(F.get(values, low), F.get(values, F.least(low + 1, last)), rank - low)


def order_key(x: Column) -> Column:
    """A bigint that sorts like the double ``x``: its bits without the sign, negated below zero.

    Both zeros have the key 0.  Built from the exponent and the scaled
    fraction, all by exact steps.
    """
    size = F.abs(x)
    guess = F.least(F.greatest(F.floor(F.log2(size)), F.lit(-1022)), F.lit(1023))  # off by one at most
    scaled = size / F.pow(F.lit(2.0), guess)
    exponent = guess + F.when(scaled >= 2, 1).when(scaled < 1, -1).otherwise(0)
    fraction = F.when(scaled >= 2, scaled / 2).when(scaled < 1, scaled * 2).otherwise(scaled) - 1
    normal = (exponent + 1023) * F.lit(1 << 52) + (fraction * F.lit(float(1 << 52))).cast("bigint")
    tiny = (size * F.lit(2.0**1000) * F.lit(2.0**74)).cast("bigint")
    key = F.when(size == 0, F.lit(0)).when(size == float("inf"), F.lit(2047 << 52)).when(size < 2.0**-1022, tiny).otherwise(normal)
    return F.when(x < 0, -key).otherwise(key).cast("bigint")


# Bits of the key that one pass tells apart, after the 20 leading ones.
_DIGIT = 22


def _wanted_ranks(probs: Sequence[float], last: Column) -> Column:
    """The two ranks that each quantile lies between, as an array."""
    ranks = []
    for p in dict.fromkeys(probs):
        rank = F.lit(p) * last
        low = F.floor(rank)
        for side, at in (("low", low), ("high", F.least(low + 1, last))):
            ranks.append(F.struct(F.lit(p).alias("p"), F.lit(side).alias("side"), (rank - low).alias("frac"), at.alias("at")))
    return F.array(*ranks)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` for groups of any size.

    Returns ``(by..., p double, value double)``, one row per group that has
    a non-missing value and per probability.  NaN counts as missing.  ``df``
    is read once per pass.
    """
    probs, by = _validate_probs(probs), list(by)
    values = df.select(*by, nan_to_null(F.col(value).cast("double")).alias("_v")).where("_v IS NOT NULL").withColumn("_key", order_key(F.col("_v")))
    settled, wanted, few = [], None, True
    before, bits = 64, 2 * _DIGIT  # bits of the key that are open before and after a pass
    while True:
        known = F.lit(0).cast("bigint") if wanted is None else F.shiftright("_key", before)
        within = values.withColumn("_known", known)
        if wanted is not None:
            looked_up = wanted.select(*by, "_known").distinct()
            within = null_safe_join(within, F.broadcast(looked_up) if few else looked_up, [*by, "_known"], "left_semi")
        counted = within.groupBy(*by, "_known", F.shiftright("_key", bits).alias("_next")).agg(
            F.count(F.lit(1)).alias("_held"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        same = Window.partitionBy(*by, "_known")
        through = counted.withColumn("_before", F.sum("_held").over(same.orderBy("_next")) - F.col("_held"))
        if wanted is not None:
            found = null_safe_join(through, wanted, [*by, "_known"])
        else:
            counted_up = through.withColumn("_last", F.sum("_held").over(same) - 1)
            found = counted_up.withColumn("_wanted", F.explode(_wanted_ranks(probs, F.col("_last")))).select("*", "_wanted.*")
        hit = found.where((F.col("at") >= F.col("_before")) & (F.col("at") < F.col("_before") + F.col("_held")))
        hit = checkpointed(hit.select(*by, F.col("_next").alias("_known"), "p", "side", "frac", (F.col("at") - F.col("_before")).alias("at"), "_lo", "_hi", "_held"))
        settled.append(hit.where("_lo = _hi"))
        open_ = hit.where("_lo < _hi")
        left = open_.agg(F.count(F.lit(1)).alias("ranks"), F.max("_held").alias("values")).first()
        if not left["ranks"]:
            break
        wanted, few = open_.drop("_lo", "_hi", "_held"), left["ranks"] <= PARAM_BROADCAST_ROWS
        # No more values than a pass can tell apart: take all bits that are left at once.
        before, bits = bits, 0 if left["values"] <= 1 << _DIGIT else bits - _DIGIT
    hits = reduce(DataFrame.unionByName, settled)

    def side(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("_lo")))

    found = hits.groupBy(*by, "p").agg(side("low").alias("_low"), side("high").alias("_high"), F.max("frac").alias("_frac"))
    return found.select(*by, "p", interpolate(F.col("_low"), F.col("_high"), F.col("_frac")).alias("value"))


def gathered_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """What ``exact_quantiles`` returns, by one aggregate; every group must be small enough for one task."""
    probs, by = _validate_probs(probs), list(by)
    per = df.groupBy(*by).agg(sorted_values(value).alias("_s")).where(F.size("_s") > 0)
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), quantile_of(F.col("_s"), p).alias("value")) for p in probs])
    return per.select(*by, F.inline(pairs))


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable sketch.

    Each returned value is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank; memory per group is bounded, and
    partial sketches merge after a map-side combine, so the cost does not
    depend on how rows are spread over groups.
    """
    probs, by = _validate_probs(probs), list(by)
    sketch = F.percentile_approx(nan_to_null(F.col(value).cast("double")), probs, accuracy)
    per = df.groupBy(*by).agg(sketch.alias("_qs")).where(F.col("_qs").isNotNull())
    return per.select(*by, F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_qs").alias("value")))).toDF(*by, "p", "value")


def quantile_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    names: Mapping[str, float],
    by: Sequence[str] = (),
    method: str = "exact",
) -> DataFrame:
    """Quantiles of several columns side by side, one row per group.

    ``columns`` maps an output prefix to a source column and ``names`` a
    suffix to a probability; the result has a column ``<prefix>_<suffix>``
    for each pair.  ``method`` is one of ``METHODS``.
    """
    by = list(by)
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    if method == "gathered":
        per = df.groupBy(*by).agg(*[sorted_values(c).alias(f"_s_{prefix}") for prefix, c in columns.items()])
        return per.select(*by, *[quantile_of(F.col(f"_s_{c}"), p).alias(f"{c}_{name}") for c in columns for name, p in names.items()])
    stacked = df.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(prefix).alias("_col"), F.col(c).cast("double").alias("_x")) for prefix, c in columns.items()])),
    )
    find = exact_quantiles if method == "exact" else approx_quantiles
    found = find(stacked, "_x", sorted(set(names.values())), [*by, "_col"])
    return found.groupBy(*by).agg(
        *[
            F.max(F.when((F.col("_col") == c) & (F.col("p") == F.lit(float(p))), F.col("value"))).alias(f"{c}_{name}")
            for c in columns
            for name, p in names.items()
        ]
    )
