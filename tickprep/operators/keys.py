"""Keyed helpers: NULL-safe joins and keep-the-latest-version deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the key columns appear once, from the left."""
    keys = list(keys)
    if not keys:
        left = left.withColumn("__k", F.lit(0))
        right = right.withColumn("__k", F.lit(0))
        return left.join(right, "__k", how).drop("__k")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return out.drop(*[f"__r_{k}" for k in keys])


# Groups of fitted parameters that may be broadcast to every task: one short row each.
PARAM_BROADCAST_ROWS = 1_000_000


def join_fitted(df: DataFrame, params: DataFrame, keys: Sequence[str], how: str = "left",
                max_rows: int = PARAM_BROADCAST_ROWS) -> DataFrame:
    """Join fitted parameters (one row per group) back to the rows, NULL-safe on ``keys``.

    The parameters are written once to the checkpoint folder (unless they
    already are a checkpoint) and counted.
    Up to ``max_rows`` groups they are broadcast, so the rows are not
    shuffled for the join and a group holding a third of them stays spread
    over the tasks that read it; beyond that the join shuffles and adaptive
    execution splits a skewed group.
    """
    from tickprep.session import written

    params = written(params)
    small = params.count() <= max_rows
    return null_safe_join(df, F.broadcast(params) if small else params, keys, how)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is largest, NULL lowest.

    Expressed as ``max(struct(order..., values...))`` so the aggregate runs
    partially on each map task before the shuffle: a key redelivered
    thousands of times costs one row per task, not one row per delivery,
    which keeps a hot key from swamping the reducer that owns it.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [oc.alias(f"__o{i}") for i, oc in enumerate(order_cols)] + [F.col(v).alias(v) for v in values]
    best = F.max(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])
