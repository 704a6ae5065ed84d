"""Loading the landed tables of one folder, and the shared first steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null
from tickprep.operators.keys import latest_per_key
from tickprep.session import checkpointed

RETURN_KEYS = ("symbol", "trade_date")
RETURN_VALUES = ("daily_return", "daily_return_2", "loaded_at")
PROFILE_FEATURES = ("age", "income", "score", "extra_data")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def current_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """One current row per (symbol, trade_date): the latest delivery wins.

    NaN counts as NULL.  Ties on ``loaded_at`` go to the larger
    ``daily_return``, then the larger ``daily_return_2``, NULL lowest; exact
    repeats collapse.  The aggregate combines on the map side first, so a
    symbol redelivered many times a day sends one row per task.
    """
    clean = deliveries.select(
        "symbol",
        "trade_date",
        nan_to_null("daily_return").alias("daily_return"),
        nan_to_null("daily_return_2").alias("daily_return_2"),
        "loaded_at",
    )
    return latest_per_key(clean, RETURN_KEYS, ["loaded_at", "daily_return", "daily_return_2"], RETURN_VALUES)


def current_returns_of(spark: SparkSession, base: str, *columns: str, reused: bool = False) -> DataFrame:
    """Current returns of the ``return_series`` table in ``base``: the keys and ``columns`` (all when none is named).

    With ``reused`` the deduplicated rows are written once to the checkpoint
    folder, so a job that reads them several times (a fit, then an apply)
    scans and shuffles the raw deliveries once instead of once per pass.
    """
    cur = current_from_deliveries(table(spark, base, "return_series")).select(*RETURN_KEYS, *(columns or RETURN_VALUES))
    return checkpointed(cur) if reused else cur


def profiles_of(spark: SparkSession, base: str) -> DataFrame:
    """The ``profile_records`` table with NaN features turned into NULL."""
    df = table(spark, base, "profile_records")
    return df.withColumns({c: nan_to_null(c) for c in PROFILE_FEATURES})


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs take a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df
