"""Volatility as it was known at the time, and returns derived from stored prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import nan_to_null
from tickprep.operators.keys import latest_per_key
from tickprep.operators.ordering import trailing_windows
from tickprep.operators.series import source_fallback
from tickprep.plans.bars import PRICE_COLUMNS
from tickprep.plans.feeds import BAR_FIELDS, PAYLOAD_ROWS_SQL, latest_primary_bars
from tickprep.plans.tables import table
from tickprep.session import checkpointed

WINDOW_DAYS = 20


def _sample_std(windows: np.ndarray) -> np.ndarray:
    """Per window (one row each), the sample std of the values that are not NaN; NaN without two of them."""
    found = np.full(len(windows), np.nan)
    for start in range(0, len(windows), 1024):  # so that a long series makes no large copies
        part = windows[start : start + 1024]
        enough = np.count_nonzero(~np.isnan(part), axis=1) >= 2
        found[start : start + 1024][enough] = np.nanstd(part[enough], axis=1, ddof=1)
    return found


def _known_windows(place: np.ndarray, since: np.ndarray, until: np.ndarray, returns: np.ndarray, evenings: int) -> np.ndarray:
    """Per evening, the returns then in force of the latest ``WINDOW_DAYS`` trading days that had arrived; else all NaN.

    Return i belongs to trading day ``place[i]`` and is in force from evening
    ``since[i]`` until the one before ``until[i]``.  Each step looks one
    trading day further back, for all evenings at once, so there are as many
    steps as a window has days, and more only where days were still missing.
    """
    arrival = np.maximum(since, place)[np.diff(place, prepend=-1) > 0]
    arrived = np.cumsum(np.bincount(arrival, minlength=evenings + 1))[:evenings]
    windows = np.full((evenings, WINDOW_DAYS), np.nan)
    missing = np.where(arrived >= WINDOW_DAYS, WINDOW_DAYS, 0)
    evening = place.copy()
    while missing.any():
        wanted = np.flatnonzero((since <= evening) & (evening < until))
        wanted = wanted[missing[evening[wanted]] > 0]
        missing[evening[wanted]] -= 1
        windows[evening[wanted], missing[evening[wanted]]] = returns[wanted]
        evening += 1
    return windows


def _known_and_final(versions: pd.DataFrame) -> pd.DataFrame:
    """One symbol's volatility as known each evening, and from all deliveries.

    ``versions`` has the last delivery of each (trading day, loading day), so
    it grows with the days of a symbol and not with its redeliveries.
    """
    versions = versions.iloc[np.lexsort((versions["load_day"], versions["day"]))]
    days, place = np.unique(versions["day"].to_numpy(), return_inverse=True)
    load_days, returns = versions["load_day"].to_numpy(), versions["daily_return"].to_numpy(float)
    count, last = len(days), np.diff(place, append=len(days)) > 0
    # A delivery is in force from the first evening after it was loaded, until the next one of its day is.
    since = np.searchsorted(days, load_days)
    since[~(load_days <= np.append(days, np.nan)[since])] = count  # loaded after the last evening, or undated
    until = np.where(last, count, np.append(since[1:], count))
    known = _sample_std(_known_windows(place, since, until, returns, count))
    final = np.full(count, np.nan)
    if count >= WINDOW_DAYS:
        final[WINDOW_DAYS - 1 :] = _sample_std(np.lib.stride_tricks.sliding_window_view(returns[last], WINDOW_DAYS))
    return pd.DataFrame({"symbol": versions["symbol"].iloc[0], "day": days, "known": known, "final": final})


def point_in_time_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and trading day: 20-day volatility from the returns delivered by that evening, and from all deliveries.

    Backtests that use ``volatility_known`` don't profit from corrections
    made later.  A day whose return came late is left out until it is there.
    """
    deliveries = table(spark, base, "return_series").select(
        "symbol", F.unix_date("trade_date").alias("day"), F.unix_date(F.to_date("loaded_at")).alias("load_day"),
        "loaded_at", nan_to_null("daily_return").alias("daily_return"),
    )
    versions = latest_per_key(deliveries, ["symbol", "day", "load_day"], ["loaded_at", "daily_return"], ["daily_return"])
    found = versions.groupBy("symbol").applyInPandas(_known_and_final, "symbol string, day int, known double, final double")
    return found.select(
        "symbol", F.date_from_unix_date("day").alias("trade_date"),
        nan_to_null("known").alias("volatility_known"), nan_to_null("final").alias("volatility_final"),
    )


POINT_IN_TIME_VOLATILITY_SQL = """
WITH r AS (
  SELECT symbol, trade_date, loaded_at, CASE WHEN NOT isnan(daily_return) THEN daily_return END AS x FROM return_series
), d AS (SELECT DISTINCT symbol, trade_date AS day FROM r), k AS (
  SELECT d.symbol, day, trade_date,
    max({'at': loaded_at, 'ranked': x IS NOT NULL, 'x': x}) FILTER (loaded_at < day + INTERVAL 1 DAY) AS known,
    max({'at': loaded_at, 'ranked': x IS NOT NULL, 'x': x}) AS final
  FROM d JOIN r ON d.symbol = r.symbol AND trade_date <= day GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY known IS NULL, trade_date DESC) AS nth_known,
    row_number() OVER (PARTITION BY symbol, day ORDER BY trade_date DESC) AS nth
  FROM k
)
SELECT symbol, day AS trade_date,
  CASE WHEN count(known) >= 20 THEN stddev_samp(known.x) FILTER (nth_known <= 20) END AS volatility_known,
  CASE WHEN count(*) >= 20 THEN stddev_samp(final.x) FILTER (nth <= 20) END AS volatility_final
FROM n GROUP BY symbol, day"""


def valid_price_bars(payloads: DataFrame, fallback: DataFrame) -> DataFrame:
    """One sound bar per (symbol, trade_date) with the ``price`` that returns are taken from.

    Symbols that the primary feed lacks come from the second one, which also
    has prices adjusted for splits and dividends.
    """
    # Read twice, for its rows and for its symbols.
    primary = checkpointed(latest_primary_bars(payloads).where("date IS NOT NULL").select("symbol", "date", *BAR_FIELDS, F.col("close").alias("price")))
    clean = fallback.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})
    ranks = ["loaded_at", "close", "open", "high", "low", "volume", "adj_close"]
    latest = latest_per_key(clean, ["symbol", "bar_date"], ranks, [*BAR_FIELDS, "adj_close"])
    backup = latest.select("symbol", F.col("bar_date").alias("date"), *BAR_FIELDS, F.when(F.col("adj_close") > 0, F.col("adj_close")).alias("price"))
    sound = "open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low AND volume >= 0"
    return source_fallback(primary, backup, ["symbol"]).where(sound).select("symbol", F.col("date").alias("trade_date"), "price")


def returns_from_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily returns from the two price feeds, for symbols that the return feed lacks.

    A return needs a bar on the weekday before, so none spans a gap.
    """
    bars = checkpointed(valid_price_bars(table(spark, base, "feed_payloads"), table(spark, base, "fallback_bars")))
    weekday = F.weekday("trade_date")  # Monday is 0
    before = F.date_sub("trade_date", F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))

    def previous(ordered):
        """Only bars of a weekend can stand between, so it is one of the last three."""
        return F.coalesce(*(F.when(F.lag("trade_date", n).over(ordered) == before, F.lag("price", n).over(ordered)) for n in (1, 2, 3)))

    found = trailing_windows(bars, ["symbol"], "trade_date", 3, {"previous": previous})
    return found.select("symbol", "trade_date", (F.col("price") / F.col("previous") - 1).alias("daily_return"))


RETURNS_FROM_PRICE_BARS_SQL = PAYLOAD_ROWS_SQL + """, p AS (
  SELECT symbol, date, open, high, low, close, volume, close AS price FROM rows WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) = 1
), c AS (
  SELECT symbol, bar_date AS date, loaded_at, volume, CASE WHEN NOT isnan(open) THEN open END AS open,
    CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
    CASE WHEN NOT isnan(close) THEN close END AS close, CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close
  FROM fallback_bars WHERE symbol NOT IN (SELECT symbol FROM p)
), f AS (
  SELECT symbol, date, open, high, low, close, volume, CASE WHEN adj_close > 0 THEN adj_close END AS price FROM c
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
), v AS (
  SELECT symbol, date, price FROM (SELECT * FROM p UNION ALL SELECT * FROM f)
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low AND volume >= 0
)
SELECT v.symbol, v.date AS trade_date, v.price / b.price - 1 AS daily_return
FROM v LEFT JOIN v b ON b.symbol = v.symbol
  AND b.date = v.date - CASE isodow(v.date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END"""
