"""Next-day volatility: the table to model it from, and a model compared with the rolling baseline.

The target is the day's absolute return, the realized volatility; the
baseline forecasts it by the sample std of the previous 20 returns.
The model adds the std of the previous 5 returns, the previous day's absolute
return, and by how much that day's traded volume in the second feed lay above
the symbol's usual volume.  It is one linear model for all symbols.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators.ordering import rolling_stddev_of, trailing_windows
from tickprep.plans.bars import latest_bars
from tickprep.plans.feeds import PAYLOAD_ROWS_SQL, daily_volumes
from tickprep.plans.returns import CURRENT_RETURNS_SQL
from tickprep.plans.tables import current_returns_of, table
from tickprep.session import checkpointed

FEATURES = ["vol20", "vol5", "abs_prev", "volume_surprise"]


def volatility_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and trading day: return, 20-day volatility and volume known that day, and the next day's volatility.

    Only ``next_volatility``, the target, looks ahead; it is NULL on a
    symbol's last day.  Days without a bar have no ``volume``.
    """
    volumes = daily_volumes(table(spark, base, "feed_payloads"), table(spark, base, "fallback_bars"))
    cur = current_returns_of(spark, base, "daily_return")
    days = checkpointed(cur.join(volumes.withColumnRenamed("date", "trade_date"), ["symbol", "trade_date"], "left"))
    columns = {
        "volatility_20": rolling_stddev_of("daily_return", 20),
        "next_volatility": lambda w: F.lead(F.abs("daily_return")).over(w),
    }
    found = trailing_windows(days, ["symbol"], "trade_date", 19, columns, ahead=1)
    return found.select("symbol", "trade_date", "daily_return", "volatility_20", "volume", "next_volatility")


VOLATILITY_FEATURE_TABLE_SQL = CURRENT_RETURNS_SQL + "," + PAYLOAD_ROWS_SQL.strip().removeprefix("WITH") + """, p AS (
  SELECT symbol, date, volume FROM rows WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) = 1
), f AS (
  SELECT symbol, bar_date AS date, volume FROM fallback_bars WHERE symbol NOT IN (SELECT symbol FROM p)
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY loaded_at DESC,
    CASE WHEN NOT isnan(close) THEN close END DESC NULLS LAST, volume DESC NULLS LAST) = 1
), v AS (SELECT * FROM p UNION ALL SELECT * FROM f)
SELECT cur.symbol, trade_date, daily_return,
  CASE WHEN count(*) OVER w = 20 AND count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS volatility_20,
  CASE WHEN volume >= 0 THEN volume END AS volume,
  lead(abs(daily_return)) OVER (PARTITION BY cur.symbol ORDER BY trade_date) AS next_volatility
FROM cur LEFT JOIN v ON cur.symbol = v.symbol AND trade_date = v.date
WINDOW w AS (PARTITION BY cur.symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""


def forecast_features(spark: SparkSession, base: str) -> DataFrame:
    """The days that have a baseline forecast and a return: ``realized`` and features built from earlier rows only.

    All features look back at most 20 rows, so they come out of one bucketed
    window pass.  A missing short-term value is replaced by the 20-day one,
    and a missing volume counts as the usual volume, so no day is left out.
    """
    cur = current_returns_of(spark, base, "daily_return")
    bars = latest_bars(table(spark, base, "fallback_bars")).select(
        "symbol", F.col("bar_date").alias("trade_date"), F.log1p(F.greatest(F.col("volume"), F.lit(0))).alias("_lv")
    )
    days = checkpointed(cur.join(bars, ["symbol", "trade_date"], "left"))
    columns = {
        "vol20": rolling_stddev_of("daily_return", 20, include_current=False),
        "_vol5": rolling_stddev_of("daily_return", 5, include_current=False),
        "_abs_prev": lambda w: F.lag(F.abs("daily_return"), 1).over(w),
        "_surprise": lambda w: F.lag("_lv", 1).over(w) - F.avg("_lv").over(w.rowsBetween(-20, -1)),
    }
    return trailing_windows(days, ["symbol"], "trade_date", 20, columns).select(
        "symbol", "trade_date", F.abs("daily_return").alias("realized"), "vol20",
        F.coalesce("_vol5", "vol20").alias("vol5"), F.coalesce("_abs_prev", "vol20").alias("abs_prev"),
        F.coalesce("_surprise", F.lit(0.0)).alias("volume_surprise"),
    ).where("realized IS NOT NULL AND vol20 IS NOT NULL")


def _errors(forecast: str, name: str) -> list[Column]:
    """RMSE and MAE of the column ``forecast`` against ``realized``."""
    e = F.col(forecast) - F.col("realized")
    return [F.sqrt(F.avg(e * e)).alias(f"{name}_rmse"), F.avg(F.abs(e)).alias(f"{name}_mae")]


def volatility_forecast_model(spark: SparkSession, base: str, test_from: str = "2025-01-01") -> DataFrame:
    """Per symbol on test days: rows, and RMSE and MAE of the model fitted on earlier days and of the baseline."""
    feats = checkpointed(forecast_features(spark, base))
    split = F.lit(dt.date.fromisoformat(test_from))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    train = assembled.where(F.col("trade_date") < split)
    test = assembled.where(F.col("trade_date") >= split)
    model = LinearRegression(featuresCol="features", labelCol="realized", solver="normal", regParam=0.0).fit(train)
    return model.transform(test).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), *_errors("prediction", "model"), *_errors("vol20", "baseline")
    )


def _yearly_models(feats: DataFrame) -> list[tuple[int, list[float]]]:
    """For each year but the first: intercept and weights fitted by least squares on all earlier years.

    The sums behind a least-squares fit add up over years, so one aggregate
    with a row per calendar year serves every fit.
    """
    terms = [F.lit(1.0), *map(F.col, FEATURES), F.col("realized")]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = feats.groupBy(F.year("trade_date").alias("year")).agg(
        F.array(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).alias("sums")
    )
    years = sums.orderBy("year").collect()
    models = []
    for later, total in zip(years[1:], accumulate(np.array(row["sums"]) for row in years)):
        moments = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, total):
            moments[i, j] = moments[j, i] = value
        weights = np.linalg.pinv(moments[:-1, :-1], hermitian=True) @ moments[:-1, -1]
        models.append((later["year"], weights.tolist()))
    return models


def walk_forward_volatility_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar year: errors of a model that knows only earlier years, and of the rolling baseline, over all symbols."""
    feats = checkpointed(forecast_features(spark, base))
    models = spark.createDataFrame(_yearly_models(feats), "test_year int, weights array<double>")
    scored = feats.withColumn("test_year", F.year("trade_date")).join(F.broadcast(models), "test_year")
    forecast = sum((F.col("weights")[i + 1] * F.col(name) for i, name in enumerate(FEATURES)), F.col("weights")[0])
    return scored.withColumn("prediction", forecast).groupBy("test_year").agg(
        F.count(F.lit(1)).alias("rows"), *_errors("prediction", "model"), *_errors("vol20", "baseline")
    )
