"""Keyed overrides, per-key fallback, date spines, heads and strict parsing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickprep.functions import strict_number, strict_timestamp
from tickprep.operators.series import date_calendar, head, override_by_key, source_fallback
from tickprep.plans import history
from tests.compare import assert_same


def test_override_by_key_reports_unmatched(spark):
    df = spark.createDataFrame([("A", 1, 0.1), ("A", 2, 0.2), ("B", 1, None)], "s string, d int, x double")
    ov = spark.createDataFrame([("A", 2, 9.0), ("A", 2, 9.0), ("B", 1, 7.0), ("C", 6, 1.0)], "s string, d int, v double")
    updated, unmatched = override_by_key(df, ov, ["s", "d"], "x", "v")
    assert sorted(tuple(r) for r in updated.collect()) == [("A", 1, 0.1), ("A", 2, 9.0), ("B", 1, 7.0)]
    assert [tuple(r) for r in unmatched.collect()] == [("C", 6, 1.0)]


def test_source_fallback_never_mixes(spark):
    p = spark.createDataFrame([("A", 1), ("A", 2)], "s string, d int")
    f = spark.createDataFrame([("A", 3), ("B", 1), ("B", 1)], "s string, d int")
    got = sorted(tuple(r) for r in source_fallback(p, f, ["s"]).collect())
    assert got == [("A", 1, "primary"), ("A", 2, "primary"), ("B", 1, "fallback"), ("B", 1, "fallback")]


def test_date_calendar_weekdays_include_holidays(spark):
    days = [r["date"] for r in date_calendar(spark, "2022-01-03", "2022-06-10").collect()]
    assert len(days) == 115 and dt.date(2022, 1, 17) in days
    assert all(d.weekday() < 5 for d in days)
    first = [r["date"] for r in date_calendar(spark, "2025-01-02", periods=20).collect()]
    assert len(first) == 20 and first[0] == dt.date(2025, 1, 2) and first[-1] == dt.date(2025, 1, 29)
    every = date_calendar(spark, "2024-12-30", "2025-01-02", business_days=False).count()
    assert every == 4


def test_head_orders_before_limiting(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1]], "x int")
    assert [r["x"] for r in head(df, 2, [F.col("x").desc()]).collect()] == [9, 5]


def test_strict_parsing_raises_on_bad_text(spark):
    ok = spark.createDataFrame([("2024-01-02 09:30:00-05:00", "1.5"), ("", "")], "t string, v string")
    rows = ok.select(strict_timestamp("t").alias("t"), strict_number("v", "double").alias("v")).collect()
    assert rows[0]["t"] == dt.datetime(2024, 1, 2, 9, 30) and rows[0]["v"] == 1.5
    assert rows[1]["t"] is None and rows[1]["v"] is None
    bad = spark.createDataFrame([("soon", "x")], "t string, v string")
    with pytest.raises(Exception):
        bad.select(strict_number("v", "double")).collect()
    with pytest.raises(Exception):
        bad.select(strict_timestamp("t")).collect()


def _deliveries(rows) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["symbol", "trade_date", "daily_return", "loaded_at"])
    return frame.assign(trade_date=pd.to_datetime(frame["trade_date"]).dt.date, loaded_at=frame["loaded_at"].astype("datetime64[us]"))


def test_volatility_known_with_late_early_repeated_and_missing_returns(spark, workdir):
    """Made-up deliveries: many late, some loaded before their day, corrected, repeated or without a return; one short symbol."""
    rng = np.random.default_rng(5)
    rows = []
    for symbol, days in (("AAA", 90), ("BBB", 60), ("CCC", 19)):
        for day in pd.date_range("2024-01-01", periods=days):
            for _ in range(rng.integers(1, 4)):
                wait = pd.Timedelta(hours=int(rng.choice([-30, 18, 23, 24, 300, 900], p=[0.05, 0.5, 0.2, 0.1, 0.1, 0.05])))
                rows.append((symbol, day, rng.choice([rng.normal() / 50, np.nan], p=[0.9, 0.1]), day + wait))
    _deliveries(rows + rows[:40]).to_parquet(f"{workdir}/return_series.parquet")
    assert assert_same(history.point_in_time_volatility(spark, workdir), workdir, history.POINT_IN_TIME_VOLATILITY_SQL) == 169


def test_undated_deliveries_do_not_count_as_known(spark, workdir):
    """Made-up deliveries: a correction without a loading time, and a return without a day or symbol."""
    days = pd.date_range("2024-01-01", periods=21)
    rows = [("AAA", day, 0.01 * (k % 2), day) for k, day in enumerate(days)]
    rows += [("AAA", days[5], 5.0, None), ("AAA", None, 0.5, days[0]), (None, days[0], 0.5, days[0])]
    _deliveries(rows).to_parquet(f"{workdir}/return_series.parquet")
    found = {(r[0], r[1]): (r[2], r[3]) for r in history.point_in_time_volatility(spark, workdir).collect()}
    assert len(found) == 23 and found[None, days[0].date()] == (None, None)
    known, final = found["AAA", days[20].date()]
    assert known == pytest.approx(np.std([0.01 * (k % 2) for k in range(1, 21)], ddof=1)) and final > 1
    known, final = found["AAA", None]
    assert known == pytest.approx(np.std([0.01 * (k % 2) for k in range(2, 21)] + [0.5], ddof=1)) and final > 1


def test_sample_std_takes_all_windows_of_a_symbol_at_once():
    windows = np.array([[1.0, 2.0, 4.0], [1.0, np.nan, 3.0], [np.nan, np.nan, 3.0]])
    assert history._sample_std(windows) == pytest.approx([np.std([1, 2, 4], ddof=1), np.sqrt(2), np.nan], nan_ok=True)
