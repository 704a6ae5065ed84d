"""Jobs without a SQL statement: checked against NumPy and against the exact rule."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from tickprep.plans import forecast


def test_forecast_model_matches_numpy_least_squares(spark, sf0001):
    feats = forecast.forecast_features(spark, sf0001).toPandas()
    train = feats[feats["trade_date"] < dt.date(2025, 1, 1)]
    test = feats[feats["trade_date"] >= dt.date(2025, 1, 1)]
    X = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in forecast.FEATURES])
    beta, *_ = np.linalg.lstsq(X, train["realized"].to_numpy(float), rcond=None)
    Xt = np.column_stack([np.ones(len(test))] + [test[c].to_numpy(float) for c in forecast.FEATURES])
    test = test.assign(pred=Xt @ beta)
    got = {r["symbol"]: r for r in forecast.volatility_forecast_model(spark, sf0001).collect()}
    assert set(got) == set(test["symbol"])
    for sym, g in test.groupby("symbol"):
        e = g["pred"] - g["realized"]
        b = g["vol20"] - g["realized"]
        r = got[sym]
        assert r["rows"] == len(g)
        assert r["model_rmse"] == pytest.approx(np.sqrt((e**2).mean()), rel=1e-6)
        assert r["baseline_mae"] == pytest.approx(b.abs().mean(), rel=1e-9)


def test_each_year_is_forecast_from_earlier_years_only(spark, sf001):
    feats = forecast.forecast_features(spark, sf001).toPandas()
    year = pd.to_datetime(feats["trade_date"]).dt.year
    X = np.column_stack([np.ones(len(feats)), feats[forecast.FEATURES].to_numpy(float)])
    y = feats["realized"].to_numpy(float)
    got = {r["test_year"]: r for r in forecast.walk_forward_volatility_validation(spark, sf001).collect()}
    assert set(got) == set(year) - {year.min()}
    for test_year, r in got.items():
        before, now = (year < test_year).to_numpy(), (year == test_year).to_numpy()
        beta, *_ = np.linalg.lstsq(X[before], y[before], rcond=None)
        e, b = X[now] @ beta - y[now], feats["vol20"].to_numpy(float)[now] - y[now]
        assert r["rows"] == now.sum()
        assert (r["model_rmse"], r["model_mae"]) == pytest.approx((np.sqrt((e**2).mean()), np.abs(e).mean()), rel=1e-5)
        assert (r["baseline_rmse"], r["baseline_mae"]) == pytest.approx((np.sqrt((b**2).mean()), np.abs(b).mean()), rel=1e-9)
        if before.sum() >= 1000 and now.sum() >= 1000:
            assert r["model_rmse"] <= 1.1 * r["baseline_rmse"]
