"""Operator semantics on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickprep.functions import round_half_even, wall_clock_timestamp, zero_pad
from tickprep.operators.cleaning import drop_missing, fill_missing_median, fill_missing_median_by, normalize_minmax
from tickprep.operators.columns import column_roles
from tickprep.operators.ordering import (
    day_positions,
    missing_weekdays,
    rolling_stddev,
    running_sum_by_day,
    top_k_by_day,
    trailing_windows,
)
from tickprep.operators.profile import (
    boxplot_stats,
    category_summary,
    duplicate_count,
    histogram,
    summary_stats,
    table_profile,
)
from tickprep.operators.quantiles import approx_quantiles, exact_quantiles, gathered_quantiles, order_key
from tickprep.operators.validate import differing_buckets, validate_ohlcv, validate_roundtrip
from tickprep.plans.profiles import clean_features

NAN = float("nan")


def values(df, col):
    return [r[col] for r in df.collect()]


def test_summary_of_categories_golden(spark):
    rows = [("A", 10), ("A", 12), ("B", 15), ("B", 18), ("C", 25), ("A", 11), ("C", 30), ("B", 14), ("C", 28), ("A", 13)]
    df = spark.createDataFrame(rows, "category string, value bigint")
    stats = {r["statistic"]: r["value"] for r in summary_stats(df, ["value"]).collect()}
    assert stats["count"] == 10 and stats["mean"] == pytest.approx(17.6)
    assert stats["std"] == pytest.approx(7.381658952355418, rel=1e-12)
    assert (stats["min"], stats["25%"], stats["50%"], stats["75%"], stats["max"]) == (10, 12.25, 14.5, 23.25, 30)
    got = [tuple(r) for r in category_summary(df).collect()]
    assert got[0] == ("A", 4, 11.5, 10, 13, 46)
    assert got[1][:2] == ("B", 3) and got[1][2] == pytest.approx(47 / 3) and got[1][3:] == (14, 18, 47)
    assert got[2][0] == "C" and got[2][5] == 83


def test_category_summary_drops_null_key_and_totals_empty_group_zero(spark):
    df = spark.createDataFrame([(None, 5), ("x", None), ("x", None), ("y", 2)], "category string, value bigint")
    got = {r["category"]: r for r in category_summary(df).collect()}
    assert set(got) == {"x", "y"}
    assert got["x"]["count"] == 0 and got["x"]["total"] == 0 and got["x"]["mean"] is None


def test_drop_missing_keeps_column_at_threshold(spark):
    df = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, None), (3.0, 1.0, None), (4.0, 2.0, None)], "a double, b double, c double")
    assert drop_missing(df, 0.5).columns == ["a", "b"]
    assert drop_missing(df, 0.5).count() == 4
    empty = spark.createDataFrame([], "a double, b string")
    assert drop_missing(empty, 0.5).columns == []


def test_duplicates_count_null_equal_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    row = duplicate_count(df).first()
    assert (row["rows"], row["duplicates"]) == (3, 1)


def test_null_price_is_a_violation(spark):
    df = spark.createDataFrame(
        [("S", None, 2.0, 1.0, 1.5, 10), ("S", 1.0, 2.0, 1.0, 1.5, -1), ("S", 1.0, 1.0, 2.0, 1.5, 5)],
        "symbol string, open double, high double, low double, close double, volume bigint",
    )
    r = validate_ohlcv(df, ["symbol"]).first()
    assert (r["rows"], r["bad_price"], r["bad_range"], r["bad_volume"], r["passed"]) == (3, 1, 1, 1, False)


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("123456789012", "-12", "2024-01-02 09:30:00-05:00", 1.015), ("7", "+3", "2024-01-02", -0.001)],
        "a string, b string, t string, x double",
    )
    out = df.select(
        zero_pad("a", 10).alias("a"), zero_pad("b", 5).alias("b"), wall_clock_timestamp("t").alias("t"),
        round_half_even("x", 2).alias("x"),
    ).collect()
    assert out[0]["a"] == "123456789012" and out[0]["b"] == "-0012"
    assert out[1]["a"] == "0000000007" and out[1]["b"] == "+0003"
    assert out[0]["t"] == dt.datetime(2024, 1, 2, 9, 30) and out[1]["t"] == dt.datetime(2024, 1, 2)
    assert out[0]["x"] == 1.01 and math.copysign(1.0, out[1]["x"]) == 1.0


def test_cleaning_pipeline_golden(spark):
    rows = [
        (34.0, 55000.0, 0.82, "10001", "A", None),
        (45.0, None, 0.91, "02139", "B", 42.0),
        (29.0, 42000.0, None, "94105", "C", None),
        (50.0, 58000.0, 0.76, "60601", "D", None),
        (38.0, None, 0.88, "73301", "E", None),
        (None, None, 0.65, "30301", "F", 5.0),
        (41.0, 49000.0, 0.79, "98101", "G", None),
    ]
    df = spark.createDataFrame(rows, "age double, income double, score double, zipcode string, city string, extra_data double")
    filled_first = clean_features(df, ["age", "income", "score", "extra_data"])
    assert "extra_data" in filled_first.columns
    pruned = drop_missing(df, 0.5)
    assert "extra_data" not in pruned.columns
    out = normalize_minmax(fill_missing_median(pruned, ["age", "income", "score"]), ["age", "income", "score"]).collect()
    age = [r["age"] for r in out]
    income = [r["income"] for r in out]
    score = [r["score"] for r in out]
    assert age == pytest.approx([5 / 21, 16 / 21, 0, 1, 9 / 21, 1 / 2, 12 / 21])
    assert income == pytest.approx([13 / 16, 10 / 16, 0, 1, 10 / 16, 10 / 16, 7 / 16])
    assert score == pytest.approx([17 / 26, 1, 31 / 52, 11 / 26, 23 / 26, 0, 14 / 26])
    assert [r["zipcode"] for r in out][1] == "02139"


def test_fill_by_group_keeps_empty_groups_missing(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None), (None, 5.0), (None, None)], "g string, x double")
    got = fill_missing_median_by(df, ["x"], F.col("g")).collect()
    assert [r["x"] for r in got] == [1.0, 2.0, 3.0, None, 5.0, 5.0]


def test_table_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (NAN, None), (None, "c")], "x double, s string")
    rows = {r["column_name"]: r for r in table_profile(df).collect()}
    assert rows["x"]["missing"] == 2 and rows["s"]["missing"] == 1 and rows["x"]["total_missing"] == 3
    assert rows["x"]["missing_fraction"] == pytest.approx(2 / 3)


def test_column_roles():
    from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

    class Fake:
        schema = StructType([
            StructField("date", StringType()), StructField("flag", BooleanType()),
            StructField("a", DoubleType()), StructField("outlier_x", BooleanType()), StructField("b", DoubleType()),
        ])

    roles = {n: r for n, _, _, r in column_roles(Fake())}
    assert roles == {"date": "other", "flag": "response", "a": "target", "outlier_x": "other", "b": "other"}


@pytest.fixture(params=[exact_quantiles, gathered_quantiles], ids=["exact", "gathered"])
def quantiles(request):
    """Both ways to exact quantiles: for groups of any size, and for small ones."""
    return request.param


def test_exact_quantiles_match_numpy_with_a_hot_group_and_any_partitioning(spark, quantiles):
    rnd = random.Random(3)
    rows = [("hot", rnd.gauss(0, 1)) for _ in range(5000)]
    rows += [("hot", v) for v in (0.5, 0.5, 0.5, -2.0, -2.0)]
    rows += [(f"g{i}", rnd.choice([1.0, 2.0, 2.0, 5.0])) for i in range(40) for _ in range(rnd.randint(1, 6))]
    rows += [(None, 4.0), (None, 8.0), ("hot", None), ("hot", NAN)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    first = {(r["g"], r["p"]): r["value"] for r in quantiles(df, "x", probs, ["g"]).collect()}
    second = {
        (r["g"], r["p"]): r["value"]
        for r in quantiles(df.repartition(3), "x", probs, ["g"]).collect()
    }
    assert first == second
    frame = pd.DataFrame(rows, columns=["g", "x"]).dropna(subset=["x"])
    for (g, p), v in first.items():
        vals = np.sort(frame[frame["g"].isna()]["x"] if g is None else frame[frame["g"] == g]["x"])
        assert v == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-15)


def test_exact_quantiles_without_groups(spark, quantiles):
    rnd = random.Random(8)
    data = [rnd.expovariate(1.0) for _ in range(3001)] + [1.0] * 50
    df = spark.createDataFrame([(v,) for v in data], "x double")
    got = {r["p"]: r["value"] for r in quantiles(df, "x", [0.1, 0.5, 0.999], []).collect()}
    for p, v in got.items():
        assert v == pytest.approx(np.quantile(data, p), rel=1e-12)


def test_exact_quantiles_over_many_group_shapes(spark, quantiles):
    """Each group is its own case: heavy ties, constants, a single value, wide and narrow spreads."""
    rnd = random.Random(21)
    rows = []
    for g in range(120):
        size = rnd.choice([1, 2, 3, 17, 240, 900])
        shape = g % 4
        for _ in range(size):
            if shape == 0:
                v = rnd.choice([0.0, 0.0, 0.0, 1.5])
            elif shape == 1:
                v = 7.25
            elif shape == 2:
                v = rnd.gauss(0, 1e-3)
            else:
                v = float(rnd.randint(-3, 3))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in quantiles(df, "x", probs, ["g"]).collect()}
    frame = pd.DataFrame(rows, columns=["g", "x"])
    assert len(got) == frame["g"].nunique() * len(probs)
    for g, part in frame.groupby("g"):
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(part["x"].to_numpy(), p), rel=1e-12, abs=1e-15)


def test_order_keys_sort_like_the_values_and_differ(spark):
    rng = np.random.default_rng(12)
    data = np.concatenate([rng.integers(0, 2**63, 5000).view(np.float64), 10.0 ** rng.uniform(-5, 5, 2000), 2.0 ** np.arange(-1074, 1024), 1 - 2.0 ** -np.arange(1, 54)])
    data = np.unique(np.concatenate([data[~np.isnan(data)], [0.0, np.inf, np.nextafter(1, 2), np.nextafter(0, 1), np.finfo(float).max]]))
    data = np.concatenate([-data[::-1], data[1:]])
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(data)], "i int, x double").select("i", order_key(F.col("x")).alias("k"))
    keys = [r.k for r in sorted(rows.collect(), key=lambda r: r.i)]
    assert keys == np.where(data < 0, -np.abs(data).view(np.int64), np.abs(data).view(np.int64)).tolist()
    assert (np.diff(keys) > 0).all()


def test_quantiles_do_not_depend_on_how_many_bits_a_pass_reads(spark, monkeypatch):
    data = np.random.default_rng(2).normal(1, 1e-4, 3000)
    df = spark.createDataFrame(pd.DataFrame({"x": data}))
    monkeypatch.setattr("tickprep.operators.quantiles._DIGIT", 11)  # a bucket with over 2,048 values takes one more pass
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "x", [0.0, 0.4, 1.0]).collect()}
    assert got == {p: pytest.approx(np.quantile(data, p), rel=1e-14) for p in (0.0, 0.4, 1.0)}


def test_quantiles_shuffle_counts_and_no_values(spark):
    """Many different values, and one in most rows: what the passes keep stays small."""
    rng = np.random.default_rng(5)
    data = np.concatenate([np.full(40000, 5.0), rng.normal(0, 1, 30000), [-np.inf, 1e300, -1e-320]])
    df = spark.createDataFrame(pd.DataFrame({"x": data}))
    leading = df.select(F.shiftright(order_key(F.col("x")), 44).alias("k")).distinct().count()
    assert leading < 10000
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert got == {p: pytest.approx(np.quantile(data, p, method="linear"), rel=1e-12) for p in got} and len(got) == 5


def test_approx_quantiles_rank_error_is_bounded(spark):
    rnd = random.Random(5)
    data = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in data], "x double")
    srt = np.sort(data)
    for r in approx_quantiles(df, "x", [0.05, 0.5, 0.95], accuracy=10000).collect():
        rank = np.searchsorted(srt, r["value"])
        assert abs(rank - r["p"] * (len(srt) - 1)) <= max(1, 0.001 * len(srt))


def test_histogram_edges(spark):
    df = spark.createDataFrame([("c", 2.0), ("c", 2.0), ("v", 0.0), ("v", 1.0), ("v", 3.0), ("v", None)], "g string, x double")
    h = {(r["g"], r["bin"]): r for r in histogram(df, "x", ["g"], bins=3).collect()}
    assert len(h) == 6
    assert (h[("c", 1)]["lower"], h[("c", 3)]["upper"]) == (1.5, 2.5)
    assert [h[("c", b)]["count"] for b in (1, 2, 3)] == [0, 2, 0]
    assert [h[("v", b)]["count"] for b in (1, 2, 3)] == [1, 1, 1]


def test_boxplot_matches_brute_force(spark):
    rnd = random.Random(11)
    data = [rnd.gauss(0, 1) for _ in range(400)] + [8.0, -9.0]
    df = spark.createDataFrame([("s", v) for v in data], "g string, x double")
    r = boxplot_stats(df, "x", ["g"]).first()
    q1, med, q3 = np.quantile(data, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in data if lo <= v <= hi]
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert (r["whisker_low"], r["whisker_high"]) == (min(inside), max(inside))
    assert r["fliers"] == sum(1 for v in data if v < min(inside) or v > max(inside))


def _series_rows(seed=1):
    rnd = random.Random(seed)
    rows = []
    for sym, n in (("A", 900), ("B", 30), ("C", 3)):
        day = dt.date(2019, 12, 1)
        for _ in range(n):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 3, 40]))
            rows.append((sym, day, None if rnd.random() < 0.1 else rnd.gauss(0, 0.01)))
    return rows


def test_window_helpers_match_a_plain_per_symbol_computation(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "symbol string, d date, r double")
    frame = pd.DataFrame(rows, columns=["symbol", "d", "r"]).sort_values(["symbol", "d"])
    frame["pos"] = frame.groupby("symbol").cumcount()
    frame["cum"] = frame.groupby("symbol")["r"].transform(lambda s: s.fillna(0).cumsum())
    frame["vol"] = frame.groupby("symbol")["r"].transform(lambda s: s.rolling(20, min_periods=2).std())
    frame.loc[frame["pos"] < 19, "vol"] = np.nan
    frame["prev"] = frame.groupby("symbol")["r"].transform(lambda s: s.shift(1).rolling(20, min_periods=2).std())
    frame.loc[frame["pos"] < 20, "prev"] = np.nan
    frame["next"] = frame.groupby("symbol")["r"].shift(-1)
    want = frame.set_index(["symbol", "d"])

    got = rolling_stddev(
        running_sum_by_day(day_positions(df, ["symbol"], "d", "pos"), ["symbol"], "d", "r", "cum"),
        ["symbol"], "d", "r", 20, "vol", bucket_rows=64,
    )
    got = rolling_stddev(got, ["symbol"], "d", "r", 20, "prev", include_current=False, bucket_rows=32)
    got = trailing_windows(got, ["symbol"], "d", 0, {"next": lambda w: F.lead("r").over(w)}, bucket_rows=7, ahead=1).toPandas()
    assert len(got) == len(rows)
    for rec in got.itertuples():
        w = want.loc[(rec.symbol, rec.d)]
        assert rec.pos == w["pos"]
        assert rec.cum == pytest.approx(w["cum"], abs=1e-12)
        for name in ("vol", "prev", "next"):
            a, b = getattr(rec, name), w[name]
            assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b, rel=1e-9)


def test_top_k_and_missing_weekdays(spark):
    rows = _series_rows(2)
    df = spark.createDataFrame(rows, "symbol string, d date, r double").where("r is not null")
    top = top_k_by_day(df, ["symbol"], "d", [F.abs("r").desc(), F.col("d").desc()], 10).toPandas()
    frame = pd.DataFrame([r for r in rows if r[2] is not None], columns=["symbol", "d", "r"])
    for sym, g in frame.groupby("symbol"):
        expect = g.assign(a=g["r"].abs()).sort_values(["a", "d"], ascending=False).head(10)["d"].tolist()
        assert top[top["symbol"] == sym].sort_values("rank")["d"].tolist() == expect
    gaps = missing_weekdays(spark.createDataFrame(rows, "symbol string, d date, r double"), ["symbol"], "d").toPandas()
    for sym, g in pd.DataFrame(rows, columns=["symbol", "d", "r"]).groupby("symbol"):
        present = set(g["d"])
        span = pd.bdate_range(min(present), max(present)).date
        assert sorted(gaps[gaps["symbol"] == sym]["d"]) == [d for d in span if d not in present]


def test_ranked_positions_match_row_number_with_a_hot_group(spark):
    from tickprep.operators.ordering import ranked_positions, sort_rows

    rnd = random.Random(4)
    rows = [("hot", i, rnd.choice([None, 1.0, 2.0, rnd.random()])) for i in range(4000)]
    rows += [(g, i, rnd.random()) for g in ("a", "b", None) for i in range(rnd.randint(1, 9))]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    got = ranked_positions(df, [F.col("v").asc_nulls_last(), F.col("i")], ["g"], partitions=7).toPandas()
    frame = pd.DataFrame(rows, columns=["g", "i", "v"])
    frame["g"] = frame["g"].fillna("<null>")
    frame = frame.sort_values(["g", "v", "i"], na_position="last")
    frame["want"] = frame.groupby("g").cumcount()
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(frame, on=["g", "i"])
    assert len(merged) == len(rows) and (merged["position"] == merged["want"]).all()
    first = sort_rows(df, ["v", "i"], ["g"], position="pos").where(F.col("g") == "a").collect()
    assert [r["pos"] for r in first] == list(range(len(first)))


@pytest.mark.parametrize("max_rows", [1_000_000, 0], ids=["broadcast", "shuffle"])
def test_join_fitted_matches_on_null_keys_either_way(spark, max_rows):
    from tickprep.operators.keys import join_fitted

    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 3.0), ("b", 4.0), ("c", 5.0)], "g string, x double")
    params = spark.createDataFrame([("a", 10.0), (None, 30.0), ("b", 40.0)], "g string, k double")
    out = join_fitted(rows, params, ["g"], "left", max_rows=max_rows)
    got = sorted((r["g"] or "", r["x"], r["k"]) for r in out.collect())
    assert got == [("", 3.0, 30.0), ("a", 1.0, 10.0), ("a", 2.0, 10.0), ("b", 4.0, 40.0), ("c", 5.0, None)]
    inner = join_fitted(rows, params, ["g"], "inner", max_rows=max_rows)
    assert inner.count() == 4


def test_rows_that_differ_only_in_where_they_are_missing_are_no_duplicates(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", None), (None, None), ("b", "b")], "x string, y string")
    assert tuple(duplicate_count(df).first()) == (5, 1)
    assert tuple(duplicate_count(df.limit(0)).first()) == (0, 0)


def test_copies_are_joined_only_where_checksums_differ(spark):
    original = spark.range(2000).select("id", F.current_date().alias("d"), F.col("id").cast("string").alias("t"), (F.col("id") / 7).alias("p"), F.col("id").alias("v"))
    kinds = {"dates": ["d"], "texts": ["t"], "floats": ["p"], "integers": ["v"]}

    def failed(copy):
        report = validate_roundtrip(original, copy, "id", **kinds)
        assert report.count() == 10
        return {r["check"] for r in report.collect() if not r["passed"]}

    same = original.repartition(5)
    assert failed(same) == set()
    assert not differing_buckets(original, same, "id", 100).where("differs").count()
    changed = same.withColumn("t", F.when(F.col("id") == 77, "x").otherwise(F.col("t")))
    assert differing_buckets(original, changed, "id", 100).where("differs").count() == 1
    assert failed(changed) == {"tickers_match"}
    assert failed(same.withColumn("p", F.col("p") * (1 + 1e-9))) == set()
    assert failed(same.where("id > 0")) == {"shape_matches", "dates_match", "tickers_match", "prices_match", "volumes_match"}
