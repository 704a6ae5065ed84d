"""Strict loading names what it cannot read, and inferred types fit all values.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tickprep.plans.landed_types import file_schemas, ingest_landed_prices, load_landed_file
from tickprep.sources.storage import write_by_suffix

PRICES = {
    "prices_20240102-0900_b.csv": ["Date,ticker,price,volume", "2024-01-02,AB,1.5,10", "2024-01-03 23:30:00-05:00,AB,NA,"],
    "prices_20240103-0900_a.csv": ["volume,price,ticker,TIMESTAMP", "7,,AB,2024-01-02T10:00", "8,2.5e1,\"C,D\",2024-01-02"],
}


def landed(spark, folder, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    write_by_suffix(df, f"{folder}/landed_csv.parquet")
    return df


def test_latest_file_wins_even_without_a_price(spark, workdir):
    landed(spark, workdir, PRICES)
    rows = {tuple(r) for r in ingest_landed_prices(spark, workdir).collect()}
    day = dt.date(2024, 1, 2)
    assert rows == {("AB", day, None, 7), ("C,D", day, 25.0, 8), ("AB", dt.date(2024, 1, 3), None, None)}


@pytest.mark.parametrize(
    "line, column",
    [("2024-02-30,AB,1,1", "date"), (",AB,1,1", "date"), ("2024-01-05x,AB,1,1", "date"), ("2024-01-05,AB,1f,1", "price"), ("2024-01-05,AB,n/a,1", "price"), ("2024-01-05,AB,1,1.5", "volume"), ("2024-01-05,AB,1,99999999999999999999", "volume")],
)
def test_unreadable_value_stops_the_load_and_keeps_the_history(spark, workdir, line, column):
    target = f"{workdir}/history.parquet"
    landed(spark, workdir, PRICES)
    before = ingest_landed_prices(spark, workdir, target).count()
    landed(spark, workdir, PRICES | {"prices_20230101-0000_x.csv": ["date,ticker,price,volume", "2024-01-02,AB,1,1", line]})
    with pytest.raises(Exception, match=f"prices_20230101-0000_x.csv line 2: cannot read {column}"):
        ingest_landed_prices(spark, workdir, target)
    assert spark.read.parquet(target).count() == before


def test_inferred_types(spark, workdir):
    lines = ["zip,n,x,big,none,DateTime,note", '04372,0,1,9223372036854775808,,2024-01-02,"a, ""b"""', "12345,-5,.5,1,NaN,2024-01-03 10:00:00-05:00,", "1,,2e3,2,"]
    df = landed(spark, workdir, {"t.csv": lines, "only_header.csv": ["a,date"]})
    found = {(r.file_name, r.column_number): tuple(r)[2:] for r in file_schemas(df).collect()}
    expected = [("zip", "string", 0), ("n", "bigint", 1), ("x", "double", 0), ("big", "double", 0), ("none", "double", 3), ("DateTime", "timestamp_ntz", 1), ("note", "string", 2)]
    assert found == {("t.csv", i): e for i, e in enumerate(expected, 1)} | {("only_header.csv", 1): ("a", "double", 0), ("only_header.csv", 2): ("date", "timestamp_ntz", 0)}
    loaded = load_landed_file(df, "t.csv")
    assert [t for _, t in loaded.dtypes] == [e[1] for e in expected]
    first = next(r for r in loaded.collect() if r.zip == "04372")
    assert (first.n, first.x, first.none, first.DateTime, first.note) == (0, 1.0, None, dt.datetime(2024, 1, 2), 'a, "b"')
