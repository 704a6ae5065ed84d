"""Sources: HTML tables, landed CSV lines, feed replies and storage by suffix."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickprep.plans import listings
from tickprep.sources.feeds import classify_replies, explode_series
from tickprep.sources.html_tables import parse_table_rows, table_rows
from tickprep.sources.landed_csv import records_by_header
from tickprep.sources.storage import (
    detect_format,
    read_by_suffix,
    write_by_suffix,
    write_if_absent,
    write_snapshot,
)

# A made-up listing page: a decoy table first, links and an entity in cells,
# a short row, line breaks and spaces around text, and a cell with nested markup.
PAGE = """<html><body><table id="changes"><tr><th>Date</th><th>Added</th></tr>
<tr><td>2024-01-02</td><td>ZZZ</td></tr></table>
<table class="wikitable" id="constituents">
<tr><th>Symbol</th><th>Security</th><th>CIK</th><th>Date added</th></tr>
<tr><td>  <a href="#"> ABC </a>
</td><td>Alpha &amp; Sons</td><td>  1234</td><td>March 5, 2019</td></tr>
<tr><td>DEF</td><td>short row</td></tr>
<tr><td><b>GH</b>I</td><td>Gamma<br>Corp</td><td>-12</td><td>n/a</td></tr>
<tr><td></td><td>Nameless</td><td>0000000001</td><td>2020-02-29</td></tr>
</table><p>end</p></body></html>"""

OTHER_ID = '<html><table id="members"><tr><th>Symbol</th></tr><tr><td>X</td></tr></table></html>'


def test_table_rows_follow_get_text_rules():
    found, rows = table_rows(PAGE, "constituents")
    assert found
    assert rows[0] == ["Symbol", "Security", "CIK", "Date added"]
    assert rows[1] == ["ABC", "Alpha & Sons", "1234", "March 5, 2019"]
    assert rows[2] == ["DEF", "short row"]
    assert rows[3] == ["GH I", "Gamma Corp", "-12", "n/a"]
    assert rows[4][0] == ""
    assert table_rows(OTHER_ID, "constituents") == (False, [])
    assert table_rows(None, "constituents") == (False, [])


def test_parse_table_rows_on_spark(spark):
    pages = spark.createDataFrame([(1, "u1", PAGE), (2, "u2", OTHER_ID), (3, "u3", None)], "page_id long, url string, html string")
    rows = parse_table_rows(pages, "constituents").collect()
    kept = sorted((r["page_id"], r["row_number"]) for r in rows if r["row_number"] is not None)
    assert kept == [(1, 1), (1, 3), (1, 4)]
    missing = sorted(r["page_id"] for r in rows if not r["has_table"])
    assert missing == [2, 3]
    fields = listings.normalized_fields(spark.createDataFrame(
        [(r["page_id"], r["row_number"], r["cells"]) for r in rows if r["row_number"] is not None],
        "page_id long, row_number int, cells map<string,string>",
    )).orderBy("row_number").collect()
    assert [f["cik"] for f in fields] == ["0000001234", "-000000012", "0000000001"]
    assert [f["date_added"] for f in fields] == [dt.date(2019, 3, 5), None, dt.date(2020, 2, 29)]
    assert [f["symbol"] for f in fields] == ["ABC", "GH I", ""]


def test_landed_csv_split_by_header(spark):
    # Made-up landed lines: quoted commas, doubled quotes, leading zeros, tokens and spaces kept.
    lines = [
        ("profiles_x.csv", 0, "age,income,score,zipcode,city,extra_data"),
        ("profiles_x.csv", 1, 'NA,29400,0.81,00244,"Port Ashby, North",'),
        ("profiles_x.csv", 2, '35,,0.98,02046,"say ""hi""",31.9'),
        ("profiles_x.csv", 3, "41,100,nan,123,  spaced ,N/A"),
        ("readings_y.csv", 0, "category,value,date"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rec = {r["line_no"]: r["fields"] for r in records_by_header(df, "profiles").collect()}
    assert rec[1]["age"] == "NA" and rec[1]["zipcode"] == "00244" and rec[1]["city"] == "Port Ashby, North"
    assert rec[2]["city"] == 'say "hi"' and rec[2]["income"] in (None, "")
    assert rec[3]["city"] == "  spaced " and rec[3]["extra_data"] == "N/A"
    assert set(rec) == {1, 2, 3}


def test_reply_classification_and_series(spark):
    good = '{"Meta Data": {}, "Time Series (Daily)": {"2024-01-02": {"1. open": "10.5", "2. high": "11", "3. low": "None", "4. close": "", "5. volume": "1200"}}}'
    rows = [
        (1, "A", good), (2, "A", '{"Note": "slow down"}'), (3, "A", '{"Information": "x"}'), (4, "B", '{"Error Message": "bad"}'),
        (5, "B", '{"Time Series (Daily)": {"2024-01-0'), (6, "B", "   "), (7, "B", None), (8, "C", "[1, 2]"), (9, "C", '{"other": 1}'),
        (10, "C", '{"Time Series (Daily)": {}}'),
    ]
    df = spark.createDataFrame(rows, "payload_id long, symbol string, body string").withColumn(
        "requested_at", F.lit(dt.datetime(2024, 1, 3))
    )
    kinds = {r["payload_id"]: (r["kind"], r["days"]) for r in classify_replies(df).collect()}
    assert kinds == {
        1: ("series", 1), 2: ("notice", 0), 3: ("notice", 0), 4: ("error", 0), 5: ("malformed", 0),
        6: ("empty", 0), 7: ("empty", 0), 8: ("malformed", 0), 9: ("other", 0), 10: ("series", 0),
    }
    bars = explode_series(df).collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b["date"], b["open"], b["high"], b["low"], b["close"], b["volume"]) == (dt.date(2024, 1, 2), 10.5, 11.0, None, None, 1200)


def test_storage_by_suffix(spark, workdir):
    df = spark.createDataFrame(
        [(1, " 007 ", 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (2, None, None, None), (3, "", float("nan"), None), (4, 'two\nlines, "quoted"', 0.0, None)],
        "id long, code string, x double, t timestamp_ntz",
    )
    assert detect_format("a/b.CSV") == "csv" and detect_format("a/b.Parq") == "parquet"
    with pytest.raises(ValueError):
        detect_format("a/b.json")
    with pytest.raises(FileNotFoundError):
        read_by_suffix(spark, os.path.join(workdir, "absent.json"))
    schema = "id long, code string, x double, t timestamp_ntz"
    for suffix in (".csv", ".pq"):
        path = write_by_suffix(df, os.path.join(workdir, f"copy{suffix}"))
        back = sorted(read_by_suffix(spark, path, schema).collect(), key=lambda r: r["id"])
        assert back[0]["code"] == " 007 " and back[0]["t"] == dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
        assert back[1]["code"] is None
        assert back[2]["code"] == "" and back[3]["code"] == 'two\nlines, "quoted"'
    target = os.path.join(workdir, "once.parquet")
    assert write_if_absent(df, target) is True
    assert write_if_absent(df.limit(1), target) is False
    assert spark.read.parquet(target).count() == 4
    p1 = write_snapshot(df, workdir, "snap", "20240102-0304", ".csv")
    p2 = write_snapshot(df, workdir, "snap", "20240102-0304", ".csv")
    assert p1 == p2 and p1.endswith("snap_20240102-0304.csv")
    assert read_by_suffix(spark, p1, schema).count() == 4


def test_read_csv_infers_types_and_keeps_forced_text(spark, workdir):
    from tickprep.sources.storage import read_csv, read_csv_auto_dates

    # A made-up landed file: tokens for missing values, quoted commas, leading zeros, an offset date.
    path = os.path.join(workdir, "profiles.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("age,income,score,zipcode,city,flag,DateTime\n")
        fh.write('34,55000,0.82,00123,"Port Ashby, North",true,2024-01-02 09:30:00-05:00\n')
        fh.write("NA,,nan,02139,Eastvale,False,2024-01-03\n")
        fh.write("41,49000,0.79,98101,N/A,TRUE,not a date\n")
    df = read_csv(spark, path, dtypes={"zipcode": "string"})
    types = dict(df.dtypes)
    assert types == {"age": "bigint", "income": "bigint", "score": "double", "zipcode": "string",
                     "city": "string", "flag": "boolean", "DateTime": "string"}
    rows = df.collect()
    assert [r["zipcode"] for r in rows] == ["00123", "02139", "98101"]
    assert rows[1]["age"] is None and rows[1]["score"] is None and rows[2]["city"] is None
    assert rows[0]["city"] == "Port Ashby, North" and [r["flag"] for r in rows] == [True, False, True]
    auto = read_csv_auto_dates(spark, path, dtypes={"zipcode": "string"}).collect()
    assert [r["DateTime"] for r in auto] == [dt.datetime(2024, 1, 2, 9, 30), dt.datetime(2024, 1, 3), None]
    with pytest.raises(FileNotFoundError):
        read_csv(spark, os.path.join(workdir, "nope.csv"))


def test_strict_replies_are_taken_whole_or_refused_with_reasons(spark):
    """Made-up replies, each with one flaw, beside a flawless one."""
    import json

    from tickprep.sources.feeds import judged_replies

    good = {"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.2", "5. volume": "10"}
    second_days = {
        1: ("2024-01-03", good),
        2: ("2024-02-30", good),
        3: ("2024-01-03", {k: v for k, v in good.items() if k != "4. close"}),
        4: ("2024-01-03", good | {"1. open": "NaN"}),
        5: ("2024-01-03", good | {"5. volume": "1.5"}),
        6: ("2024-01-03", good | {"2. high": "0.5"}),
        7: ("2024-01-03", "None"),
    }
    bodies = [(i, json.dumps({"Time Series (Daily)": {"2024-01-02": good, day: record}})) for i, (day, record) in second_days.items()]
    bodies += [(8, json.dumps({"Time Series (Daily)": {}})), (9, "{"), (10, None)]
    df = spark.createDataFrame([(i, "AAA", b) for i, b in bodies], "payload_id long, symbol string, body string")
    assert {r["payload_id"]: r["reasons"] for r in judged_replies(df).collect()} == {
        1: [], 2: ["unreadable_date"], 3: ["missing_field"], 4: ["unreadable_number"],
        5: ["unreadable_number"], 6: ["broken_price_rule"], 7: ["missing_field"],
    }


def test_strict_loading_of_odd_replies(spark, workdir):
    """Made-up replies: numbers without quotes or with spaces, a field given twice, no record, two objects, no id or symbol."""
    from tickprep.plans.feeds import load_feed_replies_strictly, refused_feed_replies

    day = '{"Time Series (Daily)": {"2024-01-02": %s}}'
    good = '{"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.2", "5. volume": "10"}'
    replies = [
        (1, None, day % good.replace('"1.5"', "1.5").replace('"10"', '" 1e1 "')),
        (2, "AAA", day % good.replace('"1. open"', '"1. open": "1.75", "1. open"')),
        (3, "AAA", day % "null"),
        (4, "AAA", day % good.replace('"1.5"', '""')),
        (5, "AAA", f"{day % good}, {day % good}"),
        (6, "AAA", None),
        (None, "AAA", day % good),
        (None, "AAA", day % good),
    ]
    spark.createDataFrame(replies, "payload_id long, symbol string, body string").write.parquet(f"{workdir}/feed_payloads.parquet")
    loaded = load_feed_replies_strictly(spark, workdir).collect()
    rest = (2.0, 1.0, 1.2, 10)
    assert sorted((tuple(r) for r in loaded), key=lambda r: r[0] or 0) == [
        (None, "AAA", dt.date(2024, 1, 2), 1.5, *rest), (None, "AAA", dt.date(2024, 1, 2), 1.5, *rest),
        (1, None, dt.date(2024, 1, 2), 1.5, *rest), (2, "AAA", dt.date(2024, 1, 2), 1.75, *rest),
    ]
    refused = refused_feed_replies(spark, workdir).collect()
    assert {r["payload_id"]: r["reasons"] for r in refused} == {3: ["missing_field"], 4: ["unreadable_number"]}
