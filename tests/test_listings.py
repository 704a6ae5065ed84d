"""Listing-page jobs against an independent, regex-based reading of the same pages."""

from __future__ import annotations

import html
import os
import re

import duckdb
import pytest

from tickprep.plans import listings
from tickprep.plans.tables import table
from tickprep.sources import html_tables

_TABLE = re.compile(r"<table\b[^>]*\bid=\"constituents\"[^>]*>(.*?)</table>", re.S | re.I)
_ROW = re.compile(r"<tr\b[^>]*>(.*?)(?=<tr\b|$)", re.S | re.I)
_CELL = re.compile(r"<t[dh]\b[^>]*>(.*?)(?=<t[dh]\b|</tr>|$)", re.S | re.I)


def _text(fragment: str) -> str:
    pieces = [html.unescape(p).strip() for p in re.split(r"<[^>]+>", fragment)]
    return " ".join(p for p in pieces if p)


def brute_rows(page: str | None):
    """Header-to-text rows of the first constituents table, by regular expressions."""
    if not page:
        return None
    m = _TABLE.search(page)
    if not m:
        return None
    rows = [[_text(c) for c in _CELL.findall(r)] for r in _ROW.findall(m.group(1))]
    header, out = rows[0], []
    for number, row in enumerate(rows[1:], start=1):
        if len(row) == len(header):
            out.append((number, dict(zip(header, row))))
    return out


def _pages(base):
    return duckdb.sql(f"SELECT page_id, url, fetched_at, html FROM '{os.path.join(base, 'listing_pages.parquet')}'").fetchall()


def _check(spark, base):
    want = {}
    missing = set()
    for page_id, _url, _at, page in _pages(base):
        rows = brute_rows(page)
        if rows is None:
            missing.add(page_id)
            continue
        for number, cells in rows:
            want[(page_id, number)] = cells
    got = {(r["page_id"], r["row_number"]): dict(r["cells"]) for r in listings.extract_listing_rows(spark, base).collect()}
    assert got == want
    assert {r["page_id"] for r in listings.pages_without_table(spark, base).collect()} == missing


def test_extraction_matches_brute_force(spark, sf001, odd):
    _check(spark, sf001)
    _check(spark, odd)


def test_company_list_rules(spark, sf001):
    rows = listings.ingest_company_list(spark, sf001).collect()
    keys = [(r["url"], r["symbol"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["symbol"] and r["security"] for r in rows)
    assert all(r["cik"] is None or len(r["cik"]) >= 10 for r in rows)
    report = listings.validate_company_list(spark, sf001).collect()
    urls = {r["url"] for r in report}
    assert len(report) == 4 * len(urls)
    latest = {}
    for page_id, url, at, _ in _pages(sf001):
        latest[url] = max(latest.get(url, (at, page_id)), (at, page_id))
    assert urls == set(latest)


def _expected_problem(row, repeats) -> str | None:
    if not row["symbol"]:
        return "empty_symbol"
    if not row["security"]:
        return "empty_security"
    if repeats[(row["url"], row["symbol"])] > 1:
        return "repeated_symbol"
    return None


def test_company_quarantine_holds_every_row_ingestion_rejects(spark, sf001, odd):
    from collections import Counter

    for base in (sf001, odd):
        rows = listings.company_rows(table(spark, base, "listing_pages")).collect()
        repeats = Counter((r["url"], r["symbol"]) for r in rows)
        want = {
            (r["page_id"], r["row_number"]): p for r in rows if (p := _expected_problem(r, repeats)) is not None
        }
        got = {(r["page_id"], r["row_number"]): r["problem"] for r in listings.quarantined_company_rows(spark, base).collect()}
        assert got == want
        assert listings.ingest_company_list(spark, base).count() == len(rows) - len(want)


def _symbols(page):
    rows = brute_rows(page)
    return None if rows is None else {s for _, cells in rows if (s := cells["Symbol"].strip())}


def test_membership_periods_match_a_walk_over_the_fetches(spark, sf001, odd):
    for base in (sf001, odd):
        want, open_runs = [], {}
        for page_id, url, at, page in sorted(_pages(base), key=lambda p: (p[1], p[2], p[0])):
            if (symbols := _symbols(page)) is None:
                continue
            runs = open_runs.setdefault(url, {})
            for gone in set(runs) - symbols:
                want.append((url, gone, *runs.pop(gone), at))
            for symbol in symbols - set(runs):
                runs[symbol] = (page_id, at)
        want += [(url, s, *run, None) for url, runs in open_runs.items() for s, run in runs.items()]
        got = [tuple(r) for r in listings.company_membership_periods(spark, base).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_index_returns_average_the_members_of_the_latest_list(spark, sf001):
    from tests.compare import duckdb_frame
    from tickprep.plans.returns import CURRENT_RETURNS_SQL

    latest = {url: page for _, url, _, page in sorted(_pages(sf001), key=lambda p: (p[2], p[0]))}
    current = duckdb_frame(sf001, CURRENT_RETURNS_SQL + " SELECT symbol, trade_date, daily_return FROM cur WHERE daily_return IS NOT NULL")
    want = {}
    for url, page in latest.items():
        of_members = current[current["symbol"].isin(_symbols(page) or set())]
        for day, values in of_members.groupby("trade_date")["daily_return"]:
            want[(url, day.date())] = (len(values), values.mean())
    got = {(r["url"], r["trade_date"]): (r["members"], r["index_return"]) for r in listings.index_daily_returns(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (members, mean) in want.items():
        assert got[key][0] == members and abs(got[key][1] - mean) < 1e-12


def test_an_absent_header_is_reported_and_stops_ingestion(spark):
    """Made-up pages: all headers, one header renamed, a table without rows, and no table."""
    row = "".join(f"<th>{h}</th>" for h in listings.HEADER_COLUMNS)
    bodies = [f"<tr>{row}</tr>", f"<tr>{row.replace('>CIK<', '>Cik<')}</tr>", "", None]
    pages = spark.createDataFrame([(i, b if b is None else f'<table id="constituents">{b}</table>') for i, b in enumerate(bodies)], "page_id long, html string")
    absent = {(r["page_id"], r["header"]) for r in listings.header_presence(pages).collect() if not r["present"]}
    assert absent == {(1, "CIK")} | {(2, h) for h in listings.HEADER_COLUMNS}
    listings.require_headers(pages.where("page_id = 0"))
    with pytest.raises(ValueError, match="page 1: .*CIK"):
        listings.require_headers(pages.where("page_id = 1"))


def test_ingestion_parses_each_page_once(spark, sf0001, workdir, monkeypatch):
    log, parse = f"{workdir}/parsed", html_tables.table_rows

    def noted(html, table_id):
        with open(log, "a") as fh:
            fh.write("x")
        return parse(html, table_id)

    monkeypatch.setattr(html_tables, "table_rows", noted)
    listings.ingest_company_list(spark, sf0001, zone=workdir).count()
    latest = listings.latest_fetches(table(spark, sf0001, "listing_pages")).count()
    assert os.path.getsize(log) == latest
