"""Rows of one HTML table, pulled out of every landed page.

Spark's ``xpath`` rejects ordinary HTML (an unclosed ``<br>`` is enough),
so pages are parsed on the executors with the standard library's
``html.parser`` inside ``mapInPandas``: Arrow moves pages to Python in
batches, and each page is parsed once, independently of every other page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_SCHEMA = "page_id bigint, has_table boolean, row_number int, cells map<string,string>, headers array<string>"


class _TableRows(HTMLParser):
    """Collect the rows of the first ``<table>`` whose id matches.

    Cell text follows the usual "get text" rule: every text piece inside the
    cell (links and other markup included, entities decoded) is stripped,
    empty pieces are dropped and the rest are joined by one space.  ``th``
    and ``td`` count alike; spans are not expanded.
    """

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.done = False
        self.depth = 0
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append(" ".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.found:
                self.depth += 1
            elif dict(attrs).get("id") == self.table_id:
                self.found = True
                self.depth = 1
            return
        if not self.found:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self.found and not self.done and self._cell is not None:
            piece = data.strip()
            if piece:
                self._cell.append(piece)


def table_rows(html: str | None, table_id: str) -> tuple[bool, list[list[str]]]:
    """Whether the page holds the table, and its rows of cell text (header first)."""
    if not html:
        return False, []
    parser = _TableRows(table_id)
    parser.feed(html)
    parser.close()
    if parser.found and not parser.done:
        parser._close_row()
    return parser.found, parser.rows


def _rows_of_pages(table_id: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                found, rows = table_rows(html, table_id)
                header = rows[0] if rows else []
                kept = [(n, dict(zip(header, row))) for n, row in enumerate(rows[1:], start=1) if len(row) == len(header)]
                first = len(out)
                out += [[page_id, found, n, cells, None] for n, cells in kept or [(None, None)]]
                out[first][-1] = header if found else None
            columns = dict(zip(("page_id", "has_table", "row_number", "cells", "headers"), zip(*out))) if out else {}
            yield pd.DataFrame(
                {
                    "page_id": pd.Series(columns.get("page_id", ()), dtype="int64"),
                    "has_table": pd.Series(columns.get("has_table", ()), dtype="bool"),
                    "row_number": pd.Series(columns.get("row_number", ()), dtype="Int32"),
                    "cells": pd.Series(columns.get("cells", ()), dtype="object"),
                    "headers": pd.Series(columns.get("headers", ()), dtype="object"),
                }
            )

    return parse


def parse_table_rows(pages: DataFrame, table_id: str, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(page_id, has_table, row_number, cells, headers)``: the kept rows of each page's table.

    A page without the table gives one row with ``has_table`` false and no
    cells, and a table without a kept row one with ``has_table`` true; a data
    row whose cell count differs from the header's is dropped, but
    ``row_number`` still counts it.  The first row of each page with the table
    carries its ``headers``, empty for a table without rows.  Persist the
    result when it feeds several jobs, so that each page is parsed once.
    """
    from pyspark import cloudpickle

    # Ship the parser by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    src = pages.select(pages[id_col].cast("long").alias("page_id"), pages[html_col].alias("html"))
    return src.mapInPandas(_rows_of_pages(table_id), ROWS_SCHEMA)
