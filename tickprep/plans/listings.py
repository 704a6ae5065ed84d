"""Jobs over the landed index-membership pages (``listing_pages``).

Pages are parsed once on the executors (``tickprep.sources.html_tables``)
and the parsed rows are checkpointed, so the Python parse is not repeated
by the several aggregates and writes that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickprep.functions import parse_listing_date, strip_text, zero_pad
from tickprep.operators.columns import conform_columns
from tickprep.operators.keys import latest_per_key
from tickprep.operators.validate import validate_entities
from tickprep.plans.tables import broadcast_if_small, current_returns_of, table
from tickprep.session import checkpointed, shared_root, stamp
from tickprep.sources.html_tables import parse_table_rows
from tickprep.sources.storage import write_snapshot

TABLE_ID = "constituents"
# Header text of the wanted table and the column each one becomes.
HEADER_COLUMNS = {
    "Symbol": "symbol",
    "Security": "security",
    "GICS Sector": "gics_sector",
    "GICS Sub-Industry": "gics_sub_industry",
    "Headquarters Location": "headquarters_location",
    "Date added": "date_added",
    "CIK": "cik",
    "Founded": "founded",
}
CIK_WIDTH = 10


def parsed_rows(pages: DataFrame) -> DataFrame:
    """The table rows of every page, parsed once and checkpointed."""
    return checkpointed(parse_table_rows(pages, TABLE_ID))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of each url (``fetched_at``, then larger ``page_id``).

    The choice is made on the small columns only, then the chosen pages are
    picked out with a semi join, so no page body travels through the aggregate.
    """
    chosen = latest_per_key(pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"], ["page_id"])
    return pages.join(chosen.select("page_id"), "page_id", "left_semi")


def extract_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every kept row of every page's table as a header-to-text map."""
    rows = parsed_rows(table(spark, base, "listing_pages"))
    return rows.where(F.col("row_number").isNotNull()).select("page_id", "row_number", "cells")


def pages_without_table(spark: SparkSession, base: str) -> DataFrame:
    """The pages that hold no table with the wanted id."""
    pages = table(spark, base, "listing_pages")
    rows = parsed_rows(pages)
    return pages.select("page_id", "url", "fetched_at").join(
        rows.where(~F.col("has_table")).select("page_id"), "page_id", "left_semi"
    )


def normalized_fields(rows: DataFrame) -> DataFrame:
    """Strip symbol and security, zero-pad the CIK, coerce the added date."""
    cells = F.col("cells")
    return rows.select(
        "page_id",
        "row_number",
        strip_text(cells.getItem("Symbol")).alias("symbol"),
        strip_text(cells.getItem("Security")).alias("security"),
        zero_pad(cells.getItem("CIK"), CIK_WIDTH).alias("cik"),
        parse_listing_date(cells.getItem("Date added")).alias("date_added"),
    )


def normalize_company_fields(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned identifiers of every extracted row; empty and repeated rows are kept."""
    return normalized_fields(extract_listing_rows(spark, base))


def company_rows(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The eight typed columns of each kept row of the latest fetch of each url.

    ``rows`` are the parsed rows of these fetches, if the caller has them.
    """
    latest = latest_fetches(pages)
    rows = parsed_rows(latest) if rows is None else rows
    typed = rows.where(F.col("row_number").isNotNull()).join(latest.select("page_id", "url"), "page_id")
    texts = typed.select("*", *[F.col("cells")[header].alias(header) for header in HEADER_COLUMNS])
    named = conform_columns(texts, HEADER_COLUMNS, keep=["url", "page_id", "row_number", *HEADER_COLUMNS.values()])
    stripped = {c: strip_text(c) for c in ("symbol", "security", "gics_sector", "gics_sub_industry")}
    return named.withColumns(stripped | {"date_added": parse_listing_date("date_added"), "cik": zero_pad("cik", CIK_WIDTH)})


def validate_company_list(spark: SparkSession, base: str, min_rows: int = 400) -> DataFrame:
    """Per url: enough rows, no empty symbol or security, unique symbols (four checks)."""
    pages = table(spark, base, "listing_pages")
    urls = latest_fetches(pages).select("url").distinct()
    rows = company_rows(pages)
    return validate_entities(rows, "symbol", ["symbol", "security"], min_rows, ["url"], groups=urls)


def with_problem(rows: DataFrame) -> DataFrame:
    """Add ``problem``: why a company row is held back, NULL for a valid row.

    The first that applies of: an empty symbol, an empty security name, a
    symbol that another row of the same url repeats.  The repeat count is a
    window over one (url, symbol), which holds a handful of rows.
    """
    same_symbol = Window.partitionBy("url", "symbol")
    return rows.withColumn("_n", F.count(F.lit(1)).over(same_symbol)).withColumn(
        "problem",
        F.when(F.coalesce(F.col("symbol") == "", F.lit(True)), F.lit("empty_symbol"))
        .when(F.coalesce(F.col("security") == "", F.lit(True)), F.lit("empty_security"))
        .when(F.col("_n") > 1, F.lit("repeated_symbol")),
    ).drop("_n")


def quarantined_company_rows(spark: SparkSession, base: str) -> DataFrame:
    """The company rows that ingestion holds back, with the reason for each."""
    rows = with_problem(company_rows(table(spark, base, "listing_pages")))
    return rows.where(F.col("problem").isNotNull()).select("url", "page_id", "row_number", *HEADER_COLUMNS.values(), "problem")


def ingest_company_list(
    spark: SparkSession,
    base: str,
    zone: str | None = None,
    snapshot_stamp: str | None = None,
    min_rows: int = 400,
    outputs: dict | None = None,
) -> DataFrame:
    """Typed, validated company lists per url, saved as a stamped CSV snapshot.

    A row is valid when symbol and security are non-empty and no other row
    of the same url has the same symbol.  Saved under ``zone``, all with the
    run's stamp: the other rows (``company_list_quarantine``), pages without
    the table (``company_list_missing``), the row-count check per url
    (``company_list_report``), and last the valid rows (``company_list``).
    ``outputs``, when given, receives the same tables and the snapshot path.
    A table that lacks an expected header raises ``ValueError``.
    """
    pages = table(spark, base, "listing_pages")
    latest = latest_fetches(pages)
    parsed = parsed_rows(latest)
    require_headers(latest, parsed)
    marked = checkpointed(with_problem(company_rows(pages, parsed)))
    columns = ["url"] + list(HEADER_COLUMNS.values())
    valid = marked.where(F.col("problem").isNull()).select(*columns)
    missing = parsed.where(~F.col("has_table")).select("page_id")
    counts = latest.select("url").distinct().join(valid.groupBy("url").count(), "url", "left")
    rows = F.coalesce(F.col("count"), F.lit(0))
    reports = {
        "quarantine": marked.where(F.col("problem").isNotNull()),
        "pages_without_table": latest.join(missing, "page_id", "left_semi").select("page_id", "url"),
        "enough_rows": counts.select("url", rows.alias("rows"), (rows >= min_rows).alias("passed")),
    }
    zone, moment = zone or f"{shared_root(spark)}/tickprep/raw", snapshot_stamp or stamp()
    for name, report in zip(("quarantine", "missing", "report"), reports.values()):
        write_snapshot(report, zone, f"company_list_{name}", moment, ".csv")
    path = write_snapshot(valid, zone, "company_list", moment, ".csv")
    if outputs is not None:
        outputs.update(reports | {"snapshot": path})
    return valid


def header_presence(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per page with the table and expected header: whether the table has it.  ``rows`` are the parsed pages, if at hand."""
    rows = parse_table_rows(pages, TABLE_ID) if rows is None else rows
    expected = F.explode(F.array(*[F.lit(h) for h in HEADER_COLUMNS])).alias("header")
    found = rows.where("headers IS NOT NULL").select("page_id", "headers", expected)
    return found.select("page_id", "header", F.array_contains("headers", F.col("header")).alias("present"))


def require_headers(pages: DataFrame, rows: DataFrame | None = None) -> None:
    """Raise ``ValueError``, naming page and header, when a table lacks an expected header."""
    absent = header_presence(pages, rows).where("NOT present").first()
    if absent:
        raise ValueError(f"page {absent['page_id']}: the table has no header {absent['header']!r}")


def validate_listing_headers(spark: SparkSession, base: str) -> DataFrame:
    """Whether each fetched table still has the eight expected headers."""
    return header_presence(table(spark, base, "listing_pages"))


def listed_symbols(rows: DataFrame) -> DataFrame:
    """The distinct non-empty symbols of each parsed page."""
    return rows.select("page_id", strip_text(F.col("cells")["Symbol"]).alias("symbol")).where("symbol != ''").distinct()


def company_membership_periods(spark: SparkSession, base: str) -> DataFrame:
    """From when until when each company was listed on a page address, over all its fetches.

    A period is an unbroken run of fetches that list the symbol; it ends with
    the first fetch without it and is open when it reaches the latest one.
    """
    pages = table(spark, base, "listing_pages")
    rows = parsed_rows(pages)
    # Only keys and times are ordered per address, never the pages themselves.
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = pages.select("page_id", "url", "fetched_at").join(rows.where("has_table").select("page_id").distinct(), "page_id")
    fetches = fetches.withColumns({"n": F.row_number().over(order), "next_at": F.lead("fetched_at").over(order)})
    listed = listed_symbols(rows).join(fetches, "page_id")
    # Within an unbroken run the fetch number and the row number grow together.
    run = F.col("n") - F.row_number().over(Window.partitionBy("url", "symbol").orderBy("n"))
    periods = listed.withColumn("run", run).groupBy("url", "symbol", "run").agg(
        F.min_by(F.struct("page_id", "fetched_at"), "n").alias("first"), F.max_by("next_at", "n").alias("listed_until")
    )
    return periods.select(
        "url", "symbol", F.col("first.page_id").alias("first_page_id"), F.col("first.fetched_at").alias("listed_from"), "listed_until"
    )


def index_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Per listed index and day, the plain mean return of the members of its latest list."""
    latest = latest_fetches(table(spark, base, "listing_pages"))
    members = listed_symbols(parsed_rows(latest)).join(latest.select("page_id", "url"), "page_id").select("url", "symbol")
    returns = current_returns_of(spark, base, "daily_return").where("daily_return IS NOT NULL")
    return returns.join(broadcast_if_small(checkpointed(members)), "symbol").groupBy("url", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("daily_return").alias("index_return")
    )
