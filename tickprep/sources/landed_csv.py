"""Landed CSV files stored one text line per row.

Each file's line 0 is its header.  Lines are split by CSV rules with the
JVM's own CSV parser (``from_csv``: quoted fields may hold commas, a doubled
quote is one quote), and every data line is paired with its file's header
through a join on the file name, so columns are found by name, not by
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.functions import token_to_null

# Header rows (one per file) that may be broadcast: a few hundred bytes each.
MAX_BROADCAST_HEADERS = 200_000
_SPLIT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def split_csv_line(line: Column, width: int) -> Column:
    """The first ``width`` fields of one CSV line as an array of text."""
    options = _SPLIT_OPTIONS | {"maxColumns": str(width + 20480)}
    parsed = F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), options)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def landed_files(landed: DataFrame, kind: str) -> DataFrame:
    """Lines of the files whose name starts with ``<kind>_``."""
    return landed.where(F.col("file_name").startswith(f"{kind}_"))


def header_width(landed: DataFrame) -> int:
    """The most fields that a header may have: its commas and one."""
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    return (landed.where("line_no = 0").agg(F.max(commas)).first()[0] or 0) + 1


def records_by_header(landed: DataFrame, kind: str) -> DataFrame:
    """``(file_name, line_no, fields)`` per data line, ``fields`` mapping header name to raw text.

    The header table has one row per file.  It is counted and broadcast
    when it holds at most ``MAX_BROADCAST_HEADERS`` files, so the data lines
    never move and one very large file is not sent to a single reducer;
    beyond that a shuffle join on the file name is used, where adaptive
    execution splits a skewed file.
    """
    lines = landed_files(landed, kind)
    first = lines.where(F.col("line_no") == 0)
    # A header has no more fields than commas and one, so the widest file sets how many are read.
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    seen = first.agg(F.count(F.lit(1)).alias("files"), F.max(commas).alias("commas")).first()
    width = (seen["commas"] or 0) + 1
    headers = first.select("file_name", split_csv_line(F.col("line"), width).alias("_names"))
    data = lines.where(F.col("line_no") > 0).select("file_name", "line_no", split_csv_line(F.col("line"), width).alias("_vals"))
    small = seen["files"] <= MAX_BROADCAST_HEADERS
    joined = data.join(F.broadcast(headers) if small else headers, "file_name")
    n = F.size(F.filter(F.col("_names"), lambda x: x.isNotNull()))
    names = F.slice(F.col("_names"), 1, n)
    vals = F.slice(F.col("_vals"), 1, n)
    return joined.select("file_name", "line_no", F.map_from_arrays(names, vals).alias("fields"))


def field(fields: Column, name: str) -> Column:
    """The raw text of one named field."""
    return fields.getItem(name)


def field_any_case(fields: Column, names: tuple[str, ...]) -> Column:
    """The first field whose header, lower-cased, is one of ``names``."""
    lowered = F.transform_keys(fields, lambda k, v: F.lower(k))
    return F.coalesce(*[lowered.getItem(n) for n in names])


def missing_as_null(c: Column) -> Column:
    """Empty text and missing-value tokens become NULL."""
    return token_to_null(c)
