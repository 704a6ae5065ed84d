"""Saving and loading tables by path suffix, stamped snapshots and write-once targets.

A "file" here is a directory of part files, as Spark writes it; the suffix
stays on the directory name.  CSV is written with a header, quotes doubled,
white space kept and timestamps to the microsecond, so a CSV round trip
returns the same values when the reader is given the schema.  A missing
value is written as ``\\N``, which keeps it apart from an empty text, and
quoted fields may hold line breaks.  A large file is read by many tasks all
the same (``csv_records``).
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickprep.sources.csv_records import csv_records
from tickprep.sources.files import finish_swap, path_exists, publish

CSV_SUFFIXES = (".csv",)
PARQUET_SUFFIXES = (".parquet", ".pq", ".parq")

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def detect_format(path: str) -> str:
    """``csv`` or ``parquet`` from the path suffix, in any case; anything else is a ``ValueError``."""
    lower = path.rstrip("/").lower()
    if lower.endswith(CSV_SUFFIXES):
        return "csv"
    if lower.endswith(PARQUET_SUFFIXES):
        return "parquet"
    raise ValueError(f"unsupported file suffix: {path}")


def _save(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        df.write.options(**CSV_OPTIONS).csv(path)
    else:
        df.write.parquet(path)


def write_by_suffix(df: DataFrame, path: str) -> str:
    """Save ``df`` in the format its path names, replacing what is there; returns the path.

    The new table appears as a whole or not at all: see ``files.publish``.
    ``df`` may read the table it replaces.
    """
    fmt = detect_format(path)
    publish(df.sparkSession, path, lambda target: _save(df, target, fmt))
    return path


def read_by_suffix(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Load the table at ``path`` in the format its suffix names.

    An absent input raises ``FileNotFoundError`` before the suffix is
    checked.  CSV is read with the given schema; without one every column
    is text, so leading zeros and spaces survive.
    """
    finish_swap(spark, path)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    fmt = detect_format(path)
    if fmt == "csv":
        return _parsed_csv(spark, path, schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def _parsed_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The records of CSV files as columns, with the given schema or all as text under the names of a header."""
    records = csv_records(spark, path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None:
        header = records.where("first").select("record").first()
        names = next(csv.reader([header["record"].removeprefix("\ufeff")], doublequote=True)) if header else []
        schema = StructType([StructField(name or f"_c{i}", StringType()) for i, name in enumerate(names)])
    fields = F.from_csv("record", schema.toDDL(), {k: v for k, v in CSV_OPTIONS.items() if k != "header"})
    return records.where("not first").select(fields.alias("fields")).select("fields.*")


def snapshot_path(zone: str, prefix: str, stamp: str, suffix: str) -> str:
    """``<zone>/<prefix>_<stamp><suffix>``, the name one snapshot gets."""
    return f"{zone.rstrip('/')}/{prefix}_{stamp}{suffix}"


def write_snapshot(df: DataFrame, zone: str, prefix: str, stamp: str, suffix: str = ".csv") -> str:
    """Save a stamped snapshot, replacing one with the same stamp; returns its path.

    A job stopped half way leaves the old snapshot as it was, and running it
    again with the same stamp replaces it.
    """
    return write_by_suffix(df, snapshot_path(zone, prefix, stamp, suffix))


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write only when no complete table is at ``path``; returns whether this call wrote.

    What a stopped job left there, a folder without ``_SUCCESS``, does not
    count.  Of several jobs that start at the same time one writes.
    """
    return publish(df.sparkSession, path, lambda target: _save(df, target, fmt), replace=False)


DATE_COLUMN_NAMES = ("date", "datetime", "timestamp")


def read_csv(
    spark: SparkSession,
    path: str,
    parse_dates: tuple[str, ...] | list[str] = (),
    dtypes: dict[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file with a header, inferring each column's type in one pass.

    Every column is read as text, and empty text and the missing-value
    tokens (``NA``, ``N/A``, ``null``, ``NaN``, ``nan``) become NULL.  One
    aggregate then counts, per column, the values that cast to bigint, to
    double and to boolean; a column takes the first of those types that all
    its values fit, else it stays text.  ``dtypes`` forces a type (a zip
    code stays ``string`` and keeps its zeros), and ``parse_dates`` columns
    become zone-less timestamps (unreadable text becomes NULL).
    """
    from tickprep.functions import token_to_null, wall_clock_timestamp

    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    dtypes = dict(dtypes or {})
    raw = _parsed_csv(spark, path)
    missing = [c for c in list(dtypes) + list(parse_dates) if c not in raw.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    text = raw.select(*[token_to_null(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    guess = [c for c in text.columns if c not in dtypes and c not in parse_dates]
    chosen: dict[str, str] = {}
    if guess:
        aggs = []
        for i, c in enumerate(guess):
            v = F.col(f"`{c}`")
            aggs += [
                F.count(v).alias(f"n{i}"),
                F.count(v.try_cast("bigint")).alias(f"l{i}"),
                F.count(v.try_cast("double")).alias(f"d{i}"),
                F.count_if(F.lower(F.trim(v)).isin("true", "false")).alias(f"b{i}"),
            ]
        # One row of counts, a handful of numbers per column.
        row = text.agg(*aggs).first()
        for i, c in enumerate(guess):
            n = row[f"n{i}"]
            if n and row[f"l{i}"] == n:
                chosen[c] = "bigint"
            elif n and row[f"d{i}"] == n:
                chosen[c] = "double"
            elif n and row[f"b{i}"] == n:
                chosen[c] = "boolean"
            else:
                chosen[c] = "string"
    out = []
    for c in text.columns:
        v = F.col(f"`{c}`")
        if c in parse_dates:
            out.append(wall_clock_timestamp(v).alias(c))
        elif c in dtypes:
            out.append(v.cast(dtypes[c]).alias(c))
        elif chosen[c] == "boolean":
            out.append((F.lower(F.trim(v)) == "true").alias(c))
        else:
            out.append(v.cast(chosen[c]).alias(c))
    return text.select(*out)


def read_csv_auto_dates(spark: SparkSession, path: str, dtypes: dict[str, str] | None = None) -> DataFrame:
    """``read_csv`` where every column named date, datetime or timestamp (any case) is parsed as a timestamp."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    header = _parsed_csv(spark, path).columns
    dates = [c for c in header if c.lower() in DATE_COLUMN_NAMES]
    return read_csv(spark, path, parse_dates=dates, dtypes=dtypes)
