"""Landed CSV files with types: inferred from all values of a file, or demanded, so that bad text stops the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions import token_to_null, wall_clock_timestamp
from tickprep.operators.keys import latest_per_key
from tickprep.plans.landed import DATE_HEADER_NAMES
from tickprep.plans.tables import table
from tickprep.session import fresh_dir
from tickprep.sources.landed_csv import field_any_case, header_width, records_by_header, split_csv_line
from tickprep.sources.storage import read_by_suffix, write_by_suffix

# A leading zero that a number doesn't need marks an identifier, such as a zip code.
WHOLE = r"^[+-]?(0|[1-9]\d*)$"
NUMBER = r"^[+-]?((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
DAY = r"^(\d{4}-\d{2}-\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?\s*(Z|[+-]\d{2}:?\d{2})?)?$"


def day_of(text: Column) -> Column:
    """The day that ``text`` starts with, as written; NULL unless it is a real day with at most a time and an offset."""
    return F.when(text.rlike(DAY), F.left(text, F.lit(10)).try_cast("date"))


def _demanded(value: Column, text: Column, column: str) -> Column:
    """``value``, or an error that names file, line and column when it is NULL."""
    place = F.format_string("%s line %d: cannot read %s '%s'", "file_name", "line_no", F.lit(column), F.coalesce(text, F.lit("")))
    return F.coalesce(value, F.raise_error(place).cast(value_type(column)))


def value_type(column: str) -> str:
    return {"date": "date", "price": "double", "volume": "bigint"}[column]


def strict_prices(landed: DataFrame) -> DataFrame:
    """Every line of the landed price files, typed; reading a date or number that isn't one is an error.

    An empty price or volume, or a missing-value token, is NULL.  A number may
    have leading zeros here, as its column says that it is one.
    """
    fields = F.col("fields")
    texts = records_by_header(landed, "prices").select(
        "file_name", "line_no", field_any_case(fields, ("ticker",)).alias("ticker"), field_any_case(fields, DATE_HEADER_NAMES).alias("day"),
        *[token_to_null(field_any_case(fields, (c,))).alias(c) for c in ("price", "volume")],
    )
    price = F.when(F.col("price").rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), F.col("price").try_cast("double"))
    volume = F.when(F.col("volume").rlike(r"^[+-]?\d+$"), F.col("volume").try_cast("bigint"))
    return texts.select(
        "file_name", "line_no", "ticker", _demanded(day_of(F.col("day")), F.col("day"), "date").alias("date"),
        *[F.when(F.col(c).isNotNull(), _demanded(v, F.col(c), c)).alias(c) for c, v in (("price", price), ("volume", volume))],
    )


def ingest_landed_prices(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store one price history from all landed price files and return it: per ticker and day the row of the latest file.

    One unreadable value stops the job with its file, line and column, and what
    was stored at ``target`` before stays.
    """
    rows = strict_prices(table(spark, base, "landed_csv")).withColumn("stamp", F.regexp_extract("file_name", r"^prices_(\d{8}-\d{4})_", 1))
    latest = latest_per_key(rows, ["ticker", "date"], ["stamp", "file_name", "line_no"], ["price", "volume"])
    path = write_by_suffix(latest, target or f"{fresh_dir(spark, 'prices')}/price_history.parquet")
    return read_by_suffix(spark, path, latest.schema)


INGEST_LANDED_PRICES_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts FROM landed_csv WHERE starts_with(file_name, 'prices_') AND line_no > 0
)
SELECT parts[2] AS ticker, CAST(parts[1][1:10] AS DATE) AS date,
  CASE WHEN parts[3] NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN CAST(parts[3] AS DOUBLE) END AS price,
  CASE WHEN parts[4] NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN CAST(parts[4] AS BIGINT) END AS volume
FROM f
QUALIFY row_number() OVER (PARTITION BY 1, parts[2], parts[1][1:10]
  ORDER BY regexp_extract(file_name, '^prices_(\d{8}-\d{4})_', 1) DESC, file_name DESC, line_no DESC) = 1"""


def file_schemas(landed: DataFrame) -> DataFrame:
    """(file_name, column_number, column_name, data_type, missing) of every landed CSV file, from all its values.

    Only counts per file and column are shuffled.
    """
    width = header_width(landed)
    columns = landed.where("line_no = 0").select("file_name", F.posexplode(split_csv_line(F.col("line"), width)).alias("at", "column_name"))
    fields = landed.where("line_no > 0").select("file_name", F.posexplode(split_csv_line(F.col("line"), width)).alias("at", "text"))
    text = token_to_null(F.col("text"))
    seen = fields.groupBy("file_name", "at").agg(
        F.count_if(text.isNull()).alias("missing"), F.count(text).alias("filled"),
        F.count_if(text.rlike(WHOLE) & text.try_cast("bigint").isNotNull()).alias("whole"),
        F.count_if(text.rlike(NUMBER)).alias("number"), F.count(day_of(text)).alias("day"),
    )
    all_are = lambda kind: F.coalesce(F.col(kind) == F.col("filled"), F.lit(True))
    dated = F.lower("column_name").isin(*DATE_HEADER_NAMES)
    kind = (
        F.when(dated, F.when(all_are("day"), "timestamp_ntz").otherwise("string"))
        .when(F.coalesce("filled", F.lit(0)) == 0, "double").when(all_are("whole"), "bigint").when(all_are("number"), "double").otherwise("string")
    )
    return columns.where("column_name IS NOT NULL").join(seen, ["file_name", "at"], "left").select(
        "file_name", (F.col("at") + 1).alias("column_number"), "column_name", kind.alias("data_type"), F.coalesce("missing", F.lit(0)).alias("missing")
    )


def landed_file_schemas(spark: SparkSession, base: str) -> DataFrame:
    """The column types that fit each landed CSV file."""
    return file_schemas(table(spark, base, "landed_csv"))


def load_landed_file(landed: DataFrame, file_name: str) -> DataFrame:
    """One landed CSV file as a table, with the types that fit it; missing values are NULL."""
    own = landed.where(F.col("file_name") == file_name)
    columns = file_schemas(own).orderBy("column_number").collect()  # one row per column of one file
    if not columns:
        raise FileNotFoundError(file_name)
    fields = own.where("line_no > 0").select(split_csv_line(F.col("line"), len(columns)).alias("f"))

    def typed(c) -> Column:
        text = token_to_null(F.col("f")[c.column_number - 1])
        return wall_clock_timestamp(text) if c.data_type == "timestamp_ntz" else text.cast(c.data_type)

    return fields.select(*[typed(c).alias(c.column_name) for c in columns])


LANDED_FILE_SCHEMAS_SQL = r"""
WITH parts AS (
  SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),') AS raw FROM landed_csv
), f AS (
  SELECT file_name, line_no, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-3], '""', '"') ELSE x[1:-2] END) AS v FROM parts
), h AS (
  SELECT file_name, unnest(v) AS column_name, unnest(range(1, len(v) + 1)) AS n FROM f WHERE line_no = 0
), c AS (
  SELECT h.file_name, h.n, h.column_name, CASE WHEN f.v[h.n] NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN f.v[h.n] END AS x, f.line_no
  FROM h LEFT JOIN f ON f.file_name = h.file_name AND f.line_no > 0
), s AS (
  SELECT file_name, n, column_name, count(line_no) - count(x) AS missing, count(x) AS filled,
    count_if(regexp_matches(x, '^[+-]?(0|[1-9]\d*)$') AND TRY_CAST(x AS BIGINT) IS NOT NULL) AS whole,
    count_if(regexp_matches(x, '^[+-]?((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) AS number,
    count_if(regexp_matches(x, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}.*)?$') AND TRY_CAST(x[1:10] AS DATE) IS NOT NULL) AS day
  FROM c GROUP BY ALL
)
SELECT file_name, CAST(n AS INTEGER) AS column_number, column_name,
  CASE WHEN lower(column_name) IN ('date', 'datetime', 'timestamp') THEN CASE WHEN day = filled THEN 'timestamp_ntz' ELSE 'string' END
    WHEN filled = 0 THEN 'double' WHEN whole = filled THEN 'bigint' WHEN number = filled THEN 'double' ELSE 'string' END AS data_type,
  CAST(missing AS BIGINT) AS missing
FROM s"""
