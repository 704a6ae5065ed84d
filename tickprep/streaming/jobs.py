"""Structured Streaming jobs over landed tables.

Each job reads a folder of landed files as a stream, and each micro-batch
is merged into a stored table with ``upsert_latest``: the newest version of
each key wins whatever the arrival order or batch split, and reapplying a
batch after a failure changes nothing.  The checkpoint location records
which files have been read, so a restarted query resumes where it stopped
without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.plans.tables import current_from_deliveries
from tickprep.session import fresh_dir
from tickprep.sources.feeds import explode_series
from tickprep.sources.files import is_folder
from tickprep.streaming.upsert import read_current, upsert_latest

RETURN_SERIES_SCHEMA = (
    "symbol string, trade_date date, daily_return double, daily_return_2 double, loaded_at timestamp_ntz"
)
FEED_PAYLOADS_SCHEMA = "payload_id bigint, symbol string, requested_at timestamp_ntz, http_status int, body string"

RETURN_KEYS = ["symbol", "trade_date"]
RETURN_VALUES = ["daily_return", "daily_return_2", "loaded_at"]
BAR_VALUES = ["open", "high", "low", "close", "volume", "payload_id", "requested_at"]
COUNT_VALUES = ["deliveries", "late", "null_returns", "_batch"]


def landed_stream(spark: SparkSession, folder: str, schema: str, name: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, or with ``name`` of that table in it.

    A table is a folder ``<name>.parquet`` of part files, as a cluster writes
    it, or single files whose names start with ``name``.
    """
    reader = spark.readStream.schema(schema)
    own = f"{folder.rstrip('/')}/{name}.parquet"
    if name and is_folder(spark, own):
        folder = own
    elif name:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, handle, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def merge_current_returns(batch: DataFrame, target: str) -> DataFrame:
    """Merge one batch of return deliveries into the stored current table."""
    return upsert_latest(
        batch.sparkSession,
        target,
        current_from_deliveries(batch),
        keys=RETURN_KEYS,
        order=["loaded_at", "daily_return", "daily_return_2"],
        values=RETURN_VALUES,
        partition=F.date_format("trade_date", "yyyy-MM"),
    )


def run_current_returns_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, name: str | None = "return_series",
    files_per_batch: int | None = None, once: bool = True,
):
    """Keep the current return per (symbol, trade_date) stored at ``target`` as deliveries land.

    There is no watermark: a delivery weeks late still replaces the stored
    version when it is newer.  The stored table is the state, so the
    stream itself holds none.
    """
    stream = landed_stream(spark, folder, RETURN_SERIES_SCHEMA, name, files_per_batch)
    return _run(stream, lambda batch, _id: merge_current_returns(batch, target), checkpoint, once)


def stream_current_returns(spark: SparkSession, base: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the current-returns stream over the landed ``return_series`` files and return the stored table."""
    run = fresh_dir(spark, "stream_current_returns")
    target = target or f"{run}/table"
    run_current_returns_stream(spark, base, target, checkpoint or f"{run}/checkpoint")
    return read_current(spark, target, RETURN_KEYS, RETURN_VALUES)


def delivery_counts(stream: DataFrame) -> DataFrame:
    """Running counts per load day: deliveries, late ones and ones without a first return."""
    day = F.to_date("loaded_at")
    late = F.col("loaded_at") >= F.date_add(F.col("trade_date"), 1).cast("timestamp_ntz")
    missing = F.col("daily_return").isNull() | F.isnan("daily_return")
    return stream.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(late).cast("long").alias("late"),
        F.count_if(missing).cast("long").alias("null_returns"),
    )


def run_delivery_counts_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, name: str | None = "return_series",
    files_per_batch: int | None = None, once: bool = True,
):
    """Count deliveries per load day as they land, storing the latest totals at ``target``.

    The streaming aggregate keeps one running total per calendar day in its
    state store (a few hundred rows a year) and emits the days a batch
    changed; each emission replaces the stored total for that day.
    """
    counts = delivery_counts(landed_stream(spark, folder, RETURN_SERIES_SCHEMA, name, files_per_batch))

    def handle(batch: DataFrame, batch_id: int):
        upsert_latest(
            batch.sparkSession,
            target,
            batch.withColumn("_batch", F.lit(batch_id)),
            keys=["load_day"],
            order=["_batch"],
            values=COUNT_VALUES,
            partition=F.year("load_day"),
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def stream_daily_delivery_counts(spark: SparkSession, base: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the delivery-count stream over the landed ``return_series`` files and return the stored counts."""
    run = fresh_dir(spark, "stream_delivery_counts")
    target = target or f"{run}/table"
    run_delivery_counts_stream(spark, base, target, checkpoint or f"{run}/checkpoint")
    return read_current(spark, target, ["load_day"], ["deliveries", "late", "null_returns"])


def merge_payload_bars(batch: DataFrame, target: str) -> DataFrame:
    """Merge the series of one batch of feed replies into the stored bar table."""
    rows = explode_series(batch)
    return upsert_latest(
        batch.sparkSession,
        target,
        rows,
        keys=["symbol", "date"],
        order=["requested_at", "payload_id"],
        values=BAR_VALUES,
        partition=F.date_format("date", "yyyy-MM"),
    )


def run_payload_stream(
    spark: SparkSession, folder: str, target: str, checkpoint: str, name: str | None = "feed_payloads",
    files_per_batch: int | None = None, once: bool = True,
):
    """Ingest feed replies as they land into an upserted table of daily bars at ``target``."""
    stream = landed_stream(spark, folder, FEED_PAYLOADS_SCHEMA, name, files_per_batch)
    return _run(stream, lambda batch, _id: merge_payload_bars(batch, target), checkpoint, once)


def stream_ingest_payloads(spark: SparkSession, base: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the feed-reply stream over the landed ``feed_payloads`` files and return the stored bars."""
    run = fresh_dir(spark, "stream_payloads")
    target = target or f"{run}/table"
    run_payload_stream(spark, base, target, checkpoint or f"{run}/checkpoint")
    stored = read_current(spark, target, ["symbol", "date"], BAR_VALUES)
    return stored.select("symbol", "date", "open", "high", "low", "close", "volume", "payload_id")


DAILY_DELIVERY_COUNTS_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS deliveries,
  CAST(count_if(loaded_at >= CAST(trade_date + INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT) AS late,
  CAST(count_if(daily_return IS NULL OR isnan(daily_return)) AS BIGINT) AS null_returns
FROM return_series GROUP BY 1"""
