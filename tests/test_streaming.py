"""Streams give the batch answer whatever the arrival order and batch split, and resume after a stop."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.compare import assert_same
from tickprep.plans.returns import CURRENT_RETURNS_TABLE_SQL
from tickprep.streaming import jobs


def _split_write(spark, base, name, folder, pieces):
    """Write a table as ``pieces`` separate files, split by a hash of each row, last piece first."""
    src = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    df = src.withColumn("_piece", F.pmod(F.xxhash64(*src.columns), F.lit(pieces)))
    paths = []
    for i in reversed(range(pieces)):
        path = os.path.join(folder, f"stage_{i}")
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(src_dirs, landing, name):
    os.makedirs(landing, exist_ok=True)
    for d in src_dirs:
        for n, f in enumerate(sorted(os.listdir(d))):
            if f.endswith(".parquet"):
                stage = os.path.basename(d)
                shutil.copyfile(os.path.join(d, f), os.path.join(landing, f"{name}-{stage}-{n:03d}.parquet"))


def test_current_returns_stream_in_pieces_with_restart(spark, sf0001, workdir):
    staged = _split_write(spark, sf0001, "return_series", workdir, 4)
    landing = os.path.join(workdir, "landing")
    target = os.path.join(workdir, "table")
    checkpoint = os.path.join(workdir, "checkpoint")
    _land(staged[:2], landing, "return_series")
    jobs.run_current_returns_stream(spark, landing, target, checkpoint, files_per_batch=1)
    first = jobs.read_current(spark, target, jobs.RETURN_KEYS, jobs.RETURN_VALUES).count()
    _land(staged[2:], landing, "return_series")
    jobs.run_current_returns_stream(spark, landing, target, checkpoint, files_per_batch=1)
    stored = jobs.read_current(spark, target, jobs.RETURN_KEYS, jobs.RETURN_VALUES)
    assert first <= stored.count()
    assert_same(stored, sf0001, CURRENT_RETURNS_TABLE_SQL)


def test_delivery_counts_and_payload_streams_in_pieces(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    _land(_split_write(spark, sf0001, "return_series", os.path.join(workdir, "a"), 3), landing, "return_series")
    _land(_split_write(spark, sf0001, "feed_payloads", os.path.join(workdir, "b"), 3), landing, "feed_payloads")
    counts = os.path.join(workdir, "counts")
    jobs.run_delivery_counts_stream(spark, landing, counts, os.path.join(workdir, "ck1"), files_per_batch=1)
    got = jobs.read_current(spark, counts, ["load_day"], ["deliveries", "late", "null_returns"])
    assert_same(got, sf0001, jobs.DAILY_DELIVERY_COUNTS_SQL)
    bars = os.path.join(workdir, "bars")
    jobs.run_payload_stream(spark, landing, bars, os.path.join(workdir, "ck2"), files_per_batch=1)
    from tickprep.plans.feeds import STREAM_INGEST_PAYLOADS_SQL

    stored = jobs.read_current(spark, bars, ["symbol", "date"], jobs.BAR_VALUES).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "payload_id"
    )
    assert_same(stored, sf0001, STREAM_INGEST_PAYLOADS_SQL)
