"""Cases at the edge of what the jobs accept: constant responses, wide CSV files, folder tables, invalid JSON."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tickprep.plans.feeds import ingest_daily_bars
from tickprep.plans.profiles import scale_fit_on_history
from tickprep.sources.feeds import classify_replies, explode_series
from tickprep.sources.landed_csv import records_by_header
from tickprep.streaming import jobs


def test_a_wide_landed_file_keeps_all_fields(spark):
    lines = [("wide_1", 0, ",".join(f"c{i}" for i in range(40))), ("wide_1", 1, ",".join(map(str, range(40)))), ("wide_2", 0, "a"), ("wide_2", 1, "7")]
    found = records_by_header(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), "wide").collect()
    fields = {r.file_name: r.fields for r in found}
    assert fields == {"wide_1": {f"c{i}": str(i) for i in range(40)}, "wide_2": {"a": "7"}}


def test_streams_read_a_table_that_is_a_folder(spark, sf0001, workdir):
    wanted = jobs.stream_current_returns(spark, sf0001)
    spark.read.parquet(f"{sf0001}/return_series.parquet").repartition(3).write.parquet(os.path.join(workdir, "return_series.parquet"))
    target, checkpoint = os.path.join(workdir, "out"), os.path.join(workdir, "state")
    for _ in range(2):  # the second run resumes where the first one ended
        found = jobs.stream_current_returns(spark, workdir, target, checkpoint)
        assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()


def test_only_a_single_valid_object_is_a_reply(spark):
    # Made-up replies; all but the first are broken in one way.
    day = '{"2024-01-02": {"1. open": "1"}}'
    good = '{"Time Series (Daily)": ' + day + "}"
    bodies = [good, good.replace('"', "'"), good + " and more", good + "," + good, '{"Time Series (Daily)": "text"}', good[:-1]]
    df = spark.createDataFrame([(i, "A", b) for i, b in enumerate(bodies)], "payload_id bigint, symbol string, body string")
    df = df.withColumn("requested_at", F.lit(dt.datetime(2024, 1, 3)))
    kinds = {r.payload_id: r.kind for r in classify_replies(df).collect()}
    assert kinds == {0: "series", 1: "malformed", 2: "malformed", 3: "malformed", 4: "other", 5: "malformed"}
    assert [r.payload_id for r in explode_series(df).collect()] == [0]


def test_the_history_cutoff_does_not_move_with_the_time_zone(spark, sf0001):
    found = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted((r.record_id, r.age, r.income) for r in scale_fit_on_history(spark, sf0001, "2026-01-01 00:00:00").collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_an_ingest_leaves_everything_on_disk_and_a_repeat_replaces_it(spark, sf0001, workdir):
    for _ in range(2):
        rows = ingest_daily_bars(spark, sf0001, zone=workdir, snapshot_stamp="20240102-0304").count()
    assert sorted(os.listdir(workdir)) == [f"daily_bars{x}_20240102-0304.csv" for x in ("", "_quarantine", "_report")]
    assert spark.read.csv(f"{workdir}/daily_bars_20240102-0304.csv", header=True).count() == rows
