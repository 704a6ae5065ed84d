"""Ingestion jobs: quarantine, reports and stamped snapshots."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickprep.plans import feeds, listings
from tickprep.sources.storage import read_by_suffix


def test_daily_bars_quarantine_report_and_snapshot(spark, sf001, workdir):
    out = {}
    valid = feeds.ingest_daily_bars(spark, sf001, zone=workdir, snapshot_stamp="20260821-1152", outputs=out)
    assert out["snapshot"] == os.path.join(workdir, "daily_bars_20260821-1152.csv")
    saved = read_by_suffix(spark, out["snapshot"], valid.schema)
    assert saved.exceptAll(valid).count() == 0 and valid.exceptAll(saved).count() == 0
    q = out["quarantine"]
    assert q.where(F.col("broken_rule").isNull()).count() == 0
    assert set(r["broken_rule"] for r in q.select("broken_rule").distinct().collect()) <= {
        "positive_prices", "high_not_below_low", "volume_not_negative"
    }
    candidates = feeds.daily_bars(spark.read.parquet(f"{sf001}/feed_payloads.parquet"), spark.read.parquet(f"{sf001}/fallback_bars.parquet"))
    assert valid.count() + q.count() == candidates.count()
    checks = {(r["check"], r["column"]) for r in out["report"].collect()}
    assert ("non_empty", "") in checks and ("duplicate_rows", "") in checks and ("missing", "close") in checks
    per_symbol = valid.groupBy("symbol").agg(F.count_distinct("source").alias("n")).where("n > 1")
    assert per_symbol.count() == 0
    again = feeds.ingest_daily_bars(spark, sf001, zone=workdir, snapshot_stamp="20260821-1152")
    assert read_by_suffix(spark, out["snapshot"], valid.schema).count() == again.count()


def test_company_list_outputs(spark, sf001, workdir):
    out = {}
    valid = listings.ingest_company_list(spark, sf001, zone=workdir, snapshot_stamp="20260821-1200", min_rows=1, outputs=out)
    assert os.path.isdir(out["snapshot"])
    problems = {r["problem"] for r in out["quarantine"].select("problem").distinct().collect()}
    assert problems <= {"empty_symbol", "empty_security", "repeated_symbol"}
    counts = {r["url"]: r["rows"] for r in out["enough_rows"].collect()}
    assert sum(counts.values()) == valid.count()
    assert all(r["passed"] for r in out["enough_rows"].collect() if r["rows"] >= 1)
