"""Upserts that are stopped or overtaken lose no stored row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickprep.sources import versions
from tickprep.streaming.upsert import read_current, upsert_latest

SCHEMA = "k string, day date, x double, at int"


def upsert(spark, path, rows):
    batch = spark.createDataFrame([(k, dt.date(2024, m, 1), x, at) for k, m, x, at in rows], SCHEMA)
    return upsert_latest(spark, path, batch, ["k", "day"], ["at"], ["x", "at"], F.date_format("day", "yyyy-MM"))


def stored(spark, path):
    return {(r.k, r.day.month): r.x for r in read_current(spark, path, ["k", "day"], ["x", "at"]).collect()}


FIRST = [("a", 1, 1.0, 1), ("b", 1, 2.0, 1), ("a", 2, 3.0, 1), ("c", 3, 4.0, 1)]
FIRST_STORED = {("a", 1): 1.0, ("b", 1): 2.0, ("a", 2): 3.0, ("c", 3): 4.0}


@pytest.mark.parametrize("step", ["write_text", "move"])
def test_upsert_stopped_before_the_new_months_are_current(spark, workdir, monkeypatch, step):
    path = f"{workdir}/table"
    upsert(spark, path, FIRST)
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, step, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upsert(spark, path, [("a", 1, 9.0, 2), ("d", 2, 8.0, 2)])
    assert stored(spark, path) == FIRST_STORED
    upsert(spark, path, [("a", 1, 9.0, 2), ("d", 2, 8.0, 2), ("b", 1, 0.0, 0)])
    assert stored(spark, path) == FIRST_STORED | {("a", 1): 9.0, ("d", 2): 8.0}
    assert len(versions.unused_partitions(spark, path)) == 4  # two months replaced, two of the stopped write
    assert len(versions.unused_partitions(spark, path, keep=2)) == 2


def test_upsert_whose_rows_fail_changes_nothing(spark, workdir):
    path = f"{workdir}/table"
    upsert(spark, path, FIRST)
    bad = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5.0, 7)], SCHEMA).withColumn("x", F.raise_error(F.lit("stopped for the test")).cast("double"))
    with pytest.raises(Exception, match="stopped for the test"):
        upsert_latest(spark, path, bad, ["k", "day"], ["at"], ["x", "at"], F.date_format("day", "yyyy-MM"))
    assert stored(spark, path) == FIRST_STORED


def test_overtaken_upsert_asks_for_a_new_try(spark, workdir):
    path = f"{workdir}/table"
    upsert(spark, path, FIRST)
    version, table = versions.read_partitions(spark, path)
    upsert(spark, path, [("e", 1, 6.0, 1)])
    with pytest.raises(RuntimeError, match="run this one again"):
        versions.replace_partitions(table.where("k = 'a'"), path, "_part", version)
    assert stored(spark, path) == FIRST_STORED | {("e", 1): 6.0}


def test_table_without_rows(spark, workdir):
    path = f"{workdir}/table"
    with pytest.raises(FileNotFoundError):
        read_current(spark, path, ["k"], ["x"])
    assert upsert(spark, path, []).collect() == []
    upsert(spark, path, FIRST[:1])
    assert stored(spark, path) == {("a", 1): 1.0}
