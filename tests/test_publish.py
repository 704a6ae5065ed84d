"""Tables appear as a whole or not at all, whatever stops their writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickprep.sources import files, storage
from tickprep.sources.storage import read_by_suffix, write_by_suffix, write_if_absent, write_snapshot


def failing(spark, rows=40):
    """Rows of which the last one stops the job, when others are written already."""
    stop = F.when(F.col("id") == rows - 1, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id"))
    return spark.range(0, rows, 1, 4).select(stop.cast("bigint").alias("id"))


def ids(spark, path):
    return sorted(r.id for r in read_by_suffix(spark, path, "id bigint").collect())


@pytest.mark.parametrize("suffix", [".csv", ".parquet"])
def test_stopped_snapshot_keeps_the_old_one(spark, workdir, suffix):
    path = write_snapshot(spark.range(3), workdir, "snap", "20240102-0304", suffix)
    with pytest.raises(Exception, match="stopped for the test"):
        write_snapshot(failing(spark), workdir, "snap", "20240102-0304", suffix)
    assert ids(spark, path) == [0, 1, 2] and os.listdir(workdir) == [os.path.basename(path)]
    write_snapshot(spark.range(5), workdir, "snap", "20240102-0304", suffix)
    assert ids(spark, path) == [0, 1, 2, 3, 4]


def test_a_replaced_copy_of_someone_else_is_kept(spark, workdir):
    path = f"{workdir}/table.parquet"
    spark.range(3).write.parquet(path)
    write_by_suffix(spark.range(4), path)
    kept = [n for n in os.listdir(workdir) if n.startswith(".table.parquet.replaced-")]
    assert len(kept) == 1 and spark.read.parquet(f"{workdir}/{kept[0]}").count() == 3
    write_by_suffix(spark.range(5), path)
    assert sorted(os.listdir(workdir)) == [kept[0], "table.parquet"] and ids(spark, path) == [0, 1, 2, 3, 4]


def test_table_can_replace_what_it_reads(spark, workdir):
    path = write_by_suffix(spark.range(4), f"{workdir}/table.parquet")
    write_by_suffix(spark.read.parquet(path).where("id > 1"), path)
    assert ids(spark, path) == [2, 3]


def test_swap_stopped_between_its_two_renames_is_finished(spark, workdir, monkeypatch):
    path = write_by_suffix(spark.range(2), f"{workdir}/table.parquet")
    moved = []

    def one_move(spark, source, target):
        if moved:
            raise KeyboardInterrupt
        moved.append(target)
        return real(spark, source, target)

    real = files.move
    monkeypatch.setattr(files, "move", one_move)
    with pytest.raises(KeyboardInterrupt):
        write_by_suffix(spark.range(6), path)
    monkeypatch.setattr(files, "move", real)
    assert not os.path.exists(path)
    assert ids(spark, path) == [0, 1, 2, 3, 4, 5]


def test_leftovers_of_a_stopped_job_do_not_block_the_next(spark, workdir):
    path = f"{workdir}/bars.parquet"
    os.makedirs(f"{path}/_temporary/0")
    assert write_if_absent(spark.range(3), path) is True
    assert write_if_absent(spark.range(9), path) is False
    assert ids(spark, path) == [0, 1, 2]
    with pytest.raises(Exception, match="stopped for the test"):
        write_if_absent(failing(spark), f"{workdir}/other.parquet")
    assert write_if_absent(spark.range(1), f"{workdir}/other.parquet") is True


def test_only_one_of_two_writers_gets_the_name(spark, workdir, monkeypatch):
    path, save = f"{workdir}/bars.parquet", storage._save

    def overtaken(df, target, fmt):
        save(df, target, fmt)
        if df.count() == 3:
            assert write_if_absent(spark.range(7), path) is True

    monkeypatch.setattr(storage, "_save", overtaken)
    assert write_if_absent(spark.range(3), path) is False
    assert ids(spark, path) == list(range(7)) and os.listdir(workdir) == ["bars.parquet"]
