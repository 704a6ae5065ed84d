"""Large CSV files are read by several tasks, whatever their quoted fields hold."""

from __future__ import annotations

import csv
import os

import numpy as np
import pytest

from tickprep.sources.csv_records import csv_records
from tickprep.sources.storage import read_by_suffix, read_csv


@pytest.fixture()
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that small files have many."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def written(path, rows, ending="\n"):
    with open(path, "w", newline="") as fh:
        csv.writer(fh, lineterminator=ending).writerows([("id", "note", "x"), *rows])


def made_up_rows(n):
    """Notes with line breaks, quotes and commas, some longer than several blocks."""
    rng = np.random.default_rng(6)
    parts = ["plain", "a,b", 'say "hi"', "\n", "\n\n", 'end"', "ü", '"', ""]
    notes = ["".join(parts[i] for i in rng.integers(len(parts), size=rng.integers(1, 6))) for _ in range(n)]
    notes[n // 2] = "long\n" * 400
    return [(str(i), note or "-", str(i / 4)) for i, note in enumerate(notes)]


def test_one_file_is_read_by_several_tasks(spark, workdir, small_blocks):
    rows = made_up_rows(500)
    os.makedirs(f"{workdir}/t.csv")
    written(f"{workdir}/t.csv/a.csv", rows)
    written(f"{workdir}/t.csv/b.csv", rows[:7], "\r\n")
    records = csv_records(spark, f"{workdir}/t.csv")
    assert records.rdd.getNumPartitions() > 20
    assert sorted(r.record for r in records.where("first").collect()) == ["id,note,x"] * 2
    found = read_by_suffix(spark, f"{workdir}/t.csv", "id string, note string, x string").collect()
    assert sorted(map(tuple, found)) == sorted(rows + rows[:7])
    typed = read_csv(spark, f"{workdir}/t.csv")
    assert typed.dtypes == [("id", "bigint"), ("note", "string"), ("x", "double")] and typed.count() == 507


def test_plain_lines_and_odd_files(spark, workdir):
    written(f"{workdir}/plain.csv", [("1", "a", "2"), ("2", "b", "")])
    assert csv_records(spark, f"{workdir}/plain.csv").count() == 3
    open(f"{workdir}/empty.csv", "w").close()
    assert csv_records(spark, f"{workdir}/empty.csv").count() == 0
    with open(f"{workdir}/open.csv", "w") as fh:
        fh.write('id\n"never closed\n2\n')
    with pytest.raises(ValueError, match="never closed in .*open.csv"):
        csv_records(spark, f"{workdir}/open.csv")
