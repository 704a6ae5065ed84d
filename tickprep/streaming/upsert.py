"""Merging a batch of new versions into a stored Parquet table, latest version per key.

The stored table is partitioned by a column derived from the key (for
daily data, the month of the date), so a batch rewrites only the partitions
it touches: a day's deliveries, even weeks late, touch two or three months.
Those partitions are read, unioned with the batch and reduced to the latest
version per key.  The result is stored beside the old partitions and takes
their place in one step (``sources.versions``), so a job that is stopped at any
moment leaves the table as it was.  Reapplying a batch gives the same table, so
a retried micro-batch or a rerun load cannot double rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tickprep.operators.keys import latest_per_key
from tickprep.sources.versions import read_partitions, replace_partitions

PARTITION_COL = "_part"


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    partition: Column,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the whole stored table.

    ``order`` decides which version of a key wins (largest first, NULL
    lowest); ``values`` are the stored non-key columns.  ``partition`` is
    an expression over the keys that names the stored partition of a row.
    """
    keys, order, values = list(keys), list(order), list(values)
    merged = latest_per_key(batch, keys, order, values).withColumn(PARTITION_COL, partition.cast("string"))
    version, stored = read_partitions(spark, path)
    if stored is not None:
        touched = merged.select(PARTITION_COL).distinct()
        # A semi join on the partition column lets Spark prune untouched partitions at run time.
        old = stored.join(touched, PARTITION_COL, "left_semi").select(*keys, *values, PARTITION_COL)
        merged = latest_per_key(merged.unionByName(old), keys + [PARTITION_COL], order, values)
    # Range-partition by (partition, key) so each task writes a contiguous run of partitions:
    # files grow with tasks plus partitions, not tasks times partitions, and a large
    # partition is still split over several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_partitions(merged.repartitionByRange(n, PARTITION_COL, *keys), path, PARTITION_COL, version)
    return read_current(spark, path, keys, values)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The stored table without its partition column."""
    _, stored = read_partitions(spark, path)
    if stored is None:
        raise FileNotFoundError(path)
    return stored.select(*keys, *values)
