"""A stored Parquet table whose partitions are replaced together, in one step.

Each write puts its partitions into a folder of its own,
``<table>/version=<n>-<id>/<column>=<value>/``, and then adds a pointer,
``<table>/_pointers/<n>``, a small file that says in which version each
partition is current.  Readers follow the newest pointer.  A write that stops
before its pointer is there changes nothing, and no stored partition is ever
changed or removed, so a reader that has begun can go on.

Partitions that no pointer in use names take up space until whoever looks
after the table removes them; ``unused_partitions`` lists them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickprep.sources.files import move, names_in, read_text, write_text

_POINTERS = "_pointers"


def _newest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number of the newest pointer, 0 without any, and what it says."""
    numbers = [int(n) for n in names_in(spark, f"{path}/{_POINTERS}") if n.isdigit()]
    if not numbers:
        return 0, {"partitions": {}}
    return max(numbers), json.loads(read_text(spark, f"{path}/{_POINTERS}/{max(numbers):012d}"))


def read_partitions(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The current table and the number of its version; (0, None) when nothing is stored yet."""
    path = path.rstrip("/")
    number, pointer = _newest(spark, path)
    if not number:
        return 0, None
    schema = StructType.fromJson(pointer["schema"])
    folders = [f"{path}/{version}/{name}" for name, version in sorted(pointer["partitions"].items())]
    if not folders:
        return number, spark.createDataFrame([], schema)
    return number, spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def replace_partitions(df: DataFrame, path: str, column: str, after: int) -> int:
    """Store the partitions by ``column`` that ``df`` has rows of, instead of those of the same value; returns the version's number.

    ``after`` is the version that ``df`` was computed from.  If another one
    has come since, nothing changes and a ``RuntimeError`` asks for a new try.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version = f"version={after + 1:012d}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(column).parquet(f"{path}/{version}")
    written = {n: version for n in names_in(spark, f"{path}/{version}") if n.startswith(f"{column}=")}
    number, pointer = _newest(spark, path)
    text = json.dumps({"schema": df.schema.jsonValue(), "partitions": pointer["partitions"] | written})
    draft = f"{path}/{_POINTERS}/.{version}"
    write_text(spark, draft, text)
    if number != after or not move(spark, draft, f"{path}/{_POINTERS}/{after + 1:012d}"):
        raise RuntimeError(f"another write to {path} finished first; run this one again")
    return after + 1


def unused_partitions(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of partitions that none of the newest ``keep`` pointers names, and of writes that were stopped."""
    path = path.rstrip("/")
    pointers = [n for n in names_in(spark, f"{path}/{_POINTERS}") if n.isdigit()][-keep:]
    used = {f"{path}/{v}/{p}" for n in pointers for p, v in json.loads(read_text(spark, f"{path}/{_POINTERS}/{n}"))["partitions"].items()}
    stored = [f"{path}/{v}/{p}" for v in names_in(spark, path) if v.startswith("version=") for p in names_in(spark, f"{path}/{v}") if "=" in p]
    return [p for p in stored if p not in used]
