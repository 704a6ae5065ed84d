"""The records of CSV files of any size, read in parallel even where quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a block of a file
starts inside quotes depends on everything before it.  So the quotes of each
block are counted first; the sum over the blocks before it, odd or even, tells
how a block starts.  Then every block is cut into records on its own, and the
few records that go on into the next block are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickprep.session import checkpointed

# Blocks whose state may be sent to every task: one short row each, 128 TB of text at Spark's usual block size.
BLOCK_BROADCAST_ROWS = 1_000_000

_PIECES = "file string, start bigint, first boolean, part int, record string"
_WHOLE, _TAIL, _MIDDLE, _HEAD = range(4)  # a piece of a record by what it lacks, in the order of pieces within a block


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and pieces of records from lines that come in file order, block by block."""
    block, inside, continued, held, first = None, False, False, [], False

    def left_over() -> Iterator[pa.RecordBatch]:
        if held:
            text = pa.array(["\n".join(held)])
            part = (_MIDDLE if inside else _TAIL) if continued else (_HEAD if inside else _WHOLE)
            yield _pieces(block, text, part, first)

    for batch in batches:
        starts, files = batch.column("start").to_numpy(), batch.column("file").dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1 if batch.num_rows else []
        for lo, hi in zip([0, *changes], [*changes, batch.num_rows]):
            if lo == hi:
                continue
            rows = batch.slice(lo, hi - lo)
            here = rows.column("file")[0].as_py(), int(starts[lo])
            if here != block:
                yield from left_over()
                block, inside, held = here, rows.column("open")[0].as_py(), []
                continued, first = inside, block[1] == 0
            lines = rows.column("value")
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside
            begins = np.flatnonzero(np.concatenate(([inside], quotes[:-1] % 2)) == 0)
            cut = int(begins[0]) if len(begins) else len(lines)
            held += lines.slice(0, cut).to_pylist()
            inside = bool(quotes[-1] % 2)
            if not len(begins):
                continue
            if held:  # its last line closed the quote
                yield _pieces(block, pa.array(["\n".join(held)]), _TAIL if continued else _WHOLE, first)
                held, first = [], False
            continued = False
            ends = np.append(begins[1:], len(lines))
            if inside:
                held, begins, ends = lines.slice(int(begins[-1])).to_pylist(), begins[:-1], ends[:-1]
            if len(begins):
                offsets = pa.array(np.append(begins, ends[-1]).astype(np.int32))
                whole = lines.slice(int(begins[0]), int(ends[-1] - begins[0]))
                offsets = pc.subtract(offsets, int(begins[0])).cast(pa.int32())
                yield _pieces(block, pc.binary_join(pa.ListArray.from_arrays(offsets, whole), "\n"), _WHOLE, first)
                first = False
    yield from left_over()


def _pieces(block: tuple[str, int], records: pa.Array, part: int, first: bool) -> pa.RecordBatch:
    n = len(records)
    at_top = np.zeros(n, bool)
    at_top[0] = first
    return pa.RecordBatch.from_arrays(
        [pa.repeat(block[0], n), pa.repeat(pa.scalar(block[1], pa.int64()), n), pa.array(at_top), pa.repeat(pa.scalar(part, pa.int32()), n), records.cast(pa.string())],
        names=["file", "start", "first", "part", "record"],
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, first, record): every record of the CSV file or folder at ``path`` as text.

    ``first`` marks the first record of each file, its header.  Records end at
    a line feed, with or without a carriage return before it.  A quote may only
    stand in a quoted field, and is doubled there; a file with a quote that is
    never closed is a ``ValueError``.  Empty lines are no records.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd"))
    so_far = Window.partitionBy("file").orderBy("start")
    blocks = checkpointed(
        counted.withColumn("after", F.sum("odd").over(so_far) % 2 == 1)
        .withColumn("open", (F.sum("odd").over(so_far) - F.col("odd")) % 2 == 1)
        .withColumn("last", F.lead("start").over(so_far).isNull())
    )
    found = blocks.agg(F.count("*").alias("n"), F.max(F.when(F.col("last") & F.col("after"), F.col("file"))).alias("unclosed"), F.max("after").alias("any")).first()
    if found["unclosed"]:
        raise ValueError(f"a quote is never closed in {found['unclosed']}")

    def pieces(of: DataFrame) -> DataFrame:
        side = of.select("file", "start", "open")
        if found["n"] <= BLOCK_BROADCAST_ROWS:  # lines stay where they are, in file order
            joined = lines.join(F.broadcast(side), ["file", "start"])
        else:
            numbered = lines.withColumn("line", F.monotonically_increasing_id())
            joined = numbered.join(side, ["file", "start"]).repartition("file", "start").sortWithinPartitions("file", "start", "line")
        return joined.select("file", "start", "open", "value").mapInArrow(_cut, _PIECES)

    records = pieces(blocks).where(F.col("part") == _WHOLE).select("file", "first", "record")
    if found["any"]:
        cut = pieces(blocks.where("open or after")).where(F.col("part") != _WHOLE)
        in_order = Window.partitionBy("file").orderBy("start", "part")
        owned = cut.withColumn("of", F.sum((F.col("part") == _HEAD).cast("int")).over(in_order))
        joined = owned.groupBy("file", "of").agg(F.max("first").alias("first"), F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("pieces"))
        records = records.unionByName(joined.select("file", "first", F.array_join("pieces.record", "\n").alias("record")))
    return records.withColumn("record", F.rtrim("record", F.lit("\r"))).where("record != ''")
