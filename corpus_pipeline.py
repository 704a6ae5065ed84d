"""From raw documents to packed training sequences.

Each stage takes a Spark session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame.  All but the last return the
columns they were given.  ``run`` writes each result to the shared folder
and reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.decontaminate import find_leaks
from tickprep.llm.packing import pack_documents
from tickprep.llm.repeats import cut_repeats
from tickprep.llm.simhash import near_duplicates
from tickprep.llm.tables import stored, table
from tickprep.llm.toxicity import fit_toxicity

TOXIC_FROM = 0.7
ROW = "pipeline_row"


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number per row in ``ROW``, rising with ``doc_id``.

    Ids can be NULL or come more than once, so they don't tell rows apart.
    The table is written, as numbers could change when they are computed
    again.  Rows of one id are spread by their place in the input.
    """
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    order = [F.col("doc_id").asc_nulls_last(), F.col(ROW)]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id()), name)


def _without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Numbered ``docs`` but those in ``rows``, without the number; a written list has a known size, by which Spark picks the join."""
    return docs.join(stored(rows.select(ROW), name), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the smallest id."""
    rows = _numbered(docs, "numbered-documents")
    return _without(rows, near_duplicates(rows, ROW).where(F.col(ROW) != F.col("component_id")), "near-copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 100 bytes and more out of the text where they stood in an earlier place."""
    cut = cut_repeats(_numbered(docs, "numbered-documents"), ROW).drop(ROW)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a near copy of a benchmark item."""
    rows = _numbered(docs, "numbered-documents")
    return _without(rows, find_leaks(rows, table(spark, sf_dir, "benchmark"), ROW).select(ROW).distinct(), "leaking-documents")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``: one row per piece of a kept document and its place in a sequence."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
