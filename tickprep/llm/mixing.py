"""How often each document is taken, so that every source gives a wanted number of words.

Of all ways to meet the targets, the one closest to taking each document once
is wanted.  Closeness is the relative entropy of a document's rate, which lies
between 0 and 2, weighted by its length plus the average length of its source.
The best rates are then an exponential tilt with one multiplier per source::

    rate = 2 / (1 + exp(-multiplier * words / (words + average)))

The tilt levels off for long documents, so a source that shrinks keeps some of
every length.  The multipliers solve a convex dual problem by Newton's method.
Documents of one source and length share a rate, so each step only reads a
table of lengths, and rates become whole copies length by length, with what is
left over carried on to the next shorter length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import stored, table
from tickprep.llm.textbytes import SPACE, blocks, per_document
from tickprep.operators.ordering import ranked_positions

MOST_COPIES = 2
_ROW = "mix_row_number"


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, pick): words per document, parted by ASCII white space, and a number drawn from the text. A NULL text has no words."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offs in blocks(batch, "text"):
                space = SPACE[data]
                starts = ~space
                starts[1:] &= space[:-1]
                first = offs[:-1][np.diff(offs) > 0]
                starts[first] = ~space[first]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("source"), pa.array(per_document(starts, offs)), rows.column("pick")], names=["id", "source", "size", "pick"])

    key, text = F.col(id_col).cast("bigint"), F.col(text_col)
    rows = docs.select(key.alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text).alias("pick"), text.alias("text"))
    return rows.mapInArrow(sizes, "id bigint, source string, size bigint, pick bigint")


def weighted_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """(place, source, source_size, target): the words wanted from each source.

    ``weights`` go to the sources in code-point order, NULL last, again and
    again.  ``share`` times all words are dealt by weight.  No source gets more
    than twice its size; what is over goes to the others by weight.
    """
    if not 0 < share < MOST_COPIES or not weights or min(weights) <= 0:
        raise ValueError(f"share must lie between 0 and {MOST_COPIES} and weights must be positive")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    placed = ranked_positions(totals, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = stored(placed.select("place", "source", "source_size", weight.alias("weight")), "source-weights")
    most = F.lit(float(MOST_COPIES)) * F.col("source_size")
    level = 0.0
    while True:  # each round finds sources that are full at the level reached; one row comes back
        full = most <= level * F.col("weight")
        found = placed.agg(F.sum("source_size").alias("size"), F.sum(F.when(full, most).otherwise(0.0)).alias("full"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not found["open"] or (higher := (share * found["size"] - found["full"]) / found["open"]) <= level:
            break
        level = higher
    return placed.select("place", "source", "source_size", F.least(most, level * F.col("weight")).alias("target"))


def _tilted() -> tuple[Column, Column]:
    """A document's rate, and how much it leans on its source's multiplier."""
    slope = F.col("size") / (F.col("size") + F.col("average"))
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-F.col("multiplier") * slope)), slope


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of the rows, so that reruns agree to the last digit."""
    return F.sum(value.cast("decimal(28, 9)")).cast("double")


def balanced_rates(lengths: DataFrame, sources: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """(place, size, docs, rate): the rate of each length of each source, by Newton's method on the dual problem.

    ``lengths`` has the number ``docs`` of documents per ``place`` and ``size``.
    Starting from rate 1, the words taken are concave in the multiplier on the
    way up and convex on the way down, so no step goes too far.  Sources with a
    target of 0 or of twice their size have a limit instead of a multiplier.
    """
    averages = lengths.groupBy("place").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("average"))
    most = float(MOST_COPIES) * F.col("source_size")
    limit = F.when(F.col("target") >= most, float("inf")).when(F.col("target") <= 0, float("-inf"))
    duals = stored(sources.join(averages, "place").select("place", "average", "target", F.coalesce(limit, F.lit(0.0)).alias("multiplier")), "multipliers")
    finite = F.abs("multiplier") < float("inf")
    while True:
        rate, slope = _tilted()
        words = F.col("size") * F.col("docs")
        sums = lengths.where("size > 0").join(duals.where(finite), "place").groupBy("place").agg(
            _exact_sum(words * rate).alias("taken"), _exact_sum(words * slope * rate * (1 - rate / MOST_COPIES)).alias("gain")
        )
        step = (F.col("target") - F.col("taken")) / F.col("gain")
        off = F.abs(F.col("taken") / F.col("target") - 1)
        moved = duals.join(sums, "place", "left").select(
            "place", "average", "target", (F.col("multiplier") + F.when(off > tolerance, step).otherwise(0.0)).alias("next"), "multiplier", off.alias("off")
        )
        moved = stored(moved.withColumn("multiplier", F.coalesce("next", "multiplier")).drop("next"), "multipliers")
        duals = moved.drop("off")
        if moved.where(F.col("off") > tolerance).isEmpty():
            break
    rate = F.when(F.col("multiplier") == float("inf"), float(MOST_COPIES)).when(F.col("multiplier") == float("-inf"), 0.0).otherwise(_tilted()[0])
    return lengths.join(duals, "place").select("place", "size", "docs", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def _whole(rates: pa.Table) -> pa.Table:
    """Copies for the lengths of one source: all documents of a length get ``least``, ``extra`` of them one more.

    The source's different lengths add up to at most its size, so their number
    grows with the square root of the size at most.
    """
    rates = rates.sort_by([("size", "descending")])
    least, extra, owed = [], [], 0.0
    for size, docs, rate in zip(*(rates.column(c).to_pylist() for c in ("size", "docs", "rate"))):
        wanted = rate * docs * size + owed
        copies = min(max(round(wanted / size), 0), MOST_COPIES * docs) if size else docs
        owed = wanted - copies * size
        least.append(copies // docs)
        extra.append(copies % docs)
    return rates.select(["place", "size", "rate"]).append_column("least", pa.array(least, pa.int32())).append_column("extra", pa.array(extra, pa.int64()))


def plan_mix(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(id, source, size, source_size, target, rate, copies) for each row of ``sizes``.

    ``sizes`` comes from ``document_sizes`` and ``sources`` from
    ``weighted_targets``, or has any targets of up to twice a source's size.
    Each source's copies add up to its target within about the length of its
    shortest documents.  Documents without words are taken once.  Which
    documents of one length get a further copy depends on ids and texts only,
    so the same input gives the same mix.
    """
    known = sources.select("place", F.col("source").alias("of"), "source_size", "target")
    placed = stored(sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "placed-documents")
    lengths = stored(placed.groupBy("place", "size").agg(F.count("*").alias("docs")), "source-lengths")
    rates = balanced_rates(lengths, sources)
    copies = stored(rates.groupBy("place").applyInArrow(_whole, "place bigint, size bigint, rate double, least int, extra bigint"), "length-copies")
    ranked = ranked_positions(placed, ["pick", F.col("id").asc_nulls_first()], ["place", "size"], "rank")
    taken = (F.col("least") + F.when(F.col("rank") < F.col("extra"), 1).otherwise(0)).cast("int")
    return ranked.join(copies, ["place", "size"]).select("id", "source", "size", "source_size", "target", "rate", taken.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    rows = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
    sizes = stored(document_sizes(rows, _ROW, text_col, source_col), "document-sizes")
    plan = plan_mix(sizes, weighted_targets(sizes, weights, share)).where("copies > 0")
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    again = stored(plan.select(F.col("id").alias(_ROW), times.alias("one")).drop("one"), "mixed-rows")
    return rows.join(again, _ROW).drop(_ROW)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 5, 2 and 1 in turn."""
    sizes = stored(document_sizes(table(spark, base, "documents")), "document-sizes")
    plan = plan_mix(sizes, weighted_targets(sizes))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
