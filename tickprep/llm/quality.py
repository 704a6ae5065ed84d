"""Quality rules for documents, with lines that recur across a host taken out first.

Menus, cookie notices and footers repeat over the documents of one host.
Each line is normalised (case and spacing) and hashed, the distinct texts
holding it are counted per host, and lines above the limits count as
boilerplate.  A document left with too little of its own text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickprep.llm.tables import stored, table
from tickprep.llm.textbytes import LOWER, SPACE, blocks, mix, per_document, span_hashes, spans

WINDOW_WORDS = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_MEASURED = f"row_no bigint, id bigint, host string, {_MEASURES}, text_hash bigint, lines array<struct<line: bigint, words: int, start: int, end: int>>"
_ROW = "quality_row_no"


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it is an occurrence after the first."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse] > 1, later


def measure(data: np.ndarray, offs: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each document, and its normalised lines.

    Words are runs of bytes other than ASCII white space.  ``n_repeat_words``
    counts words inside eight-word windows that occur twice or more in the
    same document.  Lines with a word are returned as ``line_offs`` into
    ``line`` (a hash), ``line_words``, and ``line_start`` and ``line_end``, the
    bytes of the document between which the line stands.
    """
    docs = len(offs) - 1
    word = ~SPACE[data]
    starts, ends, doc = spans(word, offs)
    out = {
        "n_words": np.bincount(doc, minlength=docs),
        "word_chars": per_document(word & ((data & 0xC0) != 0x80), offs),
        "n_symbols": per_document(_SYMBOL[data], offs),
        "text_hash": span_hashes(data, offs[:-1], offs[1:]).view(np.int64),
    }
    line_start, line_end, line_doc = spans(data != 10, offs)
    first_word, last_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    full = last_word > first_word
    line_start, line_end, line_doc, first_word, last_word = (x[full] for x in (line_start, line_end, line_doc, first_word, last_word))
    salt = mix(np.arange(1, docs + 1, dtype=np.uint64))
    _, later = _repeated(span_hashes(data, line_start, line_end) ^ salt[line_doc])
    out["n_dup_lines"] = np.bincount(line_doc[later], minlength=docs)

    window = np.arange(max(0, len(starts) - WINDOW_WORDS + 1))
    window = window[doc[window] == doc[window + WINDOW_WORDS - 1]] if len(window) else window
    words = span_hashes(data, starts, ends)
    again, _ = _repeated(span_hashes(words, window, window + WINDOW_WORDS) ^ salt[doc[window]])
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[window[again]] += 1
    np.subtract.at(cover, window[again] + WINDOW_WORDS, 1)
    out["n_repeat_words"] = np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=docs)

    out["line"] = span_hashes(span_hashes(LOWER[data], starts, ends), first_word, last_word).view(np.int64)
    out["line_words"] = (last_word - first_word).astype(np.int32)
    out["line_start"] = (line_start - offs[line_doc]).astype(np.int32)
    out["line_end"] = (line_end - offs[line_doc]).astype(np.int32)
    out["line_offs"] = np.searchsorted(line_doc, np.arange(docs + 1)).astype(np.int32)
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_hash")
    for batch in batches:
        for part, data, offs in blocks(batch, "text"):
            m = measure(data, offs)
            lines = pa.StructArray.from_arrays([pa.array(m[n]) for n in ("line", "line_words", "line_start", "line_end")], names=["line", "words", "start", "end"])
            columns = [part.column("row_no"), part.column("id"), part.column("host")]
            columns += [pa.array(m[n].astype(np.int64)) for n in names]
            columns.append(pa.ListArray.from_arrays(pa.array(m["line_offs"]), lines))
            yield pa.RecordBatch.from_arrays(columns, names=["row_no", "id", "host", *names, "lines"])


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_line_documents: int = 20,
    max_line_share: float = 0.05,
    max_removed_share: float = 0.8,
) -> DataFrame:
    """One row per document with its measures, the verdict, and the recurring lines to take out of it.

    ``removed_lines`` has the words of each such line and the bytes of the
    UTF-8 text between which it stands; ``removed_words`` is their sum.

    ``base_failed`` is true below ``min_words`` words or when more than
    ``max_repeat_percent`` percent of them lie in repeated windows.  A line is
    boilerplate when at least ``min_line_documents`` distinct texts of its
    host, and more than ``max_line_share`` of them, hold it; exact copies of a
    document count once, so copying alone makes no line boilerplate.  A
    document that loses more than ``max_removed_share`` of its words, or keeps
    fewer than ``min_words``, is rejected too.

    NULL text is an empty document; a NULL host is a host of its own.  Rows
    repeated in the input are judged one by one.  Other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(id_col).cast("bigint").alias("id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.col(text_col).alias("text"),
    )
    measured = stored(rows.mapInArrow(_measure_batches, _MEASURED), "line-measures")
    lines = measured.select("row_no", "host", "text_hash", F.inline("lines"))
    hosts = measured.groupBy("host").agg(F.countDistinct("text_hash").alias("texts"))
    frequent = (
        lines.groupBy("host", "line")
        .agg(F.countDistinct("text_hash").alias("holders"))
        .where(F.col("holders") >= min_line_documents)
        .join(hosts, "host")
        .where(F.col("holders") > max_line_share * F.col("texts"))
        .select("host", "line")
    )
    recurring = lines.join(frequent, ["host", "line"], "left_semi")
    removed = recurring.groupBy("row_no").agg(F.array_sort(F.collect_list(F.struct("start", "end", "words"))).alias("removed_lines"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.join(removed, "row_no", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<struct<start: int, end: int, words: int>>")))
    judged = judged.withColumn("removed_words", F.aggregate("removed_lines", F.lit(0).cast("bigint"), lambda n, line: n + line["words"]))
    depleted = (F.col("removed_words") > max_removed_share * F.col("n_words")) | (F.col("n_words") - F.col("removed_words") < min_words)
    return judged.select(
        F.col("id").alias(id_col),
        *[x.split()[0] for x in _MEASURES.split(", ")],
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        "removed_words",
        "removed_lines",
    )


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Each line goes with the line break after it."""
    out = []
    for text, first, last in zip(texts, starts, ends):
        if len(first):
            data = text.encode("utf-8")
            text = b"".join(data[a:b] for a, b in zip([0, *(last + 1)], [*first, len(data)])).decode("utf-8")
        out.append(text)
    return pd.Series(out, dtype=object)


def clean_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", **limits: float) -> DataFrame:
    """The rows of ``docs`` that pass ``judge_documents``, with recurring lines taken out of the text.

    ``limits`` are those of ``judge_documents``.  Other columns stay as they are.
    """
    rows = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
    kept = judge_documents(rows, _ROW, text_col, host_col, **limits).where("kept").select(_ROW, F.col("removed_lines").alias(f"{_ROW}_lines"))
    text = _without_lines(text_col, f"{_ROW}_lines.start", f"{_ROW}_lines.end")
    return rows.join(kept, _ROW).withColumn(text_col, text).select(*docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document, so that later steps read only documents worth training on."""
    return judge_documents(table(spark, base, "documents")).drop("removed_lines")
