"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiooot``.  A disguised
word is read as the output of a noisy channel: every character stands for
one of a few letters, repeats and separators may be noise, and a Viterbi
search picks the spelling that is likeliest under a letter model counted over
the whole corpus.  The restored words then go to a linear model.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import table
from tickprep.llm.textbytes import LOWER, LOWER_BYTES, blocks

# What a character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = "._-*~"
_SWAP, _DROP, _KEEP_ODD = 1.0, 0.5, 12.0  # costs in nats: a look-alike, a dropped sign, a sign that is no letter

_EDGE, _OTHER, _SYMBOLS = 0, 27, 28
_SYMBOL = np.full(256, _OTHER, np.int64)
_SYMBOL[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _EDGE
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)

_PUNCTUATION = ".,;:?\"'()[]{}<>#%&"  # never a letter at the edge of a word
_SIGNS = _PUNCTUATION + "!$|*@+~_-"  # noise at the edge of a word, unless it stands for a letter
_UNCLEAR = re.compile(r"[0-9@$!|+*._~-]|(.)\1", re.DOTALL)  # without any of these, a word has one reading
SPACED_RUN = 4
BUCKETS = 1 << 20
_CACHED_WORDS = 500_000


def count_letters(texts: DataFrame) -> np.ndarray:
    """Costs (negative log probability) of each letter after the two before it, counted over all ``text`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for _, data, _ in blocks(batch, "text"):
                s = _SYMBOL[LOWER[data]]
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = np.full(_SYMBOLS**3, 0.1)
    for row in texts.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row.gram] += row.n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray | list, spaced: bool = False, stretched: bool = True) -> str:
    """The likeliest plain spelling of a disguised word.

    ``spaced`` lets word breaks be put back, ``stretched`` lets repeated characters be dropped.
    """
    paths: dict[tuple[int, int], tuple[float, str]] = {(_EDGE, _EDGE): (0.0, "")}
    before = ""
    for char in word:
        choices = [(ord(c) - 96, _SWAP, c) for c in LOOKALIKES.get(char, "")]
        choices.append((ord(char) - 96, 0.0, char) if "a" <= char <= "z" else (_OTHER, _KEEP_ODD if char < "\x80" else 0.0, char))
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            steps = [((b, s), cost + more + costs[a][b][s], text + c) for s, more, c in choices]
            if stretched and char == before or char in SEPARATORS:
                steps.append(((a, b), cost + _DROP, text))
            if spaced and text and b != _EDGE:
                ended = cost + costs[a][b][_EDGE]
                steps += [((_EDGE, s), ended + more + costs[b][_EDGE][s], f"{text} {c}") for s, more, c in choices]
            for state, total, spelled in steps:
                if state not in new or total < new[state][0]:
                    new[state] = (total, spelled)
        paths, before = new, char
    return min((cost + costs[a][b][_EDGE], text) for (a, b), (cost, text) in paths.items())[1]


def readings(word: str, costs: np.ndarray | list) -> set[str]:
    """What a lower-case word may say.

    Signs at either edge are letters (``$tupid``) or noise (``stupid!``), and
    doubled characters are the spelling (``a$$``) or stretched (``stuupid``).
    The letter model finds the best spelling for each of these cases; it can't
    choose between them, as it always finds shorter words likelier.
    """
    word = word.strip(_PUNCTUATION)
    if not _UNCLEAR.search(word):
        return {word}
    edges = {word, word.lstrip(_SIGNS), word.rstrip(_SIGNS), word.strip(_SIGNS)}
    return {restore(w, costs, stretched=stretched) if _UNCLEAR.search(w) else w for w in edges for stretched in (True, False)}


def _features(word: str) -> list[int]:
    """Buckets of a word and of its first four and five letters."""
    return [zlib.crc32(f"{len(p)}:{p}".encode()) % BUCKETS if k else zlib.crc32(word.encode()) % BUCKETS for k, p in enumerate((word, word[:4], word[:5])) if p]


class _Reader(dict):
    """Feature buckets (int32 bytes) per raw word; with ``wanted`` only those buckets."""

    def __init__(self, costs: np.ndarray, wanted: np.ndarray | None = None):
        self.costs, self.wanted = costs.tolist(), wanted  # single items of a list are read faster

    def __missing__(self, raw: bytes) -> bytes:
        out = self.buckets(readings(raw.decode("utf-8", "replace"), self.costs))
        if len(self) < _CACHED_WORDS:  # common words come early; later ones are read again when they return
            self[raw] = out
        return out

    def buckets(self, texts: set[str]) -> bytes:
        buckets = np.array([f for text in texts for w in text.split() for f in _features(w)], np.int32)
        return (buckets if self.wanted is None else buckets[self.wanted[buckets]]).tobytes()

    def document(self, text: str | None) -> np.ndarray:
        """The distinct buckets of a text."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
        parts = [self[w] for w in set(words)]
        single = np.fromiter(map(len, words), np.int64, len(words)) == 1
        if single.sum() >= SPACED_RUN:
            edges = np.flatnonzero(np.diff(np.concatenate(([False], single, [False]))))
            runs = {b"".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2]) if b - a >= SPACED_RUN}
            parts += [self.buckets({restore(run.decode("utf-8", "replace"), self.costs, spaced=True)}) for run in runs]
        return np.unique(np.frombuffer(b"".join(parts), np.int32))


def _fit_weights(rows: list[np.ndarray], labels: np.ndarray, min_rows: int = 8, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on the buckets that go with the label; equal rows count once."""
    distinct = {r.tobytes(): i for i, r in enumerate(rows)}
    rows, labels = [rows[i] for i in distinct.values()], labels[list(distinct.values())]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    bucket = np.concatenate([*rows, np.zeros(0, np.int32)])
    toxic = np.bincount(bucket[labels[row] == 1], minlength=BUCKETS)
    total = np.bincount(bucket, minlength=BUCKETS)
    share = labels.mean() if len(labels) else 0.0
    kept = np.flatnonzero((toxic >= min_rows) & (toxic > min(3 * share, (1 + share) / 2) * total))
    weights, bias = np.zeros(BUCKETS), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(kept):
        place = np.full(BUCKETS, -1)
        place[kept] = np.arange(len(kept))
        used = place[bucket] >= 0
        row, col = row[used], place[bucket[used]]
        w, sw, sb = np.zeros(len(kept)), np.full(len(kept), 1e-6), 1e-6
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-(bias + np.bincount(row, w[col], len(rows))))) - labels
            slope, flat = np.bincount(col, error[row], len(kept)) + 0.01 * w, error.sum()
            sw, sb = sw + slope**2, sb + flat**2
            w, bias = w - 0.5 * slope / np.sqrt(sw), bias - 0.5 * flat / math.sqrt(sb)
        weights[kept] = w
    return weights, float(bias)


def is_held_out(id_col: str) -> Column:
    """A third of the documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


class ToxicityModel:
    """A letter model of the corpus and the weights of word features."""

    def __init__(self, costs: np.ndarray, weights: np.ndarray, bias: float):
        self.costs, self.weights, self.bias = costs, weights, bias

    def score(self, text: str | Column) -> Column:
        """Probability between 0 and 1 that the text column is toxic; NULL and empty texts get the base rate."""
        kept = np.flatnonzero(self.weights)
        values, costs, bias = self.weights[kept], self.costs, self.bias

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weights = np.zeros(BUCKETS)
            weights[kept] = values
            reader = _Reader(costs, weights != 0)
            for texts in batches:
                yield pd.Series([1 / (1 + math.exp(-max(-500.0, bias + weights[reader.document(t)].sum()))) for t in texts], dtype="float64")

        return scores(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_rows: int = 12_000) -> ToxicityModel:
    """Count letters over all documents and fit the weights on at most ``fit_rows`` labelled ones.

    Rows with a NULL label and held-out ids are left out.  Without any label
    every document gets the same score.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    costs = count_letters(texts)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null").where(~is_held_out("id"))
    sample = known.distinct().orderBy(F.xxhash64("id"), "label").limit(fit_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(costs)
        for batch in batches:
            buckets = pa.array([reader.document(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), buckets], names=["label", "buckets"])

    rows = texts.join(F.broadcast(sample), "id").select("label", "text").mapInArrow(read, "label int, buckets array<int>").toArrow()
    found = [x.values.to_numpy() for x in rows.column("buckets")]
    return ToxicityModel(costs, *_fit_weights(found, rows.column("label").to_numpy()))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per document: whether it was held out, its score, and 1 from ``threshold`` on."""
    model = fit_toxicity(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col), is_held_out(id_col).alias("held_out"), model.score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, so that toxic ones can be left out of training."""
    return score_documents(table(spark, base, "documents"), table(spark, base, "labels"))
