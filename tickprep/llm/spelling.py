"""Words that are spelling variants of more frequent words.

One inserted, deleted or replaced letter changes the multiset of a word's
letters in at most two elements.  Seen as a binary vector over (letter,
occurrence), two such words lie within Hamming distance 2.  The elements are
dealt to three parts; two changes leave one part as it was, so each part is a
signature, and words that share one are compared in full.

One edit also leaves either the first or the last half of the longer word as it
was, and lengths differ by one at most.  Each signature is therefore joined
with the length and one half, which keeps the groups of equal signatures small
where many words are built from the same syllables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.tables import stored
from tickprep.llm.textbytes import mix

PARTS = 3

# Latin-1 letters with A-Z in lower case; everything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word, n): the runs of Latin letters in each text and how often each stands there.

    Letters are A-Z, taken as a-z, a-z and everything from U+00C0 to U+00FF.
    NULL texts and texts without a letter give no row.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                found = [Counter((t or "").encode("latin-1", "replace").translate(_LETTERS).split()) for t in part.column("text").to_pylist()]
                words = b" ".join(w for c in found for w in c).decode("latin-1").split(" ") if any(found) else []
                rows = np.repeat(np.arange(part.num_rows), [len(c) for c in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(words, pa.string()), pa.array([n for c in found for n in c.values()], pa.int64())],
                    names=["id", "word", "n"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(runs, "id bigint, word string, n bigint")


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of non-empty ``words`` and a 64-bit sketch of each word's letters.

    Keys have the shape (words, 2, 2 * PARTS).  ``keys[:, 0]`` are for partners
    of the same length or shorter by one, ``keys[:, 1]`` for partners longer by
    one: of two words that differ by one edit, the longer's ``keys[:, 0]`` and
    the other's keys share a value.  Sketches of such words differ in at most
    two bits.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(length)
    starts = ends - length
    row, place = np.repeat(np.arange(len(words)), length), np.arange(len(letters))

    order = np.lexsort((letters, row))
    sorted_letters = letters[order]
    new = np.concatenate(([True], (sorted_letters[1:] != sorted_letters[:-1]) | (row[1:] != row[:-1])))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    element = mix(sorted_letters << np.uint64(32) | occurrence.astype(np.uint64))
    part = (element >> np.uint64(33)) % np.uint64(PARTS)
    parts = [mix(np.add.reduceat(np.where(part == p, element, np.uint64(0)), starts) + np.uint64(p)) for p in range(PARTS)]
    sketch = np.bitwise_xor.reduceat(np.uint64(1) << (element >> np.uint64(58)), starts)

    def summed(position: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(letters << np.uint64(32) | position.astype(np.uint64)))))

    from_start, from_end = summed(place - starts[row]), summed(ends[row] - place)
    keys = np.empty((len(words), 2, 2 * PARTS), np.uint64)
    for longer in (0, 1):
        size = length + longer
        half = size // 2
        head = from_start[starts + half] - from_start[starts]
        tail = from_end[ends] - from_end[ends - (size - half)]
        for k, shared in enumerate((head, tail)):
            shared = mix(shared + (2 * size + k).astype(np.uint64))
            for p in range(PARTS):
                keys[:, longer, k * PARTS + p] = parts[p] ^ shared
    return keys, sketch


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 4096):
            rows = batch.slice(lo, 4096)
            keys, sketch = signatures(rows.column("word").to_pylist())
            each = keys.shape[1] * keys.shape[2]
            row = np.repeat(np.arange(rows.num_rows), each)
            out = rows.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.tile(np.repeat([False, True], keys.shape[2]), rows.num_rows)), pa.array(sketch[row].view(np.int64)), *out.columns],
                names=["key", "shorter", "sketch", *out.schema.names],
            )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word`` values of at least two letters and their count ``n``.
    """
    signed = stored(words.select("word", "n").mapInArrow(_signed, "key bigint, shorter boolean, sketch bigint, word string, n bigint"), "word-signatures")
    a, b = signed.where("not shorter").alias("a"), signed.alias("b")
    alike = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("b.shorter") | (F.col("a.word") < F.col("b.word")))
        & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= 2)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, alike).select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.

    A form is many times as frequent as its word, so chains are short and have
    no circles.  Each round doubles the steps taken.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Each word with the more frequent word that it is taken to be a variant of.

    ``words`` has the columns ``word`` and ``n``, a number of occurrences; a
    word may come in many rows, whose numbers add up.  Words with fewer than
    ``min_letters`` code points or ``min_count`` occurrences are left out, as
    are NULL words; other columns are ignored.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    ``form`` is the most frequent of the words one edit away (ties: the first
    in code-point order) if it occurs at least ``times`` as often, else NULL;
    ``root`` is the end of the chain of forms, or the word itself.
    """
    if times < 2 or min_letters < 2:
        raise ValueError("times and min_letters must be at least 2")
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left")
    form_n = -F.col("best.rank")
    formed = stored(
        joined.withColumn("is_form", form_n >= times * F.col("n")).select(
            "word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), form_n).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
