"""Documents packed into fixed-length training sequences with almost no padding.

Which lengths go together is decided on counts alone.  The histogram of
lengths has at most as many entries as a sequence has tokens, whatever the
size of the corpus.  Over it stands a linear program: use as few sequences
as possible so that every length is placed as often as it occurs.  It is
solved by multiplicative weights: a length that lags behind the others
weighs more, and dynamic programming over the capacity finds the heaviest
fillings (configurations).  The solution says how many copies of each
configuration to make, in fractions.  They are rounded to whole sequences, and
the pieces left over go where they fit best.
"""

from __future__ import annotations

import bisect
import math
import os
import string
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickprep.llm.tables import stored, table
from tickprep.llm.textbytes import blocks

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 4096
_CACHED_WORDS = 500_000
_READ_BYTES = 1 << 23  # texts read at once: a word is looked up once for all its places in them
_SIGNS = string.punctuation.replace("'", "")  # an apostrophe can begin a token of letters
_readers: dict[str, _WordTokenizer] = {}  # one per Python worker, kept over its tasks


class _WordTokenizer:
    """Token ids of whole texts as little-endian bytes, with each distinct word encoded once.

    For tokenizers that compose and lower-case letters, drop white space and
    mark the last token of a word with ``</w>``: a text's ids are those of its
    words end to end.  Texts in which lower-casing first could change a
    composed letter, or which may hold a special token, are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.known = Tokenizer.from_file(path), {"": b""}
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Lower-case words of letters only, in one call: each ends where a closing token stands."""
        text = unicodedata.normalize("NFC", " ".join(words))
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):  # a letter that composing or the tokenizer takes apart
            return self.encode(words)
        data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Signs after a letter are a token run of their own, so such words share the ids of the bare word.

        What counts is what lower-casing leaves: a dotted capital I ends in a
        mark then, which a sign joins.  A capital sigma is left to the
        tokenizer, which has one small form for it where Python has two.
        """
        split, other = [], []
        for word in words:
            bare = word.rstrip(_SIGNS)
            small = bare.lower()
            if small.isalpha() and "\u03a3" not in bare:
                split.append((word, small, word[len(bare) :]))
            else:
                other.append(word)
        other += {signs for _, _, signs in split}.difference(self.known, other)
        self.known.update(zip(other, self.encode(other)))
        letters = list({small for _, small, _ in split}.difference(self.known))
        for at in range(0, len(letters), 500):
            self.known.update(zip(letters[at : at + 500], self._encode_letters(letters[at : at + 500])))
        self.known.update([(word, self.known[small] + self.known[signs]) for word, small, signs in split if word != small])

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        raw = [(text or "").encode("utf-8") for text in texts]
        whole = [k for k, r in enumerate(raw) if any(mark in r for mark in (b"\xcc", b"\xcd", b"<|"))]
        for k in whole:
            raw[k] = b""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(raw, pa.large_string())))
        coded = words.values.dictionary_encode()
        distinct, before = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), len(self.known)
        self._learn([w for w in distinct if w not in self.known])
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64, len(ids) + 1)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        out = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]
        for k, found in zip(whole, self.encode([texts[k] for k in whole])):
            out[k] = found
        if len(self.known) > _CACHED_WORDS:  # common words came earlier and stay
            for _ in range(len(self.known) - before):
                self.known.popitem()
        return out


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` tokens where it is longer.

    Returns id, piece (from 0), start, length and a checksum of the ids.
    ``task`` and ``nth`` number the pieces of one length within a task.
    """
    end = np.array([end_id], "<u4").tobytes()
    columns = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "task": pa.int32(), "nth": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _readers.setdefault(tokenizer_path, None) or _WordTokenizer(tokenizer_path)
        _readers[tokenizer_path] = reader
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part, _, _ in blocks(batch, "text", _READ_BYTES):
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), reader(part.column("text").to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        some = ids[start : start + 4 * capacity]
                        length = len(some) // 4
                        rows.append((doc, piece, start // 4, length, zlib.crc32(some), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint")


class Configuration(NamedTuple):
    """``copies`` sequences that each hold these lengths, as (length, times) pairs."""

    lengths: tuple[tuple[int, int], ...]
    copies: int


def _fill_table(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room from 0 to ``capacity``: the largest total value that fits, and the longest length to take first for it (0: leave one token)."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    falling = np.ascontiguousarray(value[::-1])
    for room in range(1, capacity + 1):
        total = falling[capacity - room : capacity] + best[:room]
        k = total.argmax()
        if total[k] > best[room - 1]:
            best[room], take[room] = total[k], room - k
        else:
            best[room] = best[room - 1]
    return best, take


def _best_fit(left: dict[int, int], capacity: int) -> list[Configuration]:
    """Long lengths first, each into the fullest sequences with room for it; alike sequences are handled as one."""
    rooms: list[tuple[int, int, tuple[int, ...], int]] = []  # (room, number, lengths, copies), sorted
    number = 0
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(rooms, (length,))
            if at < len(rooms):
                room, _, held, copies = rooms.pop(at)
                times = min(room // length, max(1, n // copies))
                used = min(copies, n // times)
                if copies > used:
                    bisect.insort(rooms, (room, number := number + 1, held, copies - used))
            else:
                room, held = capacity, ()
                times = min(capacity // length, n)
                used = n // times
            bisect.insort(rooms, (room - times * length, number := number + 1, held + (length,) * times, used))
            n -= used * times
    return [Configuration(tuple(Counter(held).items()), copies) for _, _, held, copies in rooms]


def _heaviest(value: np.ndarray, present: np.ndarray, capacity: int, tolerance: float) -> set[tuple[tuple[int, int], ...]]:
    """For each length whose heaviest filling is within ``tolerance`` of the heaviest of all, that filling."""
    best, take = _fill_table(np.where(present, value, -np.inf), capacity)
    with_each = np.where(present, value, -np.inf) + best[capacity - np.arange(capacity + 1)]
    found = set()
    for length in np.flatnonzero(with_each >= (1 - tolerance) * with_each.max()).tolist():
        held, room = Counter([length]), capacity - length
        while room:
            if take[room]:
                held[int(take[room])] += 1
            room -= int(take[room]) or 1
        found.add(tuple(sorted(held.items())))
    return found


def solve_program(wanted: np.ndarray, capacity: int, rounds: int = 60, rate: float = 1.0, tolerance: float = 1e-3) -> dict[tuple[tuple[int, int], ...], float]:
    """How many copies of which configurations place each length about ``wanted[length]`` times, in fractions.

    In each round the heaviest fillings share one round's part of all
    sequences, by how often their rarest length is wanted.  A length that has
    had less than its part so far weighs more in the next.
    """
    sizes, present = np.arange(capacity + 1), wanted > 0
    value, placed = sizes / capacity, np.zeros(capacity + 1)
    copies: dict[tuple[tuple[int, int], ...], float] = {}
    part = float((sizes * wanted).sum()) / rounds
    for step in range(1, rounds + 1):
        found = {c: min(wanted[x] / k for x, k in c) for c in _heaviest(value, present, capacity, tolerance)}
        scale = part / sum(n * sum(x * k for x, k in c) for c, n in found.items())
        for c, n in found.items():
            copies[c] = copies.get(c, 0.0) + n * scale
            for x, k in c:
                placed[x] += k * n * scale
        ahead = placed[present] / wanted[present] - step / rounds
        value[present] = sizes[present] / capacity * np.exp(-rate * np.clip(ahead, -1, 1))
    return copies


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Configuration]:
    """Configurations that together place every length as often as ``counts`` says, in few sequences.

    The program's solution is rounded up where pieces are left for it.  Small
    or lopsided histograms can round badly, so the plan is compared with
    placing all pieces by best fit, and the shorter one is returned.
    """
    wanted = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        wanted[length] = n
    if not wanted.any():
        return []
    left, plan = wanted.copy(), []
    for lengths, copies in sorted(solve_program(wanted, capacity).items(), key=lambda c: (-c[1], c[0])):
        whole = min(math.ceil(copies), *(int(left[x]) // k for x, k in lengths))
        if whole:
            plan.append(Configuration(lengths, whole))
            for x, k in lengths:
                left[x] -= k * whole
    plan += _best_fit({int(x): int(left[x]) for x in np.flatnonzero(left)}, capacity)
    return min(plan, _best_fit(counts, capacity), key=lambda p: sum(c.copies for c in p))


def _places(plan: list[Configuration]) -> list[np.ndarray]:
    """For each run of equally long pieces: length, first rank, pieces per sequence, first sequence, offset in it."""
    rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, copies in plan:
        offset = 0
        for length, times in lengths:
            rows.append((length, rank[length], times, sequence, offset))
            rank[length] += times * copies
            offset += times * length
        sequence += copies
    return list(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that are written in a table with ``task`` and ``nth``.

    Pieces of one length are numbered over all tasks by the counts of earlier
    tasks, so a length that many documents share is never gathered in one place.
    """
    counts = pieces.groupBy("task", "length").count()
    order = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    lengths, first, times, sequences, offsets = _places(plan_sequences(histogram, capacity))
    run_start = (lengths << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(run_start, (length << 48) + rank, side="right") - 1
            copy, slot = np.divmod(rank - first[run], times[run])
            found = [pa.array(sequences[run] + copy), pa.array(offsets[run] + slot * length)]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *found], names=[*kept.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(before, ["task", "length"]).select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in which sequence.

    NULL and empty texts are one piece with the end id alone.  Only documents
    longer than ``capacity`` are cut.  Repeated rows are packed one by one.
    ``tokenizer_path`` defaults to the file in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(tokenize_pieces(docs, path, id_col, text_col, capacity), "token-pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents laid out in training sequences of 4,096 tokens."""
    return pack_documents(table(spark, base, "documents"))
