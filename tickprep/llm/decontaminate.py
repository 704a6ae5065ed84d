"""Benchmark items that leaked into documents.

Every benchmark item is compared with windows of its own length.  Windows
and items get SimHash fingerprints over five-word shingles.  An index by
blocks of the fingerprint finds all items within a Hamming radius: when two
fingerprints differ in at most ``radius`` bits, one of the eight blocks
differs in at most an eighth of them.  Each candidate is then verified by
the exact weighted similarity of its shingles.  Windows that share no
shingle with any item have similarity 0 and are not looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import table
from tickprep.llm.textbytes import blocks, span_hashes, spans, utf8

BLOCKS = 8
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _word_hashes(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word (letters and digits) and its document."""
    starts, ends, doc = spans(_WORD[data], offs)
    return span_hashes(data, starts, ends), doc


def simhashes(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The fingerprint of ``count`` shingles from each start: per bit the majority, repeats counted."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:], dtype=np.int32)
    majority = 2 * (sums[starts + count] - sums[starts]) > count
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


class FingerprintIndex:
    """All fingerprints within ``radius`` bits of a query, found through blocks of eight bits."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        parts = prints.astype(">u8").view(np.uint8).reshape(-1, BLOCKS)
        self.near = [[np.flatnonzero(_NEAR[value, parts[:, b]] <= radius // BLOCKS) for value in range(256)] for b in range(BLOCKS)]

    def search(self, print_: int) -> np.ndarray:
        found = np.unique(np.concatenate([near[v] for near, v in zip(self.near, int(print_).to_bytes(8, "big"))]))
        return found[np.bitwise_count(self.prints[found] ^ np.uint64(print_)) <= self.radius]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over total shingles, each weighted by how often it occurs."""
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


class _Items:
    """Items of one length in words, indexed by fingerprint."""

    def __init__(self, ids: list[int], shingles: np.ndarray, radius: int):
        self.ids, self.size = ids, shingles.shape[1]
        self.counts = [Counter(row.tolist()) for row in shingles]
        prints = simhashes(shingles.ravel(), np.arange(len(ids)) * self.size, self.size)
        self.index = FingerprintIndex(prints, radius)


class LeakFinder:
    """Finds near copies of benchmark items in batches of documents."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, radius: int, min_similarity: float):
        self.min_similarity, self.shingle_words = min_similarity, shingle_words
        words, doc = _word_hashes(*utf8(pc.utf8_lower(pa.array([text for _, text in items], pa.string()))))
        groups: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        cuts = np.searchsorted(doc, np.arange(len(items) + 1))
        for (item, _), a, b in zip(items, cuts, cuts[1:]):
            if b > a:
                groups[int(b - a)].append((item, words[a:b]))
        self.items: dict[int, _Items] = {}
        sizes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))  # by shingle length: shingle -> item lengths
        for n, members in groups.items():
            k = min(shingle_words, n)
            starts = np.arange(n - k + 1)
            shingles = np.stack([span_hashes(w, starts, starts + k) for _, w in members])
            self.items[n] = _Items([item for item, _ in members], shingles, radius)
            for s in np.unique(shingles).tolist():
                sizes[k][s].add(n)
        self.sizes = {k: (np.array(sorted(s), np.uint64), s) for k, s in sizes.items()}

    def find(self, data: np.ndarray, offs: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(document, item, similarity, first word, words) for the best window of each leaked item."""
        words, doc = _word_hashes(data, offs)
        cuts = np.searchsorted(doc, np.arange(len(offs)))
        for k, (known, sizes) in self.sizes.items():
            starts = np.arange(max(0, len(words) - k + 1))
            shingles = span_hashes(words, starts, starts + k)
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            seeds = np.flatnonzero((known[place] == shingles) & (doc[starts] == doc[starts + k - 1]))
            seed_doc = doc[seeds]
            for d in np.unique(seed_doc).tolist():
                own = seeds[seed_doc == d]
                by_size: dict[int, list[int]] = defaultdict(list)
                for at in own.tolist():
                    for n in sizes[int(shingles[at])]:
                        by_size[n].append(at)
                for n, at in by_size.items():
                    yield from self._matches(d, n, np.array(at), shingles, int(cuts[d]), int(cuts[d + 1]), k)

    def _matches(self, d: int, n: int, seeds: np.ndarray, shingles: np.ndarray, first: int, end: int, k: int) -> Iterator[tuple]:
        items = self.items[n]
        size = min(items.size, end - first - k + 1)  # a document shorter than the item is one window
        starts = np.unique((seeds[:, None] - np.arange(size)).ravel())
        starts = starts[(starts >= first) & (starts + size + k - 1 <= end)]
        best: dict[int, tuple[float, int]] = {}
        for part in np.split(starts, np.flatnonzero(np.diff(starts) > 256) + 1):
            for low in range(0, len(part), 4096):
                some = part[low : low + 4096]
                region = shingles[some[0] : some[-1] + size]
                for at, print_ in zip(some.tolist(), simhashes(region, some - some[0], size).tolist()):
                    for i in items.index.search(print_).tolist():
                        same = weighted_similarity(items.counts[i], Counter(shingles[at : at + size].tolist()))
                        if same >= self.min_similarity and same > best.get(i, (0.0, 0))[0]:
                            best[i] = (same, at - first)
        for i, (same, at) in best.items():
            yield d, items.ids[i], same, at, size + k - 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 23,
    max_items: int = 200_000,
) -> DataFrame:
    """One row per document and benchmark item that it holds a near copy of, with its place and similarity.

    Fingerprints of texts at similarity 0.8 differ in about 10 of 64 bits;
    ``radius`` leaves room for the spread of short items.  Items shorter than
    a shingle must stand in the document as a whole.  Items without a word,
    and documents without text, match nothing; repeated documents are
    reported each.  The benchmark goes to every task, so more than
    ``max_items`` items are refused: pass them in several calls.
    """
    items = benchmark.select(F.col(item_col).cast("bigint"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull()).distinct().limit(max_items + 1).collect()
    if len(items) > max_items:
        raise ValueError(f"more than {max_items} benchmark items; pass them in several calls")
    items = sorted((tuple(r) for r in items), key=lambda r: (r[0] is None, r))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LeakFinder(items, shingle_words, radius, min_similarity)
        for batch in batches:
            lowered = pa.RecordBatch.from_arrays([batch.column("id"), pc.utf8_lower(batch.column("text"))], names=["id", "text"])
            for part, data, offs in blocks(lowered, "text"):
                ids = part.column("id").to_pylist()
                rows = [(ids[d], *rest) for d, *rest in finder.find(data, offs)]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["id", "item", "similarity", "first_word", "n_words"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(search, "id bigint, item bigint, similarity double, first_word bigint, n_words bigint")
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that give away benchmark items, so that a model trained on them is not tested on what it has seen."""
    return find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))
