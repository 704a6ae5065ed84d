"""Passages that stand in more than one place, found by a distributed sort of suffixes.

A passage counts as repeated when ``min_bytes`` bytes in a row (a window) also
start earlier in the corpus.  Sorting every suffix of a large corpus would
move it many times over, so candidates are thinned out first, without losing
any:

1. In each window the 32-byte gram with the smallest hash is its anchor.
   Equal windows have equal anchors at equal places, so windows are compared
   only where their anchors agree.  Neighbouring windows with one anchor form
   a stretch; stretches that are equal as a whole are settled by their hashes.
2. What remains are stretches that agree around the anchor and differ further
   out, as at the ends of a copied passage.  Their suffixes from the anchor on
   are sorted within each task, front-coded, exchanged by range, and merged by
   loser trees; neighbours that share the anchor are compared byte by byte,
   window by window.
3. The suffixes of an anchor too common for one task (a passage that countless
   documents share) are split over several ranges.  Strings that share a prefix
   stand together, so only windows that go on like the edge of a range can have
   copies beyond it.  Each range reports the first places of those, and the
   first of all ranges counts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickprep.llm.mergesort import Run, front_code, merge_runs
from tickprep.llm.tables import stored, table
from tickprep.llm.textbytes import blocks, mix, span_hashes

GRAM = 32
MAX_BYTES = 4096
GATHERED = 8
NO_DOCUMENT = -(1 << 63) - 1  # below every id
RANGE_ROWS = 100_000
_LOW = np.uint64((1 << 32) - 1)
_COVERED, _ALONE, _OPEN = 0, 1, 2
_STRETCH = "gram bigint, content bigint, id bigint, span bigint, kind int, slot bigint"


def anchored_stretches(data: np.ndarray, offs: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: document, start in it, windows, place of the anchor, gram hash, content hash."""
    width = min_bytes - GRAM + 1
    at = np.arange(max(0, len(data) - GRAM + 1))
    windows = len(at) - width + 1
    if windows <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    grams = span_hashes(data, at, at + GRAM)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    keys = (grams & ~_LOW) | at.astype(np.uint64)
    table_ = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(table_, axis=1).ravel()
    behind = np.minimum.accumulate(table_[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & _LOW).astype(np.int64)
    inside = np.arange(windows) + min_bytes <= np.repeat(offs[1:], np.diff(offs))[:windows]
    change = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside & np.concatenate(([True], change | ~inside[:-1])))
    last = np.flatnonzero(inside & np.concatenate((change | ~inside[1:], [True])))
    doc = np.searchsorted(offs, first, side="right") - 1
    return doc, first - offs[doc], last - first + 1, anchor[first] - first, grams[anchor[first]], span_hashes(data, first, last + min_bytes)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def _settle(gram: np.ndarray, content: np.ndarray, doc: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by all four: first of its content, covered by an earlier copy, and different contents of the gram."""
    new_gram = _new(gram)
    first = new_gram | _new(content)
    group = np.cumsum(new_gram) - 1
    same_place = ~_new(gram, content, doc, span)  # a row given twice is not its own copy
    heads = np.flatnonzero(first)
    owner = heads[np.cumsum(first) - 1] if len(heads) else heads
    same_as_first = same_place & (doc == doc[owner]) & (span == span[owner])
    return first, ~first & ~same_as_first, np.bincount(group, first, len(group)).astype(np.int64)[group]


def _stretch_rows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each batch, copies within it settled; with start, place of the anchor and windows packed as ``span``.

    The rows of a gram meet in one task, which sees whether it has company.
    Where a batch alone shows that, ``GATHERED`` of its rows tell that task,
    and the others are spread out.
    """
    for batch in batches:
        found = []
        for part, data, offs in blocks(batch, "text"):
            doc, start, n, place, gram, content = anchored_stretches(data, offs, min_bytes)
            found.append((gram.view(np.int64), content.view(np.int64), part.column("id").to_numpy()[doc], start << 24 | place << 12 | n))
        if not found:
            continue
        gram, content, doc, span = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((span, doc, content, gram))
        gram, content, doc, span = (c[order] for c in (gram, content, doc, span))
        first, covered, _ = _settle(gram, content, doc, span)
        heads = np.cumsum(first)
        nth = heads - heads[np.flatnonzero(_new(gram))][np.cumsum(_new(gram)) - 1]
        kind = np.where(covered, _COVERED, np.where(nth >= GATHERED, _OPEN, _ALONE))
        slot = np.where(kind == _ALONE, gram, mix((doc * 1_000_003 + span).view(np.uint64)).view(np.int64))
        kept = first | covered
        columns = (gram, content, doc, span, kind.astype(np.int32), slot)
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=["gram", "content", "id", "span", "kind", "slot"])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by kind, gram, content and place: which are covered, and which need a closer look."""
    def judged(rows: pa.Table) -> pa.RecordBatch:
        gram, content, doc, span, kind = (rows.column(c).to_numpy() for c in ("gram", "content", "id", "span", "kind"))
        first, covered, different = _settle(gram, content, doc, span)
        alone = kind == _ALONE
        out = np.where(alone, np.where(covered, _COVERED, _OPEN), kind).astype(np.int32)
        kept = ~alone | covered | (first & (different > 1))
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (doc, span, out)], names=["id", "span", "kind"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if rows.num_rows:
            gram, kind = rows.column("gram").to_numpy(), rows.column("kind").to_numpy()
            cut = int(np.flatnonzero(_new(gram, kind))[-1])  # the last gram may go on in the next batch
            if cut:
                yield judged(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks()
    if held is not None and held.num_rows:
        yield judged(held)


@F.pandas_udf(T.BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts travel compressed, which halves what a join by document moves."""
    packer = zstandard.ZstdCompressor(level=1)
    return texts.map(lambda t: packer.compress((t or "").encode("utf-8")))


def _unpacked(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob)


def _snippets(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut the text of each stretch out of its document."""
    for batch in batches:
        rows = []
        for doc, blob, spans in zip(*(batch.column(c) for c in ("id", "packed", "spans"))):
            text, doc = _unpacked(blob.as_py()), doc.as_py()
            for span in spans.as_py():
                start, place, n = span >> 24, span >> 12 & 0xFFF, span & 0xFFF
                rows.append((doc, start, place, text[start : start + n - 1 + min_bytes]))
        types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["id", "start", "place", "snippet"])


def _range_edges(snippets: DataFrame) -> list[tuple[bytes, int]]:
    """Pairs of suffix and document that cut all suffixes into ranges of about ``RANGE_ROWS``, from a sample of a few per range.

    Edges lie before an anchor; only an anchor with more than ``RANGE_ROWS``
    has some inside.  The sample moves edges, never what is found.
    """
    rows = snippets.count()
    ranges = max(int(snippets.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // RANGE_ROWS)
    sample = snippets.sample(min(1.0, 16 * ranges / max(rows, 1)), seed=1).select(F.expr("substring(snippet, place + 1)"), "id")
    found = sorted((bytes(suffix), doc) for suffix, doc in sample.collect())
    edges: list[tuple[bytes, int]] = []
    last = 0
    for k in range(1, ranges if found else 0):
        suffix, doc = found[len(found) * k // ranges]
        if not edges or edges[-1][0][:GRAM] != suffix[:GRAM]:
            edges.append((suffix[:GRAM], NO_DOCUMENT))
        elif (k - last) * rows >= RANGE_ROWS * ranges:
            edges.append((suffix, doc))
        else:
            continue
        last = k
    return sorted(set(edges))


_RUN = "bucket int, shared binary, rest binary, data binary, ids binary, starts binary, left binary, left_data binary"


def _sorted_runs(batches: Iterator[pa.RecordBatch], edges: list[tuple[bytes, int]], run_rows: int) -> Iterator[pa.RecordBatch]:
    """Suffixes from the anchor on, sorted, cut at ``edges`` and front-coded; what stands before the anchor comes along."""
    def runs(items: list[tuple]) -> pa.RecordBatch:
        items.sort()
        cuts = [0, *(bisect_left(items, edge) for edge in edges), len(items)]
        out = []
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                suffixes, docs, starts, left = zip(*items[a:b])
                meta = (np.array(docs, "<i8"), np.array(starts, "<i4"), np.fromiter(map(len, left), "<u2", len(left)))
                out.append((bucket, *front_code(list(suffixes)), *(m.tobytes() for m in meta), b"".join(left)))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*out))], names=[x.split()[0] for x in _RUN.split(", ")])

    waiting: list[tuple] = []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("id", "start", "place", "snippet"))
        waiting += [(text[place:], doc, start, text[:place]) for doc, start, place, text in zip(*columns)]
        if len(waiting) >= run_rows:
            yield runs(waiting)
            waiting = []
    if waiting:
        yield runs(waiting)


def _compare_windows(group: list[tuple[int, int, int, bytes]], min_bytes: int, edges: list[bytes]) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Windows of stretches with one anchor that also start earlier in another one, as (document, start, number of windows, None).

    ``edges`` are suffixes at which other ranges go on with the anchor.  The
    first place of each window that fits one follows with a hash of the window,
    as there may be an earlier one.  Windows are compared by their distance to
    the anchor, which keeps few of them in memory.
    """
    later: list[list[int]] = [[] for _ in group]
    farthest, nearest = max(g[2] for g in group), min(g[2] - len(g[3]) + min_bytes for g in group)
    for distance in range(farthest, nearest - 1, -1):
        first: dict[bytes, tuple[int, int]] = {}
        here = []
        for stretch, (doc, start, place, text) in enumerate(group):
            k = place - distance
            if 0 <= k <= len(text) - min_bytes:
                window, at = text[k : k + min_bytes], (doc, start + k)
                here.append((window, at, stretch))
                if at < first.get(window, (doc, start + k + 1)):
                    first[window] = at
        if len(first) < len(here):
            for window, at, stretch in here:
                if first[window] != at:
                    later[stretch].append(at[1])
        for window, (doc, start) in first.items() if edges else ():
            if any(edge.startswith(window[distance:]) for edge in edges):
                yield doc, start, 1, hashlib.blake2b(window, digest_size=16).digest()
    for (doc, *_), starts in zip(group, later):
        begin = 0
        for k in range(1, len(starts) + 1):
            if k == len(starts) or starts[k] != starts[k - 1] + 1:
                yield doc, starts[begin], k - begin, None
                begin = k


def _merge_range(runs: pa.Table, min_bytes: int, edges: list[tuple[bytes, int]]) -> pa.Table:
    """Merge the runs of one range and compare the stretches of each anchor."""
    rows = runs.to_pylist()
    bucket = rows[0]["bucket"]
    inner = [suffix for suffix, doc in edges[max(0, bucket - 1) : bucket + 1] if doc != NO_DOCUMENT]
    meta = []
    for r in rows:
        ends = np.cumsum(np.frombuffer(r["left"], "<u2"), dtype=np.int64).tolist()
        meta.append((np.frombuffer(r["ids"], "<i8").tolist(), np.frombuffer(r["starts"], "<i4").tolist(), [0, *ends], r["left_data"]))
    found: list[tuple[int, int, int, bytes | None]] = []
    group: list[tuple[int, int, int, bytes]] = []
    for shared, suffix, run, k in merge_runs([Run(r["shared"], r["rest"], r["data"]) for r in rows]):
        if shared < GRAM and group:
            found += _compare_windows(group, min_bytes, [e for e in inner if e[:GRAM] == anchor])
            group = []
        anchor = suffix[:GRAM]
        docs, starts, cuts, left = meta[run]
        before = left[cuts[k] : cuts[k + 1]]
        group.append((docs[k], starts[k], len(before), before + suffix))
    found += _compare_windows(group, min_bytes, [e for e in inner if e[:GRAM] == anchor])
    types = {"id": pa.int64(), "start": pa.int32(), "n": pa.int32(), "window": pa.binary()}
    return pa.table({name: pa.array([f[k] for f in found], t) for k, (name, t) in enumerate(types.items())})


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100, run_rows: int = 200_000) -> DataFrame:
    """Per document with repeats: ``starts`` and ``counts`` of the runs of windows that also start earlier.

    A count of 0 takes the one window at its start out of such a run.

    "Earlier" means in a document with a smaller id, or before in the same
    one.  A row given twice under one id is one document; rows without an id
    take no part.  ``min_bytes`` lies between 32 and 4096.
    """
    if not GRAM <= min_bytes <= MAX_BYTES:
        raise ValueError(f"min_bytes must lie between {GRAM} and {MAX_BYTES}")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    stretches = texts.mapInArrow(lambda b: _stretch_rows(b, min_bytes), _STRETCH)
    ordered = stretches.repartition("slot").drop("slot").sortWithinPartitions("kind", "gram", "content", "id", "span")
    compared = stored(ordered.mapInArrow(_compare_stretches, "id bigint, span bigint, kind int"), "stretches")

    close = compared.where(F.col("kind") == _OPEN).groupBy("id").agg(F.collect_set("span").alias("spans"))
    joined = texts.select("id", _packed("text").alias("packed")).join(close, "id")
    snippets = stored(joined.mapInArrow(lambda b: _snippets(b, min_bytes), "id bigint, start int, place int, snippet binary"), "snippets")

    edges = _range_edges(snippets)
    runs = snippets.mapInArrow(lambda b: _sorted_runs(b, edges, run_rows), _RUN)
    merged = runs.groupBy("bucket").applyInArrow(lambda rows: _merge_range(rows, min_bytes, edges), "id bigint, start int, n int, window binary")
    if any(doc != NO_DOCUMENT for _, doc in edges):
        merged = stored(merged, "merged-ranges")
        first = merged.where("window is not null").groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"))
        merged = merged.drop("window").unionByName(first.select("first.id", "first.start", F.lit(0).alias("n")))

    covered = compared.where(F.col("kind") == _COVERED)
    spans = covered.select("id", F.shiftright("span", 24).cast("int").alias("start"), F.col("span").bitwiseAND(0xFFF).cast("int").alias("n"))
    spans = spans.unionByName(merged.select("id", "start", "n"))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("s")).select("id", F.col("s.start").alias("starts"), F.col("s.n").alias("counts"))


def _removed(size: int, starts: np.ndarray | None, counts: np.ndarray | None, min_bytes: int) -> np.ndarray:
    """True for each byte under a repeated window; a count of 0 takes back the window at its start."""
    if starts is None:
        return np.zeros(size, bool)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + np.maximum(counts, 1), 1)
    change[starts[counts == 0]] -= 1
    change[starts[counts == 0] + 1] += 1
    windows = np.cumsum(change[:-1]) > 0
    windows[starts[counts == 0]] = False
    under = np.cumsum(windows)
    under[min_bytes:] -= under[:-min_bytes].copy()
    return under > 0


def _with_windows(docs: DataFrame, id_col: str, text_col: str, min_bytes: int) -> tuple[DataFrame, str]:
    """``docs`` with the text packed and the repeated windows beside it, under names that no column has."""
    windows = repeated_windows(docs, id_col, text_col, min_bytes)
    free = "repeat"
    while any(c.lower().startswith(free) for c in docs.columns):
        free += "_"
    windows = windows.select(F.col("id").alias(f"{free}_id"), F.col("starts").alias(f"{free}_starts"), F.col("counts").alias(f"{free}_counts"))
    packed = docs.withColumn(text_col, _packed(F.col(text_col)))
    return packed.join(windows, F.col(id_col).cast("bigint") == F.col(f"{free}_id"), "left").drop(f"{free}_id"), free


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """``docs`` with repeated passages taken out of the text; the first place of each passage stays.

    All rows and columns stay, texts can become empty, and a character cut in
    two goes as a whole.  NULL text becomes empty.
    """
    joined, free = _with_windows(docs, id_col, text_col, min_bytes)

    @F.pandas_udf("string")
    def kept(packed: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for blob, s, n in zip(packed, starts, counts):
            text = np.frombuffer(_unpacked(blob), np.uint8)
            out.append(text[~_removed(len(text), s, n, min_bytes)].tobytes().decode("utf-8", "ignore"))
        return pd.Series(out, dtype=object)

    return joined.withColumn(text_col, kept(text_col, f"{free}_starts", f"{free}_counts")).select(*docs.columns)


def report_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100) -> DataFrame:
    """One row per document: its bytes, how many are repeated, in how many runs, and a checksum of the rest."""
    joined, free = _with_windows(docs.select(id_col, text_col), id_col, text_col, min_bytes)

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def report(packed: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for blob, s, n in zip(packed, starts, counts):
            text = np.frombuffer(_unpacked(blob), np.uint8)
            gone = _removed(len(text), s, n, min_bytes)
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone[0] if len(gone) else 0))
            rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.select(id_col, report(text_col, f"{free}_starts", f"{free}_counts").alias("r")).select(id_col, "r.*")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more that stand elsewhere before."""
    return report_repeats(table(spark, base, "documents"))
