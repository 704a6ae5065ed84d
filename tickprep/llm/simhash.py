"""Near-duplicate documents: SimHash fingerprints joined through a binary trie.

The distinct fingerprints form a binary trie.  Two nodes of it are walked
down together while the bits in which they differ stay within the limit, so
whole subtrees that are too far apart are never opened.  The top of the trie
is walked once on the driver over counts; each surviving pair of subtrees is
one group of work for the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.components import connected_components
from tickprep.llm.tables import stored, table
from tickprep.llm.textbytes import LOWER_BYTES

TOP_BITS = 16
_FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits, each the majority of that bit over the XXH64 (seed 42) of all word shingles; 0 without a word.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A
    text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    pairs = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def subtree_pairs(counts: dict[int, int], max_bits: int, leaf_rows: int, top_bits: int = TOP_BITS) -> list[tuple[int, int, int, int]]:
    """Pairs of subtrees that can hold fingerprints within ``max_bits``: (prefix, depth, prefix, depth).

    ``counts`` has the fingerprints per prefix of ``top_bits``.  Subtrees are
    cut where they hold at most ``leaf_rows`` fingerprints.
    """
    sizes = [dict(counts)]
    for _ in range(top_bits):
        up: dict[int, int] = {}
        for prefix, n in sizes[-1].items():
            up[prefix >> 1] = up.get(prefix >> 1, 0) + n
        sizes.append(up)
    sizes.reverse()  # by depth

    def below(prefix: int, depth: int) -> list[tuple[int, int]]:
        if depth == top_bits or sizes[depth][prefix] <= leaf_rows:
            return [(prefix, depth)]
        return [(2 * prefix + bit, depth + 1) for bit in (0, 1) if 2 * prefix + bit in sizes[depth + 1]]

    found, todo = [], [((0, 0), (0, 0))] if counts else []
    while todo:
        a, b = todo.pop()
        below_a, below_b = below(*a), below(*b)
        if below_a == [a] and below_b == [b]:
            found.append((*a, *b))
            continue
        for x in below_a:
            for y in below_b:
                common = min(x[1], y[1])
                if (a != b or x <= y) and ((x[0] >> (x[1] - common)) ^ (y[0] >> (y[1] - common))).bit_count() <= max_bits:
                    todo.append((x, y))
    return found


class Forest:
    """Union-find over 0..n-1 that takes links by the array."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where the values with ``bit`` set begin within each node [lo, hi) of a sorted array."""
    step = np.uint64(1) << np.uint64(bit)
    return np.clip(np.searchsorted(values, (values[lo] & ~(step | (step - np.uint64(1)))) | step), lo, hi)


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted arrays of distinct fingerprints that differ in at most ``max_bits`` bits.

    Node pairs are ranges of both arrays; with ``same`` both are one array
    and each pair is given once.  Pairs come in blocks of bounded size.
    """
    if not len(left) or not len(right):
        return
    start = [np.array([x]) for x in (0, len(left), 0, len(right), 0)]
    todo = [(63, start)]
    while todo:
        bit, nodes = todo.pop()
        if len(nodes[0]) > _FRONTIER:
            half = len(nodes[0]) // 2
            todo += [(bit, [x[:half] for x in nodes]), (bit, [x[half:] for x in nodes])]
            continue
        a0, a1, b0, b1, differ = nodes
        few = (a1 - a0) * (b1 - b0) <= 8
        if bit < 0:
            few[:] = True
        if few.any():
            wide, n = (b1 - b0)[few], ((a1 - a0) * (b1 - b0))[few]
            group = np.repeat(np.arange(len(n)), n)
            k = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
            i, j = a0[few][group] + k // wide[group], b0[few][group] + k % wide[group]
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            if same:
                near &= i < j
            yield i[near], j[near]
        a0, a1, b0, b1, differ = (x[~few] for x in nodes)
        if not len(a0):
            continue
        am, bm = _split(left, a0, a1, bit), _split(right, b0, b1, bit)
        one = (a0 == b0) & (a1 == b1) if same else np.zeros(len(a0), bool)
        children = []
        for (p0, p1), (q0, q1), cost, mirrored in (((a0, am), (b0, bm), 0, False), ((am, a1), (bm, b1), 0, False), ((a0, am), (bm, b1), 1, False), ((am, a1), (b0, bm), 1, True)):
            keep = (p1 > p0) & (q1 > q0) & (differ + cost <= max_bits)
            if mirrored:
                keep &= ~one
            children.append([x[keep] for x in (p0, p1, q0, q1, differ + cost)])
        todo.append((bit - 1, [np.concatenate(x) for x in zip(*children)]))


def _forest_of(rows: pa.Table, max_bits: int) -> pa.Table:
    """Links that connect the close fingerprints of one pair of subtrees: at most one per fingerprint."""
    prints = rows.column("print").to_numpy().astype(np.int64).view(np.uint64)
    nodes, side = rows.column("node").to_numpy(), rows.column("side").to_numpy()
    order = np.lexsort((prints, side))
    prints, nodes, side = prints[order], nodes[order], side[order]
    cut = int(np.searchsorted(side, 1))
    same = cut == len(side)
    left, right = (prints, prints) if same else (prints[:cut], prints[cut:])
    forest = Forest(len(prints))
    for i, j in close_pairs(left, right, max_bits, same):
        forest.link(i, j if same else j + cut)
    linked = np.flatnonzero(forest.root != np.arange(len(prints)))
    return pa.table({"a": nodes[linked], "b": nodes[forest.root[linked]]})


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    leaf_rows: int = 1 << 16,
) -> DataFrame:
    """One row per document: its fingerprint (16 hex digits) and the smallest id of its group.

    Fingerprints within ``max_bits`` bits are linked and links chain.  Equal
    fingerprints are joined as one, so a group of copies costs one entry, and
    each pair of subtrees returns a spanning forest instead of all its pairs.
    NULL and empty texts have fingerprint 0 and are linked like any other.
    """
    def prints_of(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "print"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(prints_of, "id bigint, print bigint"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("node")), "distinct-fingerprints")
    prefix = F.shiftrightunsigned("print", 64 - TOP_BITS).cast("int")
    counts = {r.prefix: r["count"] for r in distinct.groupBy(prefix.alias("prefix")).count().collect()}  # at most 65,536 rows

    members: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for pair, (a, a_depth, b, b_depth) in enumerate(subtree_pairs(counts, max_bits, leaf_rows)):
        members.setdefault((a, a_depth), []).append((pair, 0))
        if (a, a_depth) != (b, b_depth):
            members.setdefault((b, b_depth), []).append((pair, 1))
    depths = sorted({d for _, d in members})

    def deal(batches):
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64) >> np.uint64(64 - TOP_BITS)
            rows, pairs, sides = [], [], []
            for i, top in enumerate(values.tolist()):
                for depth in depths:
                    for pair, side in members.get((top >> (TOP_BITS - depth), depth), ()):
                        rows.append(i)
                        pairs.append(pair)
                        sides.append(side)
            out = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(sides, pa.int32()), *out.columns], names=["pair", "side", *out.schema.names])

    dealt = distinct.select("print", "node").where("node is not null").mapInArrow(deal, "pair int, side int, print bigint, node bigint")
    links = dealt.groupBy("pair").applyInArrow(lambda rows: _forest_of(rows, max_bits), "a bigint, b bigint")
    groups = distinct.join(connected_components(links), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies each document belongs to, so that one of each group can be kept."""
    return near_duplicates(table(spark, base, "documents"))
