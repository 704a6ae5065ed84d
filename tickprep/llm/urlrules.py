"""Allow and block rules for URLs, applied as a sort-merge join of ranges.

A host written backwards ("com.example.www.") turns "this host and all its
subdomains" into one interval of keys.  URLs and rules are sorted by that
key, and one sweep over the sorted rows keeps a stack of the rules whose
interval is open.  Host intervals nest, so the stack is as deep as a host
has labels, however many rules there are.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import stored, table


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` (lower-cased A-Z) and ``path``; both are empty for NULL and for text without ``://``."""
    after = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    host = F.regexp_extract(after, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return df.withColumns({
        "host": F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")),
        "path": F.coalesce(path, F.lit("")),
    })


def _host_key(host):
    """``www.example.com`` as ``com.example.www.``: subdomains of a host start with the host's key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class _Open:
    """The rules of one host: by path, with the path lengths that occur, longest first."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, host: str, verdict: str) -> None:
        self.rules[path] = (host, verdict)
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def best(self, path: str) -> tuple[int, int, str, str] | None:
        for n in self.lengths:
            if n <= len(path) and (hit := self.rules.get(path[:n])):
                return len(hit[0]) + n, len(hit[0]), hit[0] + path[:n], hit[1]
        return None


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (slice, key, rules first): each URL gets the longest open rule that fits its path."""
    stack: list[_Open] = []
    at = None
    for batch in batches:
        rules, verdicts = [], []
        for cut, key, is_url, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in ("slice", "key", "is_url", "host", "path", "verdict"))):
            if cut != at:
                stack, at = [], cut
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                fit = max((b for o in stack if (b := o.best(path))), default=None)
                rules.append(fit[2] if fit else None)
                verdicts.append(fit[3] if fit else default)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_Open(key))
                stack[-1].add(path, host, verdict)
        urls = batch.filter(batch.column("is_url"))
        found = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        yield pa.RecordBatch.from_arrays([*(urls.column(c) for c in ("id", "host", "path")), *found], names=["id", "host", "path", "rule", "verdict"])


def _copy_rules(batches: Iterator[pa.RecordBatch], lows: list[str], highs: list[str], slices: list[int]) -> Iterator[pa.RecordBatch]:
    """Each rule once for every slice that its interval of keys reaches into."""
    for batch in batches:
        keys = batch.column("key").to_pylist()
        ranges = [(bisect.bisect_left(highs, k), bisect.bisect_right(lows, k + chr(0x10FFFF))) for k in keys]
        rows = [i for i, (a, b) in enumerate(ranges) for _ in range(a, b)]
        cuts = pa.array([s for a, b in ranges for s in slices[a:b]], pa.int32())
        out = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([cuts, *out.columns], names=["slice", *out.schema.names])


def apply_url_rules(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per URL: id, host, path, the rule that decides and its verdict.

    ``rules`` has the columns host, path and verdict.  A rule fits its host
    and all subdomains when the path starts with the rule's path; the longest
    rule (host and path together, then the longer host) wins.  URLs without a
    rule, and NULL or malformed ones (empty host), get ``default`` and a NULL
    rule.  A rule given several times counts once, ``block`` before ``allow``.

    URLs are dealt into slices by key and id, so a host with a third of all
    URLs spans many slices.  Each slice gets a copy of the rules whose
    interval reaches into it.
    """
    keyed = with_host_and_path(urls.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url")), "url").drop("url")
    dealt = keyed.withColumn("key", _host_key(F.col("host"))).repartitionByRange("key", "path", "id")
    dealt = stored(dealt.withColumn("slice", F.spark_partition_id()), "url-slices")
    # One row per slice, so no more than there are tasks.
    edges = dealt.groupBy("slice").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("slice").collect()
    slices, lows, highs = ([r[k] for r in edges] for k in range(3))
    plain = rules.groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    plain = plain.withColumn("key", _host_key(F.col("host")))
    copies = plain.select("key", "host", "path", "verdict").mapInArrow(
        lambda batches: _copy_rules(batches, lows, highs, slices), "slice int, key string, host string, path string, verdict string"
    )
    both = dealt.withColumns({"is_url": F.lit(True), "verdict": F.lit(None).cast("string")}).unionByName(
        copies.withColumn("is_url", F.lit(False)), allowMissingColumns=True
    )
    swept = both.repartition("slice").sortWithinPartitions("slice", "key", "is_url")
    out = swept.mapInArrow(lambda batches: _sweep(batches, default), "id bigint, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("id", id_col)


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule, before its text is used."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return apply_url_rules(table(spark, base, "pages"), rules)
