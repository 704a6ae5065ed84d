"""Web archives (WARC) packed in ZIP files: written by many tasks, read by byte ranges.

A package is a ZIP file with two members that are stored, not compressed:
``archive/data.warc.gz``, where every record is a gzip member of its own,
and ``indexes/index.cdx``, which says where each record starts.  Stored
members keep their bytes as they are, so a record can be read from the
middle of the package.  The reader looks up both members in the ZIP
directory and then reads records by range; nothing is unpacked to disk.

Files are opened through ``pyarrow.fs``, so packages can lie on any file
system that it and the executors reach; paths carry a scheme such as
``hdfs://`` or are absolute local paths.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import stored, table
from tickprep.session import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the response with its payload, or a revisit that names the record holding it.

    The record of a page without an id is named by a new UUID.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format(page_id) if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _RECORD_ID.format(refers_to), "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write_package(folder: str, rows: Iterator[tuple[int | None, str, str, int | None]], max_bytes: int) -> tuple[str, int, int]:
    """Write rows to one new package until it holds ``max_bytes``: its path, size and number of records.

    The name is new for each attempt, so a repeated task never meets a half-written file.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
    system, local = fs.FileSystem.from_uri(path)
    index, at = [], 0
    with system.open_output_stream(local) as out:
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for page_id, url, html, refers_to in rows:
                    data = _record(page_id, url, html.encode("utf-8"), refers_to)
                    member.write(data)
                    index.append(f"{'-' if page_id is None else page_id} {at} {len(data)}\n")
                    at += len(data)
                    if at >= max_bytes:
                        break
            package.writestr(INDEX, "".join(index))
        size = out.tell()
    return path, size, len(index)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", folder: str | None = None, min_revisit_bytes: int = 0, max_package_bytes: int = 1 << 27) -> DataFrame:
    """Write one record per page into new packages and return their list (path, bytes, records).

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the smallest id holds it and the others refer to it.  NULL html is an
    empty payload, a NULL url an empty address.  A page without an id refers to
    an equal one that has an id, or else holds its payload itself.  ``folder``
    defaults to a new one under the shared folder.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("digest", F.unhex(F.sha1("html")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    again = ~F.col("first").eqNullSafe(F.col("id")) & (F.octet_length("html") >= min_revisit_bytes)
    placed = rows.join(first, "digest").select("id", "url", "html", F.when(again, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, local = fs.FileSystem.from_uri(folder)
        system.create_dir(local, recursive=True)
        waiting = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for row in waiting:
            # A generator in place of ``chain`` would close ``waiting`` once a package is full, and lose the rest.
            made = _write_package(folder, chain([row], waiting), max_package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [made[0]], "bytes": [made[1]], "records": [made[2]]})

    return stored(placed.mapInArrow(write, "path string, bytes bigint, records bigint"), "archive-list")


class Member(NamedTuple):
    """Where the bytes of a stored ZIP member lie."""

    offset: int
    size: int


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Header values with those at their limit taken from the ZIP64 extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file from its central directory, also when that is in the ZIP64 form."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        wide = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name_at = at + 46
        plain, packed, header = _zip64(directory[name_at + name : name_at + name + extra], [plain, packed, header])
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[directory[name_at : name_at + name].decode("utf-8")] = Member(header + 30 + local_name + local_extra, packed)
        at = name_at + name + extra + comment
    return members


def _page_number(record_id: str | None) -> int | None:
    """The page id in a record's name; None for records named otherwise."""
    kind, _, number = (record_id or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def read_record(data: bytes) -> dict:
    """The fields of one gzipped record; a response's digest and length come from its payload itself."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    return {
        "page_id": _page_number(fields["WARC-Record-ID"]),
        "payload_bytes": int(fields["Payload-Length"]) if payload is None else len(payload),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page_number(fields.get("WARC-Refers-To")),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages in ``path``: page_id, payload length and digest, type, refers_to, url, payload.

    Without ``payloads`` that column is left out.  An empty package gives no
    rows; a damaged one is an error.
    """
    names = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"
    if payloads:
        names["payload"], schema = pa.binary(), schema + ", payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, local = fs.FileSystem.from_uri(path)
                with system.open_input_file(local) as file:
                    members = stored_members(file)
                    records, index = members[RECORDS], members[INDEX]
                    lines = file.read_at(index.size, index.offset).decode().splitlines()
                    for at in range(0, len(lines), 256):
                        places = [tuple(map(int, line.split()[1:])) for line in lines[at : at + 256]]
                        rows = [read_record(file.read_at(length, records.offset + offset)) for offset, length in places]
                        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in names.items()], names=list(names))

    # A given number keeps Spark from merging partitions whose rows are short but stand for whole packages.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(tasks, "path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What the archives of all pages hold, read back from them: a check that a crawl was stored whole."""
    return read_archives(write_archives(table(spark, base, "pages")), payloads=False)
