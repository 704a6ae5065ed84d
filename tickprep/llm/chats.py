"""Conversations as training text, with a loss mask over what the assistant says.

Each turn becomes ``### role: text</turn>`` and a line break.  All turns of a
batch are laid out at once: lengths give offsets, offsets give the place of
every byte, and headers, texts and escapes are copied into one array that
Arrow then uses as it is.

A backslash is put before every backslash of a text and inside ``###`` and
``</turn>``, so these two never occur in a formatted text except as marks,
and dropping the backslashes gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.textbytes import per_document, utf8

END = b"</turn>\n"
_SLASH = ord("\\")
_FORMATTED = "conv_id bigint, part int, n_turns int, formatted string, loss array<struct<start: int, end: int>>"
_REPORT = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_HEADER = re.compile(rb"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
_ESCAPED = re.compile(rb"\\(.)", re.DOTALL)


def _at(data: np.ndarray, word: bytes) -> np.ndarray:
    """Where ``word`` starts in ``data``."""
    if len(data) < len(word):
        return np.zeros(0, np.int64)
    hit = np.ones(len(data) - len(word) + 1, bool)
    for k, byte in enumerate(word):
        hit &= data[k : k + len(hit)] == byte
    return np.flatnonzero(hit)


def escapes(data: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """True for each byte that a backslash goes before; marks that would span two texts do not count."""
    flags = data == _SLASH
    row_end = np.repeat(offs[1:], np.diff(offs))
    for mark, inner in ((b"###", 2), (b"</turn>", 1)):
        start = _at(data, mark)
        flags[start[start + len(mark) <= row_end[start]] + inner] = True
    return flags


def _header(role: str) -> np.ndarray:
    text = np.frombuffer(role.encode("utf-8", "surrogatepass"), np.uint8)
    flags = escapes(text, np.array([0, len(text)])) | (text == ord(":"))
    out = np.full(len(text) + int(flags.sum()), _SLASH, np.uint8)
    out[np.arange(len(text)) + np.cumsum(flags)] = text
    return np.concatenate([np.frombuffer(b"### ", np.uint8), out, np.frombuffer(b": ", np.uint8)])


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns end to end: the bytes, the n+1 offsets of the turns, and where each turn's text starts and ends."""
    data, offs = utf8(texts)
    flags = escapes(data, offs)
    roles = roles.fill_null("").dictionary_encode()
    headers, kind = [_header(r) for r in roles.dictionary.to_pylist()], roles.indices.to_numpy()
    head = np.array([len(h) for h in headers], np.int64)[kind]
    body = np.diff(offs) + per_document(flags, offs)
    ends = np.cumsum(head + body + len(END))
    turns = np.concatenate(([0], ends))
    text_start = turns[:-1] + head

    out = np.full(turns[-1], _SLASH, np.uint8)  # what nothing is copied over stays an escape
    added = np.cumsum(flags)
    added_before = np.concatenate(([0], added))[offs[:-1]]
    out[np.arange(len(data)) + added + np.repeat(text_start - offs[:-1] - added_before, np.diff(offs))] = data
    for k, header in enumerate(headers):
        out[turns[:-1][kind == k][:, None] + np.arange(len(header))] = header
    out[(ends - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    return out, turns, text_start, text_start + body


def _format_rows(rows: pa.Table, parts: dict[int, int], learned_role: str) -> pa.RecordBatch:
    """One output row per conversation of ``rows``, which are sorted by conversation and turn."""
    ids = rows.column("conv_id").to_numpy()
    role = rows.column("role").combine_chunks()
    out, turns, text_start, text_end = assemble(role, rows.column("text").combine_chunks())
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    bounds = np.append(first, len(ids))
    chars = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))  # offsets of the mask count characters, not bytes
    learned = np.flatnonzero(np.array([r == learned_role for r in role.to_pylist()], bool))
    base = np.repeat(chars[turns[first]], np.diff(bounds))[learned]
    mask = pa.StructArray.from_arrays(
        [pa.array((chars[x[learned]] - base).astype(np.int32)) for x in (text_start, text_end)], names=["start", "end"]
    )
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(turns[bounds]), pa.py_buffer(out)])
    number = [parts.pop(c, 0) for c in ids[first].tolist()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[first]),
            pa.array(number, pa.int32()),
            pa.array(np.diff(bounds).astype(np.int32)),
            text.cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds).astype(np.int32)), mask),
        ],
        names=["conv_id", "part", "n_turns", "formatted", "loss"],
    )


def format_chats(turns: DataFrame, learned_role: str = "assistant", max_part_bytes: int = 1 << 25) -> DataFrame:
    """One row per conversation: its text and the character ranges a model is trained on.

    ``turns`` has the columns conv_id, turn, role and text.  Turns go in the
    order of ``turn``, NULL first, ties by role and text; repeated turns stay.
    A NULL role or text is empty.  A conversation longer than
    ``max_part_bytes`` comes in several rows numbered by ``part``, in order,
    so that no task holds more of one than that; ``loss`` counts from the
    start of its part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, {}
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
            if not rows.num_rows:
                continue
            ids = rows.column("conv_id").to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on in the next batch
            if cut:
                yield _format_rows(rows.slice(0, cut), parts, learned_role)
            held = rows.slice(cut)
            if held.nbytes > max_part_bytes:
                number = parts.get(int(ids[-1]), 0)
                yield _format_rows(held, parts, learned_role)
                held, parts = None, {int(ids[-1]): number + 1}
        if held is not None and held.num_rows:
            yield _format_rows(held, parts, learned_role)

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), "text")
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, _FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    found = []
    for turn in formatted.encode("utf-8", "surrogatepass").split(END)[:-1]:
        header = _HEADER.match(turn)
        found.append((unescape(header[1]), unescape(turn[header.end() :])))
    return found


def unescape(part: bytes) -> str:
    return _ESCAPED.sub(rb"\1", part).decode("utf-8", "surrogatepass")


class _Digest:
    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        for span in loss:
            text = unescape(formatted[span["start"] : span["end"]].encode("utf-8", "surrogatepass"))
            self.loss_chars += len(text)
            self.learned.update(text.encode("utf-8", "surrogatepass"))
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of a conversation follow one another, so one open digest is enough."""
    at, names = None, [x.split()[0] for x in _REPORT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)
    for batch in batches:
        done = []
        for conv_id, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
            if at is None or at.conv_id != conv_id:
                done += [at.row()] if at else []
                at = _Digest(conv_id)
            at.add(formatted, loss)
        yield pack(done)
    if at:
        yield pack([at.row()])


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and report per conversation what was found in it.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    Comparing them with the source shows that nothing was lost or mislabelled.
    """
    return format_chats(turns).mapInArrow(_digests, _REPORT)
