"""Conversations brought back to the form: an optional system turn, then pairs of user and assistant turns.

Editing a conversation is a derivation.  An item says that the first rows are
edited and which turn came last; keeping, changing, deleting or inserting a
turn deduces the next item.  An agenda gives out items from the lightest, by
(cost, rows read, audit), and no deduction makes an item lighter, so an item is
final when it comes out and the search ends with the first complete one.

A long conversation is derived piece by piece.  What all derivations that can
still win have in common is final at once, so a task holds a few hundred turns
and not a whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
PIECE = 256

# The turn that came last, by its role's initial; "" before the first one.  A conversation may end at "" and "a".
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_COMPLETE = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\v\f\r"
_REPAIRED = "conv_id bigint, position bigint, edit string, role string, text string"
_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


@lru_cache(1 << 16)
def lightest(rows: tuple[tuple[str, str], ...], axioms: tuple[tuple[str, int, str], ...], last: bool) -> tuple[tuple[str, int, str], ...]:
    """The lightest derivations over ``rows``, as (last turn, cost, audit).

    ``rows`` are pairs of a role's initial and a fault; ``axioms`` are the
    derivations that lead up to them.  With ``last`` only the lightest
    complete one is returned, else the lightest for each last turn.

    Audits of equal cost over the same rows never start with one another, as
    one would then have more insertions, so comparing them early is safe.
    """
    agenda = [(cost, 0, audit, state) for state, cost, audit in axioms]
    heapq.heapify(agenda)
    final, ends = set(), []
    while agenda:
        cost, read, audit, state = heapq.heappop(agenda)
        if (read, state) in final:
            continue
        final.add((read, state))
        if read == len(rows):
            if not last:
                ends.append((state, cost, audit))
                if len(ends) == len(_NEXT):
                    break
            elif state in _COMPLETE:
                return ((state, cost, audit),)
        else:
            initial, fault = rows[read]
            heapq.heappush(agenda, (cost + DELETE_COST, read + 1, audit + DELETE, state))
            if fault not in ("blank", "duplicate"):
                paid = cost + TRUNCATED_COST * (fault == "truncated")
                if initial in _NEXT[state]:
                    heapq.heappush(agenda, (paid, read + 1, audit + KEEP, initial))
                for role in _NEXT[state].keys() & _ROLES.keys():
                    heapq.heappush(agenda, (paid + REROLE_COST, read + 1, audit + REROLE, role))
        for role in _NEXT[state].keys() & _ROLES.keys():
            heapq.heappush(agenda, (cost + INSERT_COST, read, audit + INSERT, role))
    return tuple(ends)


def _promising(ends: tuple[tuple[str, int, str], ...]) -> tuple[tuple[str, int, str], ...]:
    """Without derivations that can't win: a finished pair can go on like any other, at the price of one system turn."""
    pair = next((cost for state, cost, _ in ends if state == "a"), None)
    return tuple(x for x in ends if pair is None or x[1] <= pair + {"": DELETE_COST, "s": 0}.get(x[0], x[1]))


class _Repair:
    """The edits of one conversation, given out as soon as they are certain."""

    def __init__(self) -> None:
        self.cost = 0

    def edited(self, rows: Iterator[tuple[str, str, str]]) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) for each of ``rows``, which are (role, text, fault), and each inserted turn."""
        waiting, open_ends, before = deque(), (("", 0, ""),), ""
        piece = list(islice(rows, PIECE))
        while True:
            following = list(islice(rows, PIECE))
            waiting.extend(piece)
            ends = lightest(tuple((role[:1], fault) for role, _, fault in piece), open_ends, not following)
            if following:
                ends = _promising(ends)
            sure = commonprefix([audit for _, _, audit in ends])
            for edit in sure:
                role, text = ("", "") if edit == INSERT else waiting.popleft()[:2]
                if edit in (INSERT, REROLE):
                    role = _ROLES["a" if before == "u" else "u"]
                if edit != DELETE:
                    before = role[:1]
                yield edit, role, text
            if not following:
                self.cost = ends[0][1]
                return
            open_ends, piece = tuple((state, cost, audit[len(sure) :]) for state, cost, audit in ends), following


def _faulty(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, with the first fault of each: blank, duplicate, truncated or none."""
    said = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id is not null")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.col("nth") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    return said.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(lo, 1024).columns))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """(id, rows) of each conversation; the rows must be used up before the next one is asked for."""
    rows = _rows(batches)
    ahead = next(rows, None)

    def own(conv_id: int) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv_id:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        yield ahead[0], own(ahead[0])


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1024) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), edit (K kept, R given another role, I inserted), role, text.

    ``turns`` has the columns conv_id, turn, role and text; others are
    ignored.  Turns go in the order of ``turn``, NULL first, ties by role and
    text.  A NULL role or text is empty; rows without a conv_id are left out.

    Blank turns and repeats of an earlier turn go.  Otherwise the cheapest
    edits are taken: another role costs 2, a deletion 3, an inserted empty turn
    2, and a turn that stays without closing punctuation 1.  Of equally cheap
    edits those whose letters (D, I, K, R) come first are taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in _conversations(batches):
                kept = (x for x in _Repair().edited(rows) if x[0] != DELETE)
                yield from ((conv_id, position, *x) for position, x in enumerate(kept))

        yield from _batches(repaired(), ["conv_id", "position", "edit", "role", "text"], [pa.int64(), pa.int64(), *[pa.string()] * 3])

    return _faulty(turns).select("conv_id", "role", "text", "fault").mapInArrow(run, _REPAIRED)


class _Report:
    """What was wrong with one conversation and what was done, counted while its turns pass by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.low = self.high = self.before = None
        self.turns = self.illegal = 0

    def watched(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for turn, role, text, fault in rows:
            self.faults[fault] += 1
            if turn is not None:
                self.low = turn if self.low is None else self.low
                self.turns += turn != self.high
                self.high = turn
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            yield role, text, fault

    def row(self, conv_id: int, rows: Iterator[tuple]) -> tuple:
        repair, audit, digest, parted = _Repair(), [], hashlib.sha256(), ""
        for edit, role, text in repair.edited(self.watched(rows)):
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{parted}{role}:{text}".encode("utf-8", "surrogatepass"))
                parted = "\n"
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *(self.faults[x] for x in ("blank", "duplicate", "truncated")), self.illegal, repair.cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the edits of ``repair_conversations`` and a checksum of the result.

    With ``conversations``, a table with the column conv_id, exactly its
    conversations are reported, also those of which no turn is left.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles don't follow one another.  ``audit`` has a letter per edit, deletions
    included.  ``repaired_sha256`` covers ``role:text`` of each turn, parted by
    line breaks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_Report().row(conv_id, rows) for conv_id, rows in _conversations(batches))
        yield from _batches(rows, [x.split()[0] for x in _REPORT.split(", ")], [*[pa.int64()] * 7, pa.string(), pa.string()])

    found = _faulty(turns).select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, _REPORT)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
    empty = {c: 0 for c in found.columns[1:-2]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, "conv_id", "left").fillna(empty)
