"""Merging sorted runs of strings without comparing known common prefixes again.

Sorted runs are front-coded: each string is stored as the length of the
prefix it shares with the one before, and the rest.  A loser tree merges
them.  Every waiting string knows how many bytes it shares with the string
that left the tree last; of two strings the one sharing more comes first,
and only on a tie are bytes compared, from that length on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """A sorted run: shared prefix lengths, lengths of the rests, the rests end to end (lengths up to 65,535)."""

    shared: bytes
    rest: bytes
    data: bytes


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share, given that they share the first ``known``."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    if known >= end:
        return end
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(strings: list[bytes]) -> Run:
    shared = [0] + [common_prefix(a, b) for a, b in zip(strings, strings[1:])]
    rests = [s[k:] for s, k in zip(strings, shared)]
    return Run(np.array(shared[: len(strings)], "<u2").tobytes(), np.fromiter(map(len, rests), "<u2", len(rests)).tobytes(), b"".join(rests))


def decode(run: Run) -> Iterator[tuple[int, bytes]]:
    """The strings of a run with the prefix length each shares with the one before."""
    at, text = 0, b""
    for shared, rest in zip(np.frombuffer(run.shared, "<u2").tolist(), np.frombuffer(run.rest, "<u2").tolist()):
        text = text[:shared] + run.data[at : at + rest]
        at += rest
        yield shared, text


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, int, int]]:
    """All strings in order: (bytes shared with the one before, string, run, place in the run)."""
    sources = [decode(run) for run in runs]
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    # A waiting string: [bytes shared with the last winner, string, run, place]; None when a run has ended.
    heads: list[list | None] = [None] * leaves
    for r, source in enumerate(sources):
        first = next(source, None)
        heads[r] = [0, first[1], r, 0] if first else None
    losers: list[list | None] = [None] * leaves

    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        first, second = (a, b) if (a[1][n:], a[2]) <= (b[1][n:], b[2]) else (b, a)
        second[0] = n
        return first, second

    level = heads
    while len(level) > 1:
        half, up = len(level) // 2, []
        for k in range(half):
            winner, losers[half + k] = play(level[2 * k], level[2 * k + 1])
            up.append(winner)
        level = up
    winner = level[0]
    while winner is not None:
        yield tuple(winner)
        r, following = winner[2], next(sources[winner[2]], None)
        winner = [following[0], following[1], r, winner[3] + 1] if following else None
        node = (leaves + r) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
