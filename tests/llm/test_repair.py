"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tickprep.llm import repair
from tickprep.llm.repair import repair_conversations, repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string, edit string, fault int"
GOOD = re.compile("(s?(ua)+)?")


def faults(rows):
    """The fault of each (role, text)."""
    found, seen = [], set()
    for role, text in rows:
        ending = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, turns) by trying every sequence of edits with few insertions."""
    found, best = faults(rows), []

    def go(i, roles, cost, audit, turns, inserts):
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(rows) and GOOD.fullmatch(roles):
            best.append((cost, audit, turns))
        if inserts < len(rows) + 1:
            for role in ("user", "assistant"):
                go(i, roles + role[0], cost + 2, audit + "I", [*turns, (role, "")], inserts + 1)
        if i < len(rows):
            (role, text), fault = rows[i], found[i]
            go(i + 1, roles, cost + 3, audit + "D", turns, inserts)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                go(i + 1, roles + (role[:1] or "?"), cost + cut, audit + "K", [*turns, (role, text)], inserts)
                for other in ("user", "assistant"):
                    go(i + 1, roles + other[0], cost + 2 + cut, audit + "R", [*turns, (other, text)], inserts)

    go(0, "", 0, "", [], 0)
    return min(best, key=lambda x: x[:2])


def made_up(rng, n):
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["Yes.", "No!", "so", " \n", "Why? ", "und", "Ä."]
    return [(roles[rng.integers(len(roles))], texts[rng.integers(len(texts))]) for _ in range(n)]


@pytest.mark.parametrize("piece", [256, 1, 2])
def test_edits_are_the_cheapest(piece, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = np.random.default_rng(1)
    for k in range(90):
        rows = made_up(rng, k % 5)
        one = repair._Repair()
        edits = list(one.edited((role, text, fault) for (role, text), fault in zip(rows, faults(rows))))
        found = one.cost, "".join(e for e, *_ in edits), [(role, text) for e, role, text in edits if e != "D"]
        assert found == cheapest(rows), rows


def test_pieces_do_not_change_long_conversations(monkeypatch):
    rng = np.random.default_rng(2)
    for n in (40, 300):
        turns = made_up(rng, n)
        rows = [(*r, f) for r, f in zip(turns, faults(turns))]
        results = []
        for piece in (1000, 256, 7, 1):
            monkeypatch.setattr(repair, "PIECE", piece)
            one = repair._Repair()
            results.append((list(one.edited(iter(rows))), one.cost))
        assert all(r == results[0] for r in results)


def test_report_and_repaired_turns(spark):
    rng = np.random.default_rng(4)
    conversations = {i: made_up(rng, i % 5 + 1) for i in range(25)} | {90: [("user", "Why?"), ("assistant", "So.")] * 2}
    turns = [(i, 2 * t, *row, "x", 1) for i, rows in conversations.items() for t, row in enumerate(rows)]
    turns += [(91, None, None, None, "x", 1), (91, None, "user", "Hm.", "x", 1), (None, 1, "user", "Lost.", "x", 1)]
    df = spark.createDataFrame(turns, TURNS).repartition(5)
    every = spark.createDataFrame([(i,) for i in [*conversations, 91, 92, 92, None]], "conv_id bigint")
    report = {r.conv_id: r for r in repair_report(df, every).collect()}
    assert set(report) == {*conversations, 91, 92}
    kept = {}
    for r in sorted(repair_conversations(df).collect(), key=lambda r: (r.conv_id, r.position)):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, rows in conversations.items():
        cost, audit, after = cheapest(rows)
        found, r = faults(rows), report[i]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (len(rows) - 1, *map(found.count, ("blank", "duplicate", "truncated")))
        assert (r.illegal, r.cost, r.audit) == (sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in after).encode()).hexdigest()
        assert kept.get(i, []) == after
    assert (report[91].gaps, report[91].blank, report[91].audit) == (0, 1, "DKI")
    assert tuple(report[92])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).collect() == []
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
