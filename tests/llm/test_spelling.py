"""Spelling variants against plain Python on made-up words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tickprep.llm.spelling import group_spellings, letter_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    """The expected rows, by comparing every word with every other."""
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x), default=None) for w, xs in near.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def misspelt(rng, word: str) -> str:
    i, letter = int(rng.integers(len(word))), "aeèß"[rng.integers(4)]
    return [word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]][rng.integers(3)]


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(["ba", "no", "tié", "re", "s", "oo"], 4)) for _ in range(25)] + ["aaaaaaaa", "zzzzzzzzzz" * 30]
    counts = Counter({w: int(rng.integers(2, 3000)) for w in base})
    for _ in range(4):
        counts.update({misspelt(rng, w): int(rng.integers(1, 90)) for w in list(counts)})
    rows = [(w, n, 1) for w, n in counts.items()] + [(w, 0, 2) for w in base] + [(None, 5, 3), ("", 9, 3)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n bigint, form int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = grouped(counts)
    assert {tuple(r) for r in found.collect()} == {(w, *x) for w, x in expected.items()}
    assert any(x[0] and x[1] != x[0] for x in expected.values())  # some chain has two steps


def test_letter_runs_keep_all_occurrences(spark):
    texts = [(1, "Été ÉTÉ, don't 7x×y naïve-naïve"), (1, "don"), (2, None), (3, ""), (None, "1 2 Ωmega"), (4, "word " * 5000 + "Word")]
    found = letter_runs(spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id bigint, text string, word string, n int"))
    expected = Counter()
    for i, text in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[i, re.sub("[A-Z]", lambda m: m[0].lower(), w)] += 1
    total = Counter()
    for r in found.collect():
        total[r.id, r.word] += r.n
    assert total == expected


def test_no_words(spark):
    assert group_spellings(letter_runs(spark.createDataFrame([], "doc_id bigint, text string"))).collect() == []
