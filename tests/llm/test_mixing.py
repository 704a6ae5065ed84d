"""Source mixing: targets against a plain calculation, and what the mix takes against the targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tickprep.llm.mixing import balanced_rates, document_sizes, mix_documents, plan_mix, weighted_targets

DOCS = "doc_id bigint, text string, source string, size int, copies int, place string"


def shared_out(sizes: dict, weights=(5, 2, 1), share=1.5) -> dict:
    """Targets by dealing the excess again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target = share * sum(sizes.values()), {s: 0.0 for s in sizes}
    while left > 1e-6:
        open_ = [s for s in sizes if target[s] < 2 * sizes[s]]
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in open_)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for k, source in enumerate(["b", "a", None, "é", "Z", "", "c", "d"]):
        lengths = np.minimum(rng.lognormal(4, 1.2, 120 * (5 if k == 1 else 1)).astype(int), 3000)
        rows += [(len(rows) + i, " \t".join(["wörd"] * n) + "\n", source, 7, 7, "x") for i, n in enumerate(lengths)]
    rows += [rows[0]] * 40 + [(None, "one two", "a", 7, 7, "x"), (-1, None, "a", 7, 7, "x"), (-2, " \n", "empty", 7, 7, "x"), (-3, None, "empty", 7, 7, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_its_targets(docs):
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, weighted_targets(sizes)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    total, taken, expected = Counter(), Counter(), defaultdict(set)
    for r in plan:
        assert r.size == len((texts[r.id] or "").split()) and 0 <= r.copies <= 2 and 0 <= r.rate <= 2
        total[r.source] += r.size
        taken[r.source] += r.copies * r.size
        expected[r.source].add((r.source_size, r.target))
    targets = shared_out(total)
    assert len(plan) == docs.count() and len({len(x) for x in expected.values()}) == 1
    for source, target in targets.items():
        (size, found), = expected[source]
        assert size == total[source] and found == pytest.approx(target)
        assert abs(taken[source] - target) <= 5
    again = document_sizes(docs.repartition(7))
    assert Counter(map(tuple, plan)) == Counter(map(tuple, plan_mix(again, weighted_targets(again)).collect()))


def test_rates_are_one_tilt_per_source(spark):
    lengths = [(0, n, 3) for n in (1, 4, 30, 500, 9000)] + [(1, n, 2) for n in (2, 90, 700)] + [(2, 5, 1), (3, 5, 1), (4, 0, 2)]
    size = Counter()
    for place, n, count in lengths:
        size[place] += n * count
    targets = {0: 0.03 * size[0], 1: 1.9 * size[1], 2: 0.0, 3: 10.0, 4: 0.0}
    sources = spark.createDataFrame([(p, str(p), size[p], t) for p, t in targets.items()], "place bigint, source string, source_size bigint, target double")
    found = balanced_rates(spark.createDataFrame(lengths, "place bigint, size bigint, docs bigint"), sources).collect()
    taken, tilt = Counter(), defaultdict(list)
    docs = {p: sum(c for q, _, c in lengths if q == p) for p in targets}
    for r in found:
        taken[r.place] += r.size * r.docs * r.rate
        if r.place < 2:
            tilt[r.place].append(np.log(r.rate / (2 - r.rate)) * (r.size + size[r.place] / docs[r.place]) / r.size)
    assert all(taken[p] == pytest.approx(t, rel=1e-5) for p, t in targets.items())
    assert all(np.allclose(x, x[0], rtol=1e-6) for x in tilt.values())


def test_mixed_rows_keep_all_columns(docs):
    mixed = mix_documents(docs, weights=(1, 3), share=0.8)
    assert mixed.columns == docs.columns
    rows, times = Counter(map(tuple, docs.collect())), Counter(map(tuple, mixed.collect()))
    assert set(times) <= set(rows) and all(n <= 2 * rows[r] for r, n in times.items())
    words = lambda c: sum(n * len((r[1] or "").split()) for r, n in c.items())
    assert words(times) == pytest.approx(0.8 * words(rows), rel=0.01)


def test_nothing_to_mix(spark):
    assert mix_documents(spark.createDataFrame([], DOCS)).collect() == []
    assert mix_documents(spark.createDataFrame([(1, None, None, 1, 1, "")], DOCS)).count() == 1
