"""Licence notices in documents, found through a positional index of rare words.

A handful of licence templates is indexed by word and position.  Per file
only the rarest word of each template's key phrase is looked up (rarity is
measured over the corpus: "mit" is a common German word, "license" is not);
the other words must then stand at the same relative positions, and the key
phrases must be there word for word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.llm.tables import table


class Template(NamedTuple):
    """A licence text, the label it stands for, and phrases that must be in a match word for word."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Names of licences; a place where one stands is a mention.
MENTIONS = (
    Template("mit", "mit license", ("mit license",)),
    Template("apache", "apache license", ("apache license",)),
    Template("gpl", "general public license", ("general public license",)),
)

# Opening words of the public licence texts and of their usual file headers.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("for any purpose with or without fee",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software",
        ("free and unencumbered software",),
    ),
    Template("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Template("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_FOUND = (
    "id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
    " base_labels string, labels string, score double"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of any other non-ASCII character."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class _Entry(NamedTuple):
    label: str
    mention: bool
    words: list[bytes]
    phrases: list[tuple[int, list[bytes]]]  # position in the template, words
    anchor: int  # position of the rarest word of the first phrase


def _position(words: list[bytes], phrase: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


class LicenceIndex:
    """Templates by their rarest key word, with word weights from document counts."""

    def __init__(self, mentions: tuple[Template, ...], notices: tuple[Template, ...], counts: dict[bytes, int], docs: int):
        self.weight = {w: math.log((docs + 1) / (counts.get(w, 0) + 1)) + 1e-9 for w in vocabulary(mentions + notices)}
        self.postings: dict[bytes, list[_Entry]] = {}
        for template in mentions + notices:
            words = words_of(template.text)
            phrases = [(_position(words, words_of(p)), words_of(p)) for p in template.phrases]
            at, first = phrases[0]
            anchor = max(range(at, at + len(first)), key=lambda i: self.weight[words[i]])
            self.postings.setdefault(words[anchor], []).append(_Entry(template.label, template in mentions, words, phrases, anchor))

    def matches(self, words: list[bytes]) -> Iterator[tuple[_Entry, int, float]]:
        """Each template found in ``words``: the entry, where its text starts, and its share of matched weight."""
        if self.postings.keys().isdisjoint(words):
            return
        for i, word in enumerate(words):
            for entry in self.postings.get(word, ()):
                start = i - entry.anchor
                if all(start + at >= 0 and words[start + at : start + at + len(p)] == p for at, p in entry.phrases):
                    both = [(self.weight[w], 0 <= start + k < len(words) and words[start + k] == w) for k, w in enumerate(entry.words)]
                    yield entry, start, sum(x for x, same in both if same) / sum(x for x, _ in both)


def vocabulary(templates: tuple[Template, ...]) -> set[bytes]:
    return {w for t in templates for w in words_of(t.text)}


def _found_in(index: LicenceIndex, text: str | None, min_share: float) -> tuple:
    words = words_of(text)
    places, base, labels, score = [], set(), set(), 0.0
    for entry, start, share in index.matches(words):
        if entry.mention:
            places.append(start)
            base.add(entry.label)
        if entry.mention or share >= min_share:
            labels.add(entry.label)
            score = max(score, min(1.0, share))
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    mentions: tuple[Template, ...] = MENTIONS,
    notices: tuple[Template, ...] = NOTICES,
    min_share: float = 0.5,
) -> DataFrame:
    """One row per document: mentions of licences by name, and all licences its text carries.

    ``n_base`` counts every place where the name of a licence stands,
    ``first_word`` and ``last_word`` are the smallest and largest of them
    (words counted from 0, NULL without any).  ``labels`` adds the licences
    whose notice matches with at least ``min_share`` of its word weight.
    ``score`` is the best matched share, 0 without a match.  NULL and empty
    texts have no words and no labels; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = vocabulary(mentions + notices)

    def count_documents(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen[b""] += 1
                seen.update(known.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    # At most one row per template word.
    counts = {bytes(r.word): r.n for r in texts.select("text").mapInArrow(count_documents, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = LicenceIndex(mentions, notices, counts, counts.pop(b"", 0))
    names = [x.split()[0] for x in _FOUND.split(", ")]
    types = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64()]

    def scan(batches):
        for batch in batches:
            rows = [_found_in(index, text.as_py(), min_share) for text in batch.column("text")]
            columns = [pa.array([r[k] for r in rows], types[k + 1]) for k in range(7)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=names)

    return texts.mapInArrow(scan, _FOUND).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences named or carried by each document, so that training sets can leave some of them out."""
    return scan_licenses(table(spark, base, "documents"))
