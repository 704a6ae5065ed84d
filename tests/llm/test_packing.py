"""Packing plans against plain best fit, and token ids of words that lower-casing changes."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickprep.llm.packing import CAPACITY, _best_fit, _WordTokenizer, plan_sequences

RNG = np.random.default_rng(0)
HISTOGRAMS = {
    "all lengths": Counter(RNG.integers(1, 4097, 2000).tolist()),
    "middle lengths": Counter(RNG.integers(1000, 2001, 2000).tolist()),
    "short and long": Counter(np.minimum(RNG.lognormal(5.5, 1.2, 30000).astype(int) + 1, 4096).tolist()),
    "three lengths": {1500: 1000, 1300: 900, 700: 3000},
    "one length": {3000: 7},
    "nothing": {},
}


@pytest.mark.parametrize("name", HISTOGRAMS)
def test_plan_places_every_piece_and_is_never_worse_than_best_fit(name):
    counts = dict(HISTOGRAMS[name])
    plan, placed = plan_sequences(counts), Counter()
    for lengths, copies in plan:
        assert copies > 0 and sum(length * times for length, times in lengths) <= CAPACITY
        placed.update({length: times * copies for length, times in lengths})
    assert placed == Counter(counts)
    sequences = sum(c.copies for c in plan)
    assert sequences <= sum(c.copies for c in _best_fit(counts, CAPACITY))
    if name == "middle lengths":
        assert sequences < 790  # best fit needs 810


def test_word_by_word_ids_are_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["İSTANBUL BELEDİYESİ.", "İ,", "İa. aİ.", "it's, OK.", "(a), b.", "end.\nnext,\ttab", "A.B. c..", "naïve. É,", "”, 1, 2.", "ǅ. ß,", ""]
    whole = Tokenizer.from_file(path)
    for some in (texts, texts[::-1]):
        ids = _WordTokenizer(path)(some)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [whole.encode(t, add_special_tokens=False).ids for t in some]


def test_signs_capitals_and_rare_letters_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        "word%%% word!!, word?! word_ _word w|o|r|d word's. word'. 'word' don't!",
        "ΟΔΟΣ ΟΔΟΣ. ὀδός Ά, Ώ.",
        "École. ÉCOLE%%% \u212bngstr\u00f6m, \u2126. \u212a!",
        "\u0958\u093e. \u1112\u1161\u11ab, 한국어. 漢字。 漢字. \u0e01\u0e33.",
        "a\u00a0b. \u3000c\u2028d, x\x1cy ½. ²! 3rd. +1 (716) 555-8176",
        " \t\r\n",
        "<|endoftext|>. e\u0301.",
    ]
    whole = Tokenizer.from_file(path)
    for some in (texts, texts[::-1], [w for t in texts for w in t.split(" ")], [None, *texts], []):
        ids = _WordTokenizer(path)(some)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [whole.encode(t or "", add_special_tokens=False).ids for t in some]


def test_a_known_word_is_not_encoded_again_for_its_signs_or_capitals(monkeypatch):
    reader = _WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word, signs = reader(["straßenbahn", "."])
    monkeypatch.setattr(reader, "_encode_letters", lambda words: pytest.fail(f"encoded again: {words}"))
    assert reader(["Straßenbahn. STRAßENBAHN."]) == [2 * (word + signs)]
