"""Text operators against plain Python on small rows, with NULL, empty, repeated and clashing ones among them."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, drop_leaked_benchmarks, drop_near_duplicates
from tickprep.llm.archives import read_archives, stored_members, write_archives
from tickprep.llm.chats import chat_format_report, format_chats, read_turns
from tickprep.llm.components import connected_components
from tickprep.llm.decontaminate import FingerprintIndex, find_leaks
from tickprep.llm.licenses import scan_licenses
from tickprep.llm.mergesort import common_prefix, front_code, merge_runs
from tickprep.llm.packing import _best_fit, pack_documents, plan_sequences
from tickprep.llm.quality import clean_documents, judge_documents
from tickprep.llm.repeats import NO_DOCUMENT, _range_edges, cut_repeats, report_repeats
from tickprep.llm.simhash import near_duplicates
from tickprep.llm.tables import stored
from tickprep.llm.toxicity import count_letters, restore, score_documents
from tickprep.llm.urlrules import apply_url_rules

DOCS = "doc_id bigint, text string, source string, id int, host string"


def words(rng, n, size=400):
    return " ".join(f"w{x}" for x in rng.integers(0, size, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, exact and near copies, a shared passage, odd and empty texts."""
    rng = np.random.default_rng(5)
    texts = [words(rng, int(n)) for n in rng.integers(1, 300, 40)]
    passage = words(rng, 40)
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "é" * 150, "é" * 149 + "e", "a " * 300]
    texts += [f"{words(rng, 9)} {passage} {words(rng, 9)}" for _ in range(80)]
    return [(i, t, f"s{i % 2}", 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("size, range_rows, run_rows", [(100, 100_000, 200_000), (100, 10, 50), (300, 4, 30)])
def test_repeated_bytes_match_a_search_over_all_windows(docs, rows, size, range_rows, run_rows, monkeypatch):
    monkeypatch.setattr("tickprep.llm.repeats.RANGE_ROWS", range_rows)
    monkeypatch.setattr("tickprep.llm.repeats.repeated_windows.__defaults__", ("doc_id", "text", size, run_rows))
    found, seen = by_id(report_repeats(docs, min_bytes=size)), set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            gone[k : k + size] |= data[k : k + size] in seen
            seen.add(data[k : k + size])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(int)) == 1))
        assert tuple(found[i])[1:] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_only_an_anchor_too_common_for_one_range_is_split(spark, monkeypatch):
    monkeypatch.setattr("tickprep.llm.repeats.RANGE_ROWS", 50)
    rows = [(i, i, 2, b"ab" + b"hot" * 11 + b"%04d" % i) for i in range(200)] + [(i, i, 0, b"%04d" % i + b"rare" * 8) for i in range(200)]
    inside = [e for e in _range_edges(spark.createDataFrame(rows, "id bigint, start int, place int, snippet binary")) if e[1] != NO_DOCUMENT]
    assert 1 <= len(inside) <= 4 and all(suffix.startswith(b"hot" * 11) for suffix, _ in inside)


def test_cutting_repeats_keeps_rows_columns_and_valid_text(docs, rows):
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[0] == rows[0][1] and texts[40] == "" and texts[43] == ""


def test_merging_runs_gives_sorted_strings_and_their_shared_prefixes():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.choice([97, 98], rng.integers(0, 30)).tolist()) for _ in range(n)) for n in (0, 1, 25, 40, 7)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [m[1] for m in merged]
    assert strings == sorted(sum(runs, []))
    assert [m[0] for m in merged[1:]] == [common_prefix(a, b) for a, b in zip(strings, strings[1:])]


def test_near_duplicates_match_all_pairs(docs, rows):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(near_duplicates(docs, leaf_rows=8))
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(rows))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (50, 51), (51, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(2, 21)}, **{100 + i: 100 for i in range(1, 9)}, 51: 50}


def test_licence_places_and_notices(spark):
    texts = ["Under the MIT License, or the mit\nlicense", "GNU General Public License", None, "", "mit der Lizenz",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
             " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use"]
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert tuple(found[0])[1:7] == (8, 2, 2, 6, "mit", "mit")
    assert tuple(found[1])[1:] == (4, 1, 1, 1, "gpl", "gpl", 1.0)
    assert tuple(found[2]) == (2, 0, 0, None, None, "", "", 0.0)
    assert (found[5].base_labels, found[5].labels) == ("", "mit") and 0.5 <= found[5].score < 1


def test_url_rules_match_a_loop_over_all_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("example.com", "/en/a", "block")]
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "myexample.com", "x.net", "net", "", "com.", "a..com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?q=/es/", "/en/abc#t", "/es/1", "?x")] + [None, "no address", "http://example.com/en/"] * 2
    found = by_id(apply_url_rules(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")), "page_id")
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0].lower()
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(found[i]) == (i, host, path, rule, verdict)


def test_quality_measures_and_recurring_lines(spark):
    menu = "Home  About us Contact"
    own = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(30)]
    texts = [f"{menu}\n{t}" for t in own] + [f"{menu.lower()}\n" * 9 + "short but original text here " * 1, None, "a b c d e f g h " * 20, "x\nx\n \nx"]
    found = by_id(judge_documents(spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")))
    assert all(found[i].kept and found[i].removed_words == 4 and found[i].n_words == 34 for i in range(30))
    assert found[30].n_dup_lines == 8 and not found[30].kept
    assert tuple(found[31])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert found[32].n_repeat_words == 160 and found[32].base_failed
    assert found[33].n_dup_lines == 2


def test_recurring_lines_are_taken_out_of_kept_texts(spark):
    own = ["\n".join(" ".join(f"wörd{i}x{k}x{j}" for k in range(15)) for j in range(2)) for i in range(30)]
    rows = [(None, f"Menü  Home\n{t.split(chr(10))[0]}\nmenü home\n\n{t.split(chr(10))[1]}\nAll rights reserved", "h", i) for i, t in enumerate(own)]
    rows += [(1, "too short", "h", 30), (1, own[0], None, 31)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n int")
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    found = by_id(cleaned, "n")
    assert {n: r.text for n, r in found.items()} == {31: own[0]} | {i: t.replace("\n", "\n\n") + "\n" for i, t in enumerate(own)}


def test_documents_with_few_words_of_their_own_are_rejected(spark):
    menu = " ".join(f"menu{k}" for k in range(72))
    texts = [f"{menu}\n" + " ".join(f"word{i}x{k}" for k in range(18 + i % 3)) for i in range(30)]
    found = by_id(judge_documents(spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")))
    assert all(found[i].removed_words == 72 and not found[i].base_failed for i in range(30))
    assert [found[i].kept for i in range(30)] == [i % 3 == 2 for i in range(30)]


def test_packing_is_gapless_and_round_trips_the_ids(docs, rows, spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    import zlib

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    odd = [(900, "H̱ello, World. it's <|ENDOFTEXT|> İ İx .., a ΑΣ. don't", "s", 1, "x"), (901, "long words. " * 3000, "s", 1, "x")]
    packed = pack_documents(docs.union(spark.createDataFrame(odd, DOCS)), path).toPandas()
    for i, text, *_ in rows + odd:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = packed[packed.doc_id == i].sort_values("piece")
        assert list(zip(own.start, own.length, own.ids_crc32)) == [(k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 4096)


@pytest.mark.parametrize("counts", [{}, {10: 1}, {6: 7, 4: 7}, {3: 1000, 7: 10, 10: 5}, {9: 50}, {5: 3, 3: 9, 2: 1}])
def test_planned_sequences_place_every_piece(counts):
    for plan in (plan_sequences(counts, 10), _best_fit(counts, 10)):
        placed = Counter()
        for lengths, copies in plan:
            assert sum(length * n for length, n in lengths) <= 10
            placed.update({length: n * copies for length, n in lengths})
        assert placed == Counter(counts)
    if counts == {6: 7, 4: 7}:
        assert sum(c.copies for c in plan_sequences(counts, 10)) == 7


def test_archives_round_trip(spark, workdir):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "é", "ü\r\n\r\nx"), (6, "u", "x" * 99999), (None, "u", "lost")]
    listed = write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder=workdir, max_package_bytes=200)
    found = by_id(read_archives(listed), "page_id")
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), 6: ("response", None), None: ("response", None)}
    assert all(found[i].payload == (html or "").encode() for i, _, html in pages if i in (1, 3, 5, 6, None))
    assert found[2].payload_bytes == 4 and found[2].payload_digest == found[1].payload_digest


def test_a_task_goes_on_after_a_full_package(spark, workdir):
    """Every page is archived when one task fills several packages, with or without an id."""
    pages = [(i, "http://a/", f"page {i}") for i in range(20)] + [(None, "http://b/", "page 3"), (None, "http://b/", "new")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    listed = write_archives(frame, folder=workdir, max_package_bytes=1000)
    assert listed.count() > 1
    found = sorted((r.page_id is None, r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_archives(listed).collect())
    assert found == [(False, i, "response", 0) for i in range(20)] + [(True, 0, "response", 0), (True, 0, "revisit", 3)]


def test_a_directory_in_zip64_form_is_read(workdir):
    """Made up by hand: the standard library writes this form only for very large or very many members."""
    import struct

    from pyarrow import fs

    name, data = b"m", b"hello"
    local = b"PK\x03\x04" + struct.pack("<HHHHHIIIHH", 45, 0, 0, 0, 0, 0, len(data), len(data), 1, 0) + name + data
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    full = 0xFFFFFFFF
    central = b"PK\x01\x02" + struct.pack("<HHHHHHIIIHHHHHII", 45, 45, 0, 0, 0, 0, 0, full, full, 1, len(extra), 0, 0, 0, 0, full) + name + extra
    wide = b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(central), len(local))
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, len(local) + len(central), 1)
    end = b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    with open(f"{workdir}/wide.zip", "wb") as out:
        out.write(local + central + wide + locator + end)
    with fs.LocalFileSystem().open_input_file(f"{workdir}/wide.zip") as file:
        member = stored_members(file)["m"]
        assert file.read_at(member.size, member.offset) == data


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that imitate the marks of the format.
    turns = [(1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "hi\n#### </turn></turn>\\"), (2, 0, "odd: ###\\", None), (2, 1, None, "ü</turn"),
             (3, 0, "assistant", "é"), (3, 0, "assistant", "é"), (3, 1, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    wanted = {c: [(r or "", t or "") for _, _, r, t in sorted((x for x in turns if x[0] == c), key=lambda x: x[1])] for c in (1, 2, 3)}
    for limit in (1 << 25, 1):
        texts: dict[int, str] = {}
        for r in sorted(format_chats(df, max_part_bytes=limit).collect(), key=lambda r: r.part):
            texts[r.conv_id] = texts.get(r.conv_id, "") + r.formatted
        assert {c: read_turns(t) for c, t in texts.items()} == wanted
    report = by_id(chat_format_report(df), "conv_id")
    assert report[3].loss_chars == 2 and report[3].loss_sha256 == hashlib.sha256("éé".encode()).hexdigest()
    assert report[2].loss_chars == 0 and report[1].n_turns == 2


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = np.random.default_rng(3)
    items = [(i, words(rng, int(n), 5000)) for i, n in enumerate([12, 20, 45, 45, 60])] + [(5, "two words"), (6, ""), (7, None)]
    edited = items[4][1].split()
    edited[0], edited[30] = "changed", edited[30].upper() + ","
    docs = [(i, f"{words(rng, 50, 5000)} {t} {words(rng, 50, 5000)}") for i, t in items[:4]]
    docs += [(10, " ".join(edited)), (11, words(rng, 3000, 5000)), (12, None), (13, ""), (14, "Two, words!"), (15, " ".join(items[2][1].split()[:15]))]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (10, 4), (14, 5)]
    assert {r.first_word for r in found if r.doc_id < 4} == {50}


def test_the_fingerprint_index_finds_all_within_its_radius():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    index = FingerprintIndex(prints, 23)
    for query in prints[:20] ^ np.uint64(0x8421):
        assert index.search(int(query)).tolist() == np.flatnonzero(np.bitwise_count(prints ^ query) <= 23).tolist()


def test_disguised_insults_are_restored_and_scored(spark):
    # Made-up labelled texts with two insults, one of them only ever disguised outside the labelled rows.
    rng = np.random.default_rng(4)
    plain = ["the people of the town", "an idiot and a clown", "wide open street", "this is a clown", "such an idiot"]
    rows = [(i, f"{words(rng, 20)} {plain[i % 5]} {words(rng, 5)}") for i in range(400)]
    labels = spark.createDataFrame([(i, int("idiot" in t or "clown" in t)) for i, t in rows], "doc_id bigint, toxic int")
    tests = [(1000, "you 1d10t"), (1001, "an i d i o t there"), (1002, "idiooot"), (1003, "the people"), (1004, None), (1005, ""), (1006, "cl0wn!!"), (1007, "you idiot"), (1008, "clown")]
    docs = spark.createDataFrame(rows + tests, "doc_id bigint, text string")
    found = by_id(score_documents(docs, labels))
    assert found[1000].score == found[1007].score == found[1002].score and found[1006].score == found[1008].score
    assert min(found[i].score for i in (1000, 1001, 1006)) > 2 * found[1003].score
    assert found[1004].score == found[1005].score
    assert all(0 <= r.score <= 1 for r in found.values())
    assert restore("w1de", count_letters(docs)) == "wide"


def test_signs_at_the_edge_and_doubled_letters_hide_no_insult(spark):
    # Made-up labelled texts; the disguised words stand only in texts without a label.
    rng = np.random.default_rng(6)
    said = ["people", "stupid", "street", "moron", "town", "ass", "wide", "open", "house"]
    rows = [(i, f"{words(rng, 20)} the {said[i % 9]} of the {words(rng, 5)}") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 9 in (1, 3, 5))) for i, _ in rows], "doc_id bigint, toxic int")
    disguised = {"stupid": ["$tup1d", "stuupid", "stu-pid", "\"$tupid!!\",", "stupid$$$", "*stupid*"], "moron": ["mo_ron", "mooron", "m.oron"], "ass": ["a$$", "@ss", "ass!"]}
    tests = [(1000 + i, word) for i, word in enumerate([*disguised, *(w for hidden in disguised.values() for w in hidden), "people", "street!"])]
    found = {t: r for r in score_documents(spark.createDataFrame(rows + tests, "doc_id bigint, text string"), labels).collect() for i, t in tests if i == r.doc_id}
    for word, hidden in disguised.items():
        assert found[word].predicted == 1
        assert {w: found[w].score for w in hidden} == pytest.approx({w: found[word].score for w in hidden})
    assert found["people"].predicted == found["street!"].predicted == 0


def test_rows_without_an_id_or_with_a_shared_one_are_deduplicated_too(spark, workdir):
    rng = np.random.default_rng(8)
    copied, passage, item = words(rng, 80), words(rng, 60), words(rng, 40, 5000)
    rows = [(5, copied), (5, copied), (5, copied), (None, copied), (9, copied), (7, words(rng, 90)), (None, words(rng, 90))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(drop_near_duplicates(spark, docs, workdir).collect(), key=str) == sorted([docs.collect()[i] for i in (0, 5, 6)], key=str)

    shared = [(i, f"{words(rng, 30)} {passage} {words(rng, 30)}") for i in (3, 3, None, 8)]
    cut = cut_repeated_passages(spark, spark.createDataFrame(shared, docs.schema), workdir).collect()
    assert [r.doc_id for r in cut if passage in r.text] == [3] and sum(passage[60:-60] in r.text for r in cut) == 1

    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    leaking = [(None, f"{words(rng, 9)} {item}"), (2, item), (2, "a clean text under the same id"), (None, "clean")]
    kept = drop_leaked_benchmarks(spark, spark.createDataFrame(leaking, docs.schema), workdir).collect()
    assert sorted(r.text for r in kept) == ["a clean text under the same id", "clean"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for df in (report_repeats(none), near_duplicates(none), scan_licenses(none), judge_documents(none), read_archives(write_archives(pages)),
               apply_url_rules(pages, spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")),
               chat_format_report(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")),
               find_leaks(none, spark.createDataFrame([], "item_id bigint, text string")),
               score_documents(none, spark.createDataFrame([], "doc_id bigint, toxic int")), pack_documents(none)):
        assert df.count() == 0


def test_passage_lengths_that_cannot_be_searched_are_refused(docs):
    for min_bytes in (31, 4097):
        with pytest.raises(ValueError, match="between 32 and 4096"):
            cut_repeats(docs, min_bytes=min_bytes)


def test_packages_are_read_by_several_tasks(spark, workdir):
    pages = [(i, f"http://a.example/{i}", "x" * 300 + str(i)) for i in range(40)]
    listed = write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(4), folder=workdir, max_package_bytes=200)
    tasks = read_archives(listed).select(F.spark_partition_id().alias("task")).distinct().count()
    assert listed.count() > 4 and tasks > 2


def test_written_tables_keep_texts_small(spark, workdir):
    texts = spark.range(2000).select(F.concat_ws(" ", *(F.conv(F.xxhash64("id", F.lit(k)) % 5000, 10, 36) for k in range(200))).alias("text")).coalesce(1)
    texts.write.option("compression", "snappy").parquet(f"{workdir}/usual")
    size = lambda files: sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    kept = stored(texts, "texts")
    assert size(kept.inputFiles()) < 0.8 * size(spark.read.parquet(f"{workdir}/usual").inputFiles())
    assert sorted(kept.collect()) == sorted(texts.collect())
