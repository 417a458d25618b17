"""Small cases for the corpus operators; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cadence.llm import (bpe_trie, decontaminate, jaccard_join, licence_scan, quality_rules, substring_dedup,
                         suffix_dedup, token_files, token_lengths, toxicity)
from cadence.llm.plans import vocabulary_path

ODD = [None, "", "  \n ", "a", "Same text. " * 30, "Same text. " * 30, "naïve café 日本 \U0001F642 <|endoftext|> it's 12", "x" * 3000,
       "tab\tand  two spaces \n\n end "]


def frame(spark, texts, extra=True):
    """Documents with columns whose names operators might use themselves."""
    rows = [(i, t, "en", "s", i, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, start long, size string")
    return docs if extra else docs.select("doc_id", "text")


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def passages():
    """Documents that share runs of words, some shorter and some longer than the windows."""
    rng = random.Random(5)
    shared = [words(rng, n) for n in (30, 49, 50, 51, 80, 200)]
    docs = []
    for _ in range(60):
        parts = words(rng, rng.randrange(60))
        for _ in range(rng.randrange(4)):
            parts += rng.choice(shared) + words(rng, rng.randrange(30))
        docs.append(" ".join(parts))
    return ODD + docs + docs[:3]


def test_ids_and_decoded_text_equal_the_tokenizer(spark):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe_trie.encode_documents(frame(spark, ODD), path).collect()}
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe_trie, "CACHED_CHUNKS", 3)
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe_trie.WordEncoder(f.read())
    encode, asked = encoder.encode_words, []
    monkeypatch.setattr(encoder, "encode_words", lambda words: encode(asked.extend(words) or words))
    for other in ("one", "two", "three", "four", "five", "six", "seven", "eight"):
        encoder.ids_of(["common", other])
    assert asked.count("common") == 1


def test_pipeline_returns_the_ids_of_every_document(spark, tmp_path):
    import corpus_pipeline
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    got = {r.doc_id: r.ids for r in corpus_pipeline.encode(spark, frame(spark, ODD), str(tmp_path)).collect()}
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}


def test_token_files_hold_what_was_encoded(spark, tmp_path):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(frame(spark, ODD), str(tmp_path / "files"), path)
    shards = spark.read.parquet(str(tmp_path / "files"))
    got = {r.doc_id: r for r in token_files.read_token_digests(shards).collect()}
    wanted = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in ODD]
    start = 0
    for i, ids in enumerate(wanted):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for shard in shards.collect():
        for k, doc_id in enumerate(shard.doc_ids):
            assert token_files.read_document(shard.asDict(), k).tolist() == wanted[doc_id].tolist()


def test_grammar_rules_give_back_the_ids():
    rng = np.random.default_rng(1)
    ids = rng.choice(np.arange(50), 5000, p=np.arange(1, 51) / np.arange(1, 51).sum()).astype(np.uint16)
    ids[100:400] = 7
    symbols, rules, ends = token_files.compress(ids, np.array([150, 150, 5000]), 50)
    assert len(symbols) < len(ids) and len(rules)
    assert token_files.expand(symbols, rules, 50).tolist() == ids.tolist()
    assert token_files.expand(symbols[:ends[0]], rules, 50).tolist() == ids[:150].tolist()
    sizes = token_files.expansion_lengths(rules, 50)
    assert all(len(token_files.expand(np.array([50 + i]), rules, 50)) == n for i, n in enumerate(sizes))


def test_context_totals_follow_from_lengths(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    rows = token_lengths.context_totals(token_lengths.length_histogram(frame(spark, ODD), path)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.n_documents == lengths.count(r.n_tokens)
        assert r.documents_at_least == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def expected_removal(texts, size, start_counts):
    """Symbols covered by windows that ``start_counts`` calls repeated."""
    out = []
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for j in range(len(text) - size + 1):
            if start_counts(i, tuple(text[j:j + size])):
                gone[j:j + size] = [True] * size
        out.append(gone)
    return out


@pytest.mark.parametrize("shard", [1000, 1])
def test_earlier_passages_equal_brute_force(spark, passages, shard):
    """A shard limit of 1 sends all anchors the way of those with too many surroundings."""
    texts = [(t or "").encode().split() for t in passages]
    first = {}
    for i, text in enumerate(texts):
        for j in range(len(text) - 49):
            first.setdefault(tuple(text[j:j + 50]), i)
    gone = expected_removal(texts, 50, lambda i, window: first[window] < i)
    found = substring_dedup.earlier_passages(frame(spark, passages), shard=shard).collect()
    got = [[False] * len(t) for t in texts]
    for r in found:
        for k in range(max(0, r.start), min(r.stop, len(texts[r.doc_id]))):
            got[r.doc_id][k] = True
    assert got == gone


@pytest.mark.parametrize("find", [substring_dedup.earlier_passages, suffix_dedup.repeated_strings])
def test_tasks_need_one_python_worker_at_a_time(spark, capsys, find):
    """Workers live on after their tasks, so a second one for each would take memory from all that follows."""
    find(frame(spark, ODD)).explain()
    steps = capsys.readouterr().out.split("MapInArrow")
    assert len(steps) > 3 and all("Exchange" in between for between in steps[1:-1])


def test_search_for_passages_starts_no_workers_of_another_kind(spark, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "'some text' AS text")
    benchmark = spark.createDataFrame([(7, "a passage of the benchmark")], "item_id long, text string")
    decontaminate.find_passages(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ExistingRDD" not in plan


@pytest.mark.parametrize("shard", [1000, 1])
def test_repeated_section_is_removed_at_all_its_places(spark, shard):
    """The earlier document has only a part of the section that the later one repeats."""
    rng = random.Random(12)
    section = words(rng, 300)
    texts = [" ".join(words(rng, 20) + section[120:180] + words(rng, 20)),
             " ".join(sum((words(rng, 10) + section for _ in range(3)), []))]
    gone = set()
    for r in substring_dedup.earlier_passages(frame(spark, texts), shard=shard).collect():
        assert r.doc_id == 1
        gone.update(range(r.start, r.stop))
    assert gone == {310 * k + 10 + i for k in range(3) for i in range(120, 180)}


@pytest.mark.parametrize("bucket", [100_000, 1])
def test_repeated_strings_equal_brute_force(spark, passages, bucket):
    from collections import Counter
    texts = [(t or "").encode() for t in passages]
    counts = Counter(tuple(t[j:j + 200]) for t in texts for j in range(len(t) - 199))
    gone = expected_removal(texts, 200, lambda i, window: counts[window] > 1)
    got = [[False] * len(t) for t in texts]
    for r in suffix_dedup.repeated_strings(frame(spark, passages), bucket=bucket).collect():
        for k in range(max(0, r.start), min(r.stop, len(texts[r.doc_id]))):
            got[r.doc_id][k] = True
    assert got == gone


def test_removing_passages_keeps_columns_and_clean_texts(spark, passages):
    docs = frame(spark, passages)
    out = substring_dedup.remove_passages(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == len(passages) and rows[8].text == passages[8] and rows[8].size == "kept"
    assert rows[len(passages) - 1].text == "" or len((passages[2 + len(ODD)] or "").split()) < 50


def near_copies(rng, n, edits):
    base = words(rng, n)
    return [" ".join(w if rng.random() > e else "edit" + str(rng.random()) for w in base) for e in edits]


@pytest.mark.parametrize("percent", [75, 50])
def test_near_duplicates_equal_brute_force(spark, percent):
    rng = random.Random(3)
    texts = list(ODD)
    for n in (4, 9, 30, 60, 100, 140, 400):
        texts += near_copies(rng, n, [0, 0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1])
    texts += [t.upper() for t in texts[-4:]]
    sets = []
    for t in texts:
        w = (t or "").lower().encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, texts), percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_sets_that_are_alike_share_an_entry_of_frequent_tokens():
    rng = np.random.default_rng(2)
    for size in (27, 30, 40, 50, 69, 70, 92, 110, 123, 150):
        a = np.unique(rng.integers(1, 2**63, size, dtype=np.uint64))
        b = np.unique(np.r_[a[rng.permutation(size)[:-(size // 8)]], rng.integers(1, 2**63, size // 8 - 1, dtype=np.uint64)])
        assert len(np.intersect1d(a, b)) >= 0.75 * len(np.union1d(a, b))
        firsts = [s[:jaccard_join.first_prefix(len(s), 75)] for s in (a, b)]
        shared = np.intersect1d(*firsts)
        found = [jaccard_join.entries(shared, np.full(len(shared), 500), len(s), 75) for s in (a, b)]
        assert len(np.intersect1d(*found))


def test_sets_of_any_sizes_that_are_alike_share_an_entry():
    """The smaller set is part of the larger one, and all their tokens are frequent."""
    rng = np.random.default_rng(4)
    for percent in (30, 40, 50, 60, 75, 90):
        for size in range(1, 200):
            large = np.unique(rng.integers(1, 2**63, size, dtype=np.uint64))
            for part in {-(-percent * size // 100), size}:
                sets = large, np.sort(rng.permutation(large)[:part])
                firsts = [s[:jaccard_join.first_prefix(len(s), percent)] for s in sets]
                shared = np.intersect1d(*firsts)
                found = [jaccard_join.entries(shared, np.full(len(shared), 500), len(s), percent) for s in sets]
                assert len(np.intersect1d(*found)), (percent, size, part)


def test_passages_with_few_changes_are_found(spark):
    rng = random.Random(4)
    item = " ".join(words(rng, 40))
    changed = item[:50] + "X" + item[51:120] + item[122:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    around = " ".join(words(rng, 100))
    docs = frame(spark, [*ODD, f"{around} {item} {around}", f"{around} {changed.upper()}", far, around])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "ab")], "item_id long, text string")
    got = {(r.doc_id - len(ODD), r.item_id): r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert set(got) == {(0, 7), (1, 7)}
    assert got[0, 7].edits == 0 and got[0, 7].start == len(around) + 1 and got[1, 7].edits == 3
    clean = decontaminate.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(ODD) + 2
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def fewest_edits(passage, text):
    """Edits from a passage to the part of a text that is most like it, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (letter != other), before[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_equal_a_full_edit_distance_search(monkeypatch):
    """Passages of few letters and many runs, copied with edits; with and without common q-grams left out."""
    rng = random.Random(21)

    def some(n):
        return "".join(rng.choice(["ab", "ba c", " " * 15, "x" * 14, "def "]) for _ in range(n))

    def edited(text, n):
        for _ in range(n):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "z", text[at] + "q"]) + text[at + 1:]
        return text

    passages = [some(rng.randrange(4, 25)) for _ in range(25)]
    passages = [p for p in passages if len(p) >= decontaminate.Q and p.strip()]
    texts = [some(rng.randrange(12)) + edited(p, rng.randrange(len(p) // 12)) + some(rng.randrange(12)) for p in passages] + [" " * 300, ""]
    want = {(i, j) for i, t in enumerate(texts) for j, p in enumerate(passages)
            if fewest_edits(p, t) <= decontaminate.edits_allowed(len(p))}
    raw = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    assert len(want) > 10
    for common, pairs in ((100, 1 << 21), (3, 50), (0, 1000)):
        monkeypatch.setattr(decontaminate, "COMMON", common)
        monkeypatch.setattr(decontaminate, "PAIRS", pairs)
        index = decontaminate.PassageIndex(list(range(len(passages))), [p.encode() for p in passages])
        found = index.search(raw, offsets)
        assert {(row, item) for row, item, *_ in found} == want
        for row, item, start, stop, edits in found:
            assert edits >= fewest_edits(passages[item], texts[row][start:stop])


def test_benchmark_with_long_runs_in_parts(spark, monkeypatch):
    """A thousand passages with a run of spaces, searched for in a megabyte of spaces and in their copies."""
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 100_000)
    rng = random.Random(22)
    items = [" ".join(words(rng, 20)) + " " * 17 + " ".join(words(rng, 20)) for _ in range(1000)]
    texts = [" " * 1_000_000, *(f"def f():{' ' * 40}{t}" for t in items[::100])]
    benchmark = spark.createDataFrame([*enumerate(items), (5000, " " * 100)], "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.edits) for r in found) == [(i + 1, i * 100, 48, 0) for i in range(10)]


def test_short_passages_are_found_beside_a_long_one(spark):
    """Copies in many short documents that are searched together, and two copies in one document."""
    rng = random.Random(13)
    short, long_ = " ".join(words(rng, 25)), " ".join(words(rng, 700))
    texts = [f"{rng.randrange(10**6)} {short} {rng.randrange(10**6)}" for _ in range(60)]
    texts += [f"{short} {' '.join(words(rng, 20))} {short}", long_]
    benchmark = spark.createDataFrame([(1, short), (2, long_)], "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, texts).coalesce(1), benchmark).collect()
    got = sorted((r.doc_id, r.item_id, r.start, r.stop) for r in found)
    copies = [(i, 1, t.index(short), t.index(short) + len(short)) for i, t in enumerate(texts[:61])]
    assert got == [*copies, (60, 1, len(texts[60]) - len(short), len(texts[60])), (61, 2, 0, len(long_))]


def test_licences_are_found_whatever_their_spelling(spark):
    full = "Copyright (c) 2020 Some Body. All rights reserved.\n\n" + licence_scan.PERMISSION.upper().replace(" ", "  ")
    texts = [*ODD, full, "Some code.\nThis work is licenced under the GNU General Public License v3\nmore", "No licence here."]
    got = {(r.doc_id - len(ODD), r.licence, r.whole) for r in licence_scan.find_licences(frame(spark, texts)).collect()}
    assert got == {(0, "MIT", True), (1, "GPL-3.0", False)}


def test_full_licences_and_file_headers_are_found(spark):
    long_ = sorted(licence_scan.long_texts())
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2021, Some Body\n\n" + licence_scan.BSD.format(
        "1. ", "2. ", "3. " + licence_scan.BSD_NAMES, "HOLDER").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    gnu = "# Copyright 2020 Some Body\n#\n# This program is free software; you can redistribute it and/or modify\n" \
          "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either " \
          "version 2 of the License, or\n# (at your option) any later version.\n#\n# More.\nimport os\n"
    apache = '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file.\nint a;\n'
    texts = [bsd, gnu, apache, *(t for _, t in long_)]
    got = {(r.doc_id, r.licence, r.whole) for r in licence_scan.find_licences(frame(spark, texts)).collect()}
    assert {(0, "BSD-3-Clause", True), (1, "GPL-2.0", False), (2, "Apache-2.0", False)} == {g for g in got if g[0] < 3}
    assert {(3 + i, licence, True) for i, (licence, _) in enumerate(long_)} <= got
    assert {licence for licence, _ in long_} == {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"}


def test_quality_measures_and_limits(spark):
    rng = random.Random(6)
    good = [" ".join(words(rng, 80)) for _ in range(300)]
    texts = [*ODD, *good, " ".join(w + "###" for w in words(rng, 80)), "a b c " * 40]
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[4].n_repeat_words == 60 and got[8].n_words == 5
    assert all(got[len(ODD) + i].kept for i in range(300))
    symbols, repeats = got[len(texts) - 2], got[len(texts) - 1]
    assert symbols.n_symbols == 240 and not symbols.base_failed and not symbols.kept
    assert repeats.base_failed and repeats.n_repeat_words == 120


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(16)
    texts = [*ODD, *["".join(rng.choice(["a ", "b ", "ab# ", "é\t", "\n", "a b\n", "  \n", "<x> "]) for _ in range(rng.randrange(60)))
                     for _ in range(150)]]
    for r in quality_rules.base_measures(frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        triples = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated)), text
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_small_groups_lean_on_their_language(spark):
    """Limits move with the size of a group, without a jump at any size."""
    def ratios(n):
        rows = [("en", "wide", 5.0, 0.0, 0.0, 0.0, False)] * 1000 + [("en", "own", 9.0, 0.0, 0.0, 0.0, False)] * n
        return spark.createDataFrame(rows, "lang string, source string, word_length double, symbols_per_word double, "
                                           "repeated_lines double, repeated_words double, base_failed boolean")
    highs = []
    for n in (1, 199, 200, 201, 5000):
        limits = {r.of_source: r for r in quality_rules.group_limits(ratios(n)).collect()}
        highs.append(limits["own"].high_word_length)
    assert highs == sorted(highs) and highs[0] == pytest.approx(6, abs=0.1) and highs[-1] == pytest.approx(10, abs=0.2)
    assert highs[3] - highs[1] < 0.05


def test_detector_finds_held_out_examples(spark):
    rng = random.Random(8)
    def text(bad):
        return " ".join(words(rng, 60) + (rng.sample(["grobianish", "grobians", "meanness", "meanly"], 2) if bad else []))
    rows = [(text(i % 8 == 0), 1 if i % 8 == 0 and i % 3 else 0) for i in range(1200)]  # a third is not confirmed
    detector = toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("", None)], "text string, toxic int"))
    fresh = frame(spark, [*ODD, *[text(i % 2 == 0) for i in range(100)]])
    got = {r.doc_id - len(ODD): r.predicted for r in toxicity.scored(fresh, detector).collect()}
    assert sum(got[i] == (i % 2 == 0) for i in range(100)) >= 97
    kept = toxicity.without_toxic(fresh, detector)
    assert kept.columns == fresh.columns and kept.count() == sum(not p for p in got.values())
    assert toxicity.fit(fresh.selectExpr("text", "0 toxic")).score(pa.array(["a"]))[0] < 0.01


def test_empty_tables(spark):
    docs = frame(spark, ODD).limit(0)
    words_path, bytes_path = vocabulary_path("word_bpe_49k.json"), vocabulary_path("byte_bpe_50k.json")
    for result in (bpe_trie.encode_documents(docs, words_path), substring_dedup.removal_report(docs),
                   suffix_dedup.removal_report(docs), jaccard_join.near_duplicates(docs), licence_scan.find_licences(docs),
                   quality_rules.judge(docs), token_lengths.context_totals(token_lengths.length_histogram(docs, bytes_path))):
        assert result.count() == 0


def test_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    import corpus_pipeline
    rng = random.Random(9)
    item = " ".join(words(rng, 40))
    bad = [" ".join(words(rng, 60) + ["grobianish", "meanness"]) for _ in range(40)]
    clean = [" ".join(words(rng, 120)) for _ in range(200)]
    texts = [*clean, *bad, clean[0], clean[1] + " more", item + " " + clean[2][:100], None]
    folder = str(tmp_path)
    frame(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(200 <= i < 240)) for i in range(240)], "doc_id long, toxic int") \
        .write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {*range(200), len(texts) - 1}
