"""Corpus operators against plain versions of what they compute, on small and odd rows."""

import base64
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from loglens.llm import (byte_bpe, exact_dedup, license_scan, line_quality, near_duplicates, packing,
                         quality_model, repeated_passages, training_order, warc)
from loglens.llm.word_bpe import WordEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, null, empty and long ones."""
    base, passage = prose(1), prose(2, 14)
    near = base.split()
    near[30] = "willow"
    texts = [base, base, " ".join(near), None, "", "", "one two", "One  two", f"{prose(3)} {passage}\n{prose(4)}",
             f"{passage} {prose(5)}", f"Ü{prose(6)} {passage}.", f"{passage}", "\n\t ", prose(7, 30000), base.upper()]
    return [(i * 3 + 1, text, "x", i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last two columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, bucket string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_copies(docs, nothing, rows):
    for keep, pick in (("smallest", min), ("largest", max)):
        for r in exact_dedup.find_copies(docs, keep=keep).collect():
            text = next(t for i, t, *_ in rows if i == r.doc_id) or ""
            same = [i for i, t, *_ in rows if (t or "") == text]
            assert (r.keep_id, r.group_size, r.kept) == (pick(same), len(same), r.doc_id == pick(same))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.find_copies(nothing).count() == 0


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (7, "a"), (None, "b"), (None, "b"), (4, "c")]
    got = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str) == sorted(
        [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (7, 4, 3, False), (None, None, 1, True), (None, None, 1, True),
         (4, 4, 1, True)], key=str)


def test_line_quality(spark, docs, nothing, rows):
    for r in line_quality.clean_lines(docs).collect():
        w = words(r.text)
        seen = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {i + k for i, x in enumerate(seen) if seen.count(x) > 1 for k in range(5)} if len(w) < 1000 else None
        assert r.n_words == len(w) and r.word_chars == sum(map(len, w))
        assert again is None or r.n_repeat_words == len(again)
    menu = "Home | News | Sport | Contact\n" + "This site uses cookies.\n" + f"{prose(8, 20)}.\n" + f"{prose(9, 20)}."
    kept, lost = line_quality.clean_lines(spark.createDataFrame(
        [(1, menu), (2, "Home | News | Sport | Contact\n" * 1 + "a b c d e f g")], "doc_id int, text string")).orderBy("doc_id").collect()
    assert kept.kept and kept.clean_text == "\n".join(menu.split("\n")[2:]) and not lost.kept
    assert line_quality.clean_lines(nothing).count() == 0


def test_line_rules_need_no_language(spark):
    # Lines made up for the test; each is the first half of a text whose second half is clean.
    rest = "Ein ruhiger Satz, der hier als zweite Hälfte steht und bleiben soll."
    for line, good in (("KAUFEN SIE JETZT, NUR HEUTE GÜNSTIG!", False), ("Achat*** rapide&&& et, %%% sûr### pour tous.", False),
                       ("Inicio | Noticias | Deportes | Contacto.", False), ("Voir www.a.example, www.b.example, www.c.example.", False),
                       (rest, False), ("Der Rat der EU tagte am Montag in Brüssel.", True), ("ภาษาไทยไม่ใช้เครื่องหมายวรรคตอน", True)):
        r = line_quality.clean_lines(spark.createDataFrame([(1, f"{rest}\n{line}")], "doc_id int, text string"), max_repeat_percent=100).first()
        assert r.kept and r.clean_text == (f"{rest}\n{line}" if good else rest)


def test_license_notices(spark, nothing):
    text = "Some words first.\nReleased under the MIT License.\n\nRedistribution and use in source and binary forms, with\n" \
           "or without modification, are permitted provided that the following conditions are met:\nLast words."
    found = license_scan.scan_licenses(spark.createDataFrame(
        [(1, text), (2, None), (3, ""), (4, "the license of the software")], "doc_id int, text string")).collect()
    assert {(r.doc_id, r.passage, r.license) for r in found} >= {(1, 1, "MIT")} and {r.doc_id for r in found} == {1}
    assert license_scan.scan_licenses(nothing).count() == 0


def test_license_notices_inside_longer_lines(spark):
    # Notices made up for the test.
    granted = next(text for _, text in license_scan.TEMPLATES if text.startswith("Permission is hereby"))
    texts = ["Copyright 2024 Acme. All rights reserved.", "This project is released under the MIT License.",
             "Copyright 2020 The Authors. Licensed under the Apache License, Version 2.0.",
             f"MIT License. Copyright 2020 Acme. {granted} The above notice shall be included in all copies.",
             "Code is released under the MIT License,\ntexts are licensed under CC BY-SA\n4.0, and so on."]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, 0, "All-Rights-Reserved", 1.0), (1, 0, "MIT", 1.0), (2, 0, "Apache-2.0", 1.0), (3, 0, "MIT", 1.0),
        (4, 0, "MIT", 1.0), (4, 1, "CC-BY-SA-4.0", 1.0)]


@pytest.mark.parametrize("text, name", [
    ("This program is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
    ("It is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("It is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("It is licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("It is licensed under the GNU General Public License.", "GPL"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
    ("Photos are licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Photos are licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under the Eclipse Public License 2.0", "EPL-2.0"), ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"), ("Licensed under CC0 1.0.", "CC0-1.0"),
])
def test_telling_words_decide_the_licence(spark, text, name):
    found = license_scan.scan_licenses(spark.createDataFrame([(1, f"Some words.\n{text} More words.")], "doc_id int, text string"))
    assert [(r.passage, r.license) for r in found.collect()] == [(1, name)]


def test_licences_by_trying_all_windows(spark):
    """Made-up notices with words left out, put in and repeated, against every window of every template."""
    rng = random.Random(12)
    known = license_scan.template_bounds(license_scan.TEMPLATES, 80)
    texts = []
    for _ in range(40):
        words = re.findall(r"[^\W_]+", rng.choice(license_scan.TEMPLATES)[1].lower())
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["odd"], [words[at]] * 2])
        texts.append(" ".join(["x"] * rng.randint(0, 4) + words + ["y"]))
    got = {}
    for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        got.setdefault(r.doc_id, []).append(r.similarity)
    foreign = {p for _, pairs, *_ in known for p in pairs if not license_scan.TELLING.isdisjoint(p.split())}
    for i, text in enumerate(texts):
        words, best = text.split(), (0, 0)
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        for _, template, _, longest in known:
            own = set(template)
            needed = {p for p in own if license_scan.telling(p)}
            for a in range(len(pairs)):
                for b in range(a, min(a + longest, len(pairs))):
                    window = pairs[a:b + 1]
                    if needed <= set(window) and not (set(window) - own) & foreign:
                        shared = len(own & set(window))
                        dice = 2 * shared / (shared + sum(p not in own for p in window) + len(own))
                        best = max(best, (len(needed), dice)) if dice >= 0.8 else best
        assert best[1] in [pytest.approx(x) for x in got.get(i, [0])]


def test_long_texts_full_of_licence_words_take_seconds(spark):
    notices = " ".join(text for _, text in license_scan.TEMPLATES)
    text = notices * (500_000 // len(notices))
    began = time.monotonic()
    assert license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).count() > 20
    assert time.monotonic() - began < 60


def test_license_notices_of_rows_with_one_id(spark):
    texts = [(i, text) for i in (None, 7) for text in ("All rights reserved.", "Released under the MIT License.") * 2]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == sorted(
        (i, name) for i in (0, 7) for name in ("All-Rights-Reserved", "MIT") * 2)


def test_near_duplicates(docs, nothing, rows):
    def shingles(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    want = {i: (len(sets[i]), component[i]) for i in sets}
    for unit in (4_000_000, 40):  # the second bound cuts every family into blocks
        got = near_duplicates.near_duplicates(docs, unit_tokens=unit).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    copy, changed = prose(21), prose(21).split()
    changed[30] = "willow"
    rows = [(4, copy), (None, copy), (None, prose(22)), (2, " ".join(changed)), (9, prose(23)), (9, copy), (9, prose(23))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 2), (2, 2), (4, 2)] + [(9, 2), (9, 9), (9, 9)]


def test_large_families_of_copies_meet_once(spark):
    """All but the anchors of a large family go to one unit, and what remains apart still finds its links."""
    rng, base = random.Random(5), [f"w{i}" for i in range(100)]

    def changed(words, n):
        words = list(words)
        for i in rng.sample(range(len(words)), n):
            words[i] = f"x{rng.random()}"
        return words

    half = base[:50] + [f"v{i}" for i in range(50)]  # shares half its words with the base, so both fall into one family
    texts = [changed(base, 1) for _ in range(300)] + [changed(half, 1) for _ in range(6)] + [base[:50] + [f"u{i}-{k}" for k in range(50)] for i in range(6)]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    got = near_duplicates.near_duplicates(docs, unit_tokens=3000).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    members = spark.range(10_000).selectExpr("id AS node", "0L AS family", "100L AS n", "1000000L AS weight")
    places = near_duplicates.first_units(members, 1, 50_000)
    assert 10_000 < places.count() < 11_500
    linked = spark.range(9_990).selectExpr("id AS node", "0L AS component")
    assert near_duplicates.second_units(members, linked, 50_000).count() == 10_000 + 10 * 20


def test_repeated_passages(docs, nothing, rows):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for r in repeated_passages.remove_repeats(docs, bucket_bytes=10_000).collect():
        w = words(next(t for i, t, *_ in rows if i == r.doc_id))
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert words(r.kept_text) == [x for k, x in enumerate(w) if k not in gone]
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_a_passage_in_every_document_is_spread_over_groups():
    passage = prose(2, 40)
    texts = [f"{prose(i + 10, 5)} {i} {passage}" for i in range(4000)]
    step, sizes = repeated_passages._Exchange(13, 50), np.zeros(50)
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(texts)], ["id", "text"])
    for sent in step.windows(iter([batch])):
        for row in sent.to_pylist():
            sizes[row["bucket"]] += sum(len(x) for x in row.values() if isinstance(x, bytes))
    assert sizes.max() < 2 * np.median(sizes)


def test_suffix_automaton_finds_all_long_matches():
    rng = random.Random(5)
    for _ in range(300):
        lent = [[rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 12))] for _ in range(3)]
        text = [rng.choice([b"a", b"b"]) for _ in range(15)]
        automaton = repeated_passages.SuffixAutomaton()
        for passage in lent:
            automaton.add(passage)
        known = {tuple(p[i:i + 4]) for p in lent for i in range(len(p) - 3)}
        want = {i + k for i in range(12) if tuple(text[i:i + 4]) in known for k in range(4)}
        assert {k for a, b in automaton.repeats(text, 4) for k in range(a, b)} == want


def test_byte_bpe_tree_equals_direct_encoding(docs, nothing):
    ranks = open(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"), "rb").read()
    whole, tree = byte_bpe.ByteBpe(ranks), byte_bpe.ByteBpe(ranks, leaf=5)
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("'rel 1!é\n_ ") for _ in range(rng.randint(0, 40)))
        ids = whole.encode(text)
        assert tree.encode(text).tolist() == ids.tolist() and tree.decode(ids) == text.encode()
    assert isinstance(whole._bpe, tiktoken.Encoding)
    for r in byte_bpe.encode_texts(docs, os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")).collect():
        assert len(r.ids) == 4 * r.n_tokens and hashlib.sha256(r.ids).hexdigest() == r.ids_sha256
    assert byte_bpe.encode_texts(nothing, os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_byte_bpe_ids_equal_the_tokenizer_library(docs, rows):
    file = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    direct = tiktoken.Encoding("direct", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = {i: np.array(direct.encode_ordinary(text or ""), "<u4").tobytes() for i, text, *_ in rows}
    assert {r.doc_id: bytes(r.ids) for r in byte_bpe.encode_texts(docs, file).collect()} == want


def test_word_encoder_equals_tokenizer(rows):
    texts = [t for _, t, *_ in rows] + ["a.B,c! it's x.'s", "é. É", "\0 a\0b", "<|endoftext|>.x", "á. b c"]
    direct = Tokenizer.from_file(WORD_BPE)
    direct.encode_special_tokens = True
    got = WordEncoder(open(WORD_BPE, encoding="utf-8").read()).rows(pa.array(texts))
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == direct.encode(text or "", add_special_tokens=False).ids


def test_packing(docs, nothing):
    pieces = packing.pack_documents(docs, WORD_BPE, length=64).toPandas()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group["length"].sum() <= 64 and (group["offset"] == group["length"].cumsum() - group["length"]).all()
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 64) + 2
    assert (pieces.groupby("doc_id")["length"].sum() >= 1).all() and pieces["doc_id"].nunique() == 15
    assert packing.pack_documents(nothing, WORD_BPE).count() == 0


def test_packed_pieces_hold_plain_tokens(docs, rows):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    want = set()
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want |= {(i, at // 64, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes())) for at in range(0, len(ids), 64)}
    pieces = packing.pack_documents(docs, WORD_BPE, length=64)
    assert {tuple(r) for r in pieces.select("doc_id", "piece", "start", "length", "ids_crc32").collect()} == want


def test_packing_merges_groups_up_the_tree(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 60) for _ in range(900)]
    table = spark.createDataFrame(list(enumerate(sizes)), "piece int, length int").repartition(4)
    packed = packing.pack(table, capacity=64, slack=2, group_items=60, fan_in=3).toPandas()
    assert sorted(packed["piece"]) == list(range(900)) and all(packed["length"] == [sizes[i] for i in packed["piece"]])
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert group["length"].sum() <= 64 and (group["offset"] == group["length"].cumsum() - group["length"]).all()
    # One group over all pieces needs about as many sequences.
    alone = len(set(packing.best_fit(np.array(sizes), 64)[0].tolist()))
    assert packed["sequence_id"].nunique() <= 1.05 * alone


def test_training_order(docs, nothing, tmp_path):
    for n in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permute(np.arange(n), n, 9)) == list(range(n))
    folder = str(tmp_path / "shards")
    rows = training_order.write_training_order(docs, WORD_BPE, folder, length=32, per_shard=100)
    again = training_order.write_training_order(docs, WORD_BPE, folder, length=32, per_shard=100)
    sums = [r.ids_crc32 for r in rows.orderBy("slot").collect()]
    assert sums == [r.ids_crc32 for r in again.orderBy("slot").collect()]
    read = list(training_order.read_slots(folder, 0, 10 ** 6, length=32, per_shard=100))
    assert [zlib.crc32(x.tobytes()) for x in read] == sums
    later = training_order.read_slots(folder, 150, 3, length=32, per_shard=100)
    assert [zlib.crc32(x.tobytes()) for x in later] == sums[150:153]
    assert training_order.write_training_order(nothing, WORD_BPE, str(tmp_path / "none")).count() == 0


def test_training_order_goes_on_with_other_tasks(docs, tmp_path):
    folder = tmp_path / "shards"
    write = lambda table: [r.ids_crc32 for r in training_order.write_training_order(
        table, WORD_BPE, str(folder), length=32, per_shard=100).orderBy("slot").collect()]
    sums = write(docs)
    (folder / "shard-000001.bin").unlink()  # as if the first call had stopped before it
    assert write(docs.repartition(7)) == sums
    read = training_order.read_slots(str(folder), 0, 10 ** 6, length=32, per_shard=100)
    assert [zlib.crc32(x.tobytes()) for x in read] == sums


def test_training_order_refuses_other_settings(docs, tmp_path):
    def write(table=docs, **settings):
        return training_order.write_training_order(table, WORD_BPE, str(tmp_path / "shards"), **{"length": 32, "per_shard": 100} | settings)

    write()
    for settings, name in (({"key": 2}, "key"), ({"length": 16}, "length"), ({"per_shard": 50}, "per_shard"),
                           ({"table": docs.where("doc_id > 4")}, "texts")):
        with pytest.raises(ValueError, match=f"other values of {name};"):
            write(**settings)
    assert training_order.narrow(np.array([0, 65535])).tolist() == [0, 65535]
    with pytest.raises(ValueError, match="65536"):
        training_order.narrow(np.array([5, 65536]))


def test_shards_hold_plain_tokens_in_permuted_order(docs, tmp_path):
    table, tokenizer, folder = docs.coalesce(1), Tokenizer.from_file(WORD_BPE), str(tmp_path / "shards")
    tokenizer.encode_special_tokens = True
    ids = [i for r in table.select("text").collect() for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]]
    ids += [0] * (-len(ids) % 32)
    n = len(ids) // 32
    assert training_order.write_training_order(table, WORD_BPE, folder, length=32, per_shard=100, key=7).count() == n
    read = list(training_order.read_slots(folder, 0, n + 5, length=32, per_shard=100))
    slots = training_order.permute(np.arange(n), n, 7)
    assert [read[s].tolist() for s in slots] == [ids[i:i + 32] for i in range(0, len(ids), 32)]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>ü</p>" * 30
    pages = [(1, "http://a.example/ x", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "v", "short"), (6, "v", "short"), (0, "w", "é" * 80)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    index = warc.archive_pages(table, str(tmp_path))
    got = {r.page_id: r for r in warc.read_pages(index, f"{tmp_path}/archives").collect()}
    assert got[2].record_type == "revisit" and got[2].refers_to == 1 and got[2].payload is None
    for i, url, html in pages:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert i == 2 or (got[i].record_type == "response" and got[i].payload == payload)
    assert got[1].url == "http://a.example/%20x" and got[2].url is None
    assert warc.archive_pages(table.where("false"), str(tmp_path / "none")).count() == 0


def test_archives_open_from_the_index_files_beside_them(spark, tmp_path):
    pages = [(i, None if i % 3 else f"http://a.example/{i}\t\"", "<p>ü</p>" * (i % 5 * 10)) for i in range(40)]
    table = spark.createDataFrame([*pages, (None, "u", "x" * 200), (7, "u", "x" * 200), (7, "u", "x" * 200)],
                                  "page_id bigint, url string, html string").repartition(3)
    index = warc.archive_pages(table, str(tmp_path))
    # What a task leaves behind that stopped after its files were written, and was repeated.
    left = next((tmp_path / "archives").glob("*.idx"))
    (tmp_path / "archives" / "left-behind.warc.gz.idx").write_bytes(left.read_bytes())
    found = warc.read_index(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, index.collect()))
    read = warc.read_pages(found, f"{tmp_path}/archives").where("payload_bytes = 200")
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in read.collect()) == [
        (0, "revisit", 7), (7, "response", 0), (7, "response", 0)]


def test_quality_model_learns_one_row_per_label(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(quality_model, "fit", lambda rows, n_metadata: learnt.extend(rows))
    table = spark.createDataFrame([(i % 4 or None, f"oak {i}", i, i % 2) for i in range(60)], "doc_id int, text string, n_chars int, label int")
    quality_model.train(table, table, "label", metadata=["n_chars"], max_labels=2)
    assert len(learnt) == 2


def test_quality_model(spark, docs, nothing):
    # Shouted lines are bad and quiet ones good, made up for the test.
    texts = [(i, prose(i, 40) + "." if i % 2 else prose(i, 40).upper().replace(" ", "!! "), i % 2) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id int, text string, label int")
    model = quality_model.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "label"), "label")
    held = quality_model.score(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in held) >= 95
    assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())
    assert quality_model.score(nothing, model).count() == 0
    first, ids, values = next(quality_model.features(pa.array(["ash oak ash"])))
    odds, _ = quality_model.raw_scores(model, first, ids, values)
    v = model.factors[ids] * values[:, None]
    pairs = sum(float(v[i] @ v[j]) for i in range(len(v)) for j in range(i))
    assert odds[0] == pytest.approx(model.bias + float(model.weights[ids] @ values) + pairs, abs=1e-4)
