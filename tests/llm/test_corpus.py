"""Corpus operators on small made-up tables, against brute force, libraries or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from repopulse.llm import (
    archive, bpe, license_texts, licenses, metric_tree, packing, perplexity, quality, repeats, simhash, toxicity,
)
from repopulse.llm.tables import tokenizer_path

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeorst") for _ in range(RNG.randint(2, 8))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(words))


PASSAGE = prose(80)
#: Nulls, empty and odd texts, copies, a shared passage and periodic text. All of it is made up.
TEXTS = [
    None, "", " \n ", "word", prose(300), prose(200), PASSAGE, prose(60) + " " + PASSAGE, PASSAGE + " " + prose(90),
    "a" * 1000, "ab " * 200, "a  b \n\n c   ", "<|endoftext|> é é Σας 日本 🙂", prose(4000),
]
TEXTS += [TEXTS[4], TEXTS[4] + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside the needed ones have names that the operators use themselves."""
    rows = [(None if i == 5 else i, t, "en", "x", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, place string, score double").repartition(3)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_packing_covers_every_token_without_padding(docs):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, path).collect():
        ids = [*tokenizer.encode(TEXTS[5 if r["doc_id"] is None else r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert r["ids_crc32"] == zlib.crc32(part.tobytes())
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        found, at = sorted(pieces[None if i == 5 else i]), 0
        for start, length, total in found:
            assert start == at
            at += length
        assert at == total == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_remembered_pieces_equal_the_tokenizer():
    """Made-up words with contractions, special tokens, zero bytes, marks, odd spaces and letters that change when lowered."""
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    texts = [
        "x<|endoftext|>y <|EndOfText|> a\0b \0 'sa it's IT'S O'Neil 12.5%", "e\u0301 \u0301x ΣΑΣ İstanbul ǅ ẞ \u212b \u1f71",
        "a\u00a0b a\u2003b \x1ca\x1db \x85c", "٣٤ ½ 日本語 🙂🙂 _a_ ''s '' foo(12), x=[1];", "", " \n ", prose(500),
    ]
    for _ in range(2):  # unknown words, then known ones
        found = [ids.tolist() for ids in encoder.encode_batch([t.encode() for t in texts])]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_differ_in_case_or_punctuation_are_encoded_once():
    encoder = packing.WordEncoder(tokenizer_path("word_bpe_49k.json"))
    list(encoder.encode_batch([b"the house, the garden."]))
    encoder.tokenizer = None  # nothing is left to be encoded
    first, second = encoder.encode_batch([b"The GARDEN, the House.", b"garden.house"])
    assert len(first) == 6 and second.tolist() == [first[1], first[5], first[4]]


def test_codec_equals_the_tokenizer_and_round_trips(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        text = TEXTS[5 if r["doc_id"] is None else r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert bytes(r["text"]).decode() == text


def test_near_duplicates_equal_brute_force(docs):
    found = by_id(simhash.near_duplicates(docs))
    prints = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().decode().split()  # A to Z only
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[None if i == 5 else i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[a]:
                    group[i] = group[a]
    for i, r in found.items():
        assert int(r["fingerprint"], 16) == prints[i]
        assert r["component_id"] == min((j for j in group[i] if j is not None), default=None)
    assert simhash.one_of_each_group(docs).count() == len({id(g) for g in group.values()})


def test_repeats_equal_brute_force(docs):
    data = [(t or "").encode() for t in TEXTS]
    times = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text = data[5 if r["doc_id"] is None else r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r["_kept"]["text"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert r["_kept"]["n_spans"] == int((np.diff(np.r_[0, gone]) == 1).sum())


def test_quality_rules(docs, spark):
    judged = by_id(perplexity.judge_documents(docs))
    assert judged[0]["_quality"]["base_failed"] and judged[10]["_quality"]["n_repeat_words"] == 200
    assert judged[4]["_quality"]["kept"] and judged[4]["_quality"]["n_words"] == 300
    assert perplexity.judge_documents(docs.limit(0)).count() == 0


def test_junk_of_one_kind_is_rejected(spark):
    # Clean and junk texts are made up; junk is a fifth of them.
    clean = [(i, prose(150), "en") for i in range(80)]
    junk = [(i, " | ".join("".join(RNG.choice("jkqvwxyz") for _ in range(6)) for _ in range(60)), "en") for i in range(80, 100)]
    judged = by_id(perplexity.judge_documents(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string")))
    assert not any(r["_quality"]["base_failed"] for r in judged.values())
    assert not any(judged[i]["_quality"]["kept"] for i in range(80, 100))
    assert sum(judged[i]["_quality"]["kept"] for i in range(80)) >= 78


def test_short_words_are_judged_too(spark):
    # Made-up texts of 50 words and under 200 bytes, all of one language; the last eight are noise.
    words = ["".join(RNG.choice("abcdeorst") for _ in range(2)) for _ in range(20)]
    texts = [" ".join(RNG.choice(words) for _ in range(50)) for _ in range(60)]
    texts += [" ".join("".join(RNG.choice("jkqvwxyz0#|=") for _ in range(2)) for _ in range(50)) for _ in range(8)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    judged = by_id(perplexity.judge_documents(docs))
    assert not any(judged[i]["_quality"]["base_failed"] or judged[i]["_quality"]["kept"] for i in range(60, 68))
    assert sum(judged[i]["_quality"]["kept"] for i in range(60)) >= 55


def test_language_model_sums_to_one():
    grams, counts = np.unique(np.random.default_rng(1).integers(0, 64 ** 4, 3000) % 64 ** 3 * 7 % 64 ** 4, return_counts=True)
    model = perplexity.NgramModel(grams, counts)
    assert abs(model.probability((grams[5] >> 6 << 6) + np.arange(64)).sum() - 1) < 1e-6


def test_classifiers_learn_from_labels(spark):
    # The insult and the noise are invented for this test.
    rows = [(i, prose(60) + (" you blorkhead " if i % 4 == 0 else "") + (" *** $$$ ||" * 20 if i % 4 == 1 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "you blorkhaed"), (902, "you blorkheaad")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    toxic, good = by_id(toxicity.score_toxicity(docs, labels)), by_id(quality.score_quality(docs, labels))
    for i in range(200, 400):
        assert (toxic[i]["_score"] >= 0.5) == (i % 4 == 0)
        assert (good[i]["_score"] >= 0.5) == (i % 4 != 1)
    assert toxic[900]["_score"] < 0.5 < toxic[902]["_score"]
    assert {r["_score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_lexicon_keeps_every_term_and_counts_copies_once(spark):
    # Insults and documents are made up. Each insult stands in 30 toxic documents; one more document is copied.
    insults = ["".join(RNG.choice("fghjklmnpu") for _ in range(9)) for _ in range(200)]
    toxic = [prose(20) + " " + " ".join(insults[i % 10::10]) + f" {i}" for i in range(300)]
    copied = [" ".join("".join(RNG.choice("vwxyz") for _ in range(9)) for _ in range(200))] * 150
    texts = [(t, 1) for t in toxic + copied] + [(prose(40), 0) for _ in range(600)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts)], "doc_id long, toxic int")
    terms = toxicity.train_model(docs, labels).matcher.terms
    assert all(any((w + "$").startswith(t) for t in terms) for w in insults)
    assert not any((w + "$").startswith(t) for w in copied[0].split() for t in terms)


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8)).round(2)
    vectors[100:400] = vectors[100]
    odd = [(2000, None), (2001, [1.0, None] + [0.0] * 6), (2002, [float("nan")] * 8)]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256)
    found = metric_tree.top_matches(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected


def test_search_counts_repeated_rows_once(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 7, *((i, [9.0 - i, 0.0]) for i in range(2, 8))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = metric_tree.top_matches(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_large_scores_are_exact(spark):
    """Scores beyond 2^53, which doubles can't tell apart."""
    vectors = np.random.default_rng(3).integers(-2 ** 19, 2 ** 19, (400, 16)).astype(float)
    vectors[7] = vectors[0] + np.eye(16)[0] / 256
    table = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = metric_tree.top_matches(table, table.where("vec_id < 20")).orderBy("query_id", "rank").collect()
    whole = [[int(x) for x in v] for v in np.floor(vectors * 256)]
    expected = []
    for q in range(20):
        scores = {i: sum(a * b for a, b in zip(v, whole[q])) for i, v in enumerate(whole) if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert max(e[3] for e in expected) > 2 ** 53 and [tuple(r) for r in found] == expected


def test_records_state_what_the_format_requires():
    for revisit in (False, True):
        data = archive.record(1, "u", "0" * 40, 3, 2 if revisit else None, b"abc", revisit, "2024-05-01T00:00:00Z")
        head = data.split(b"\r\n\r\n")[0].decode()
        names = {line.split(":")[0] for line in head.split("\r\n")[1:]}
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names and ("WARC-Profile" in names) == revisit


def test_archives_round_trip(spark, tmp_path):
    large = "<p>" + prose(400)
    pages = spark.createDataFrame([(1, "u", large), (2, "v\nw", large), (3, None, None), (4, "x", "small"), (5, "y", "small")], "page_id long, url string, html string")
    folder = os.path.join(tmp_path, "archives")
    archive.write_archives(pages, folder)
    found = {r["page_id"]: r for r in archive.read_archives(spark, folder).collect()}
    assert [found[i]["record_type"] for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert found[1]["refers_to"] == 2 and bytes(found[2]["payload"]).decode() == large
    assert found[1]["payload_digest"] == hashlib.sha1(large.encode()).hexdigest()


def test_dictionary_is_trained_on_pages_with_content(spark):
    # Made-up pages: the first 600 are empty, and the others share a footer.
    footer = "<footer>Printed by the harbour office</footer>"
    pages = [(i, f"<p>{prose(200)}</p>{footer}" if i >= 600 else "") for i in range(1000)]
    assert b"harbour office" in archive.train_dictionary(spark.createDataFrame(pages, "page_id long, html string").coalesce(1))


def test_license_notices_are_found(spark):
    notice = dict(licenses.NOTICES[::-1])["GPL-3.0-only"]
    docs = spark.createDataFrame([(1, prose(50) + "\n" + notice + " " + prose(9)), (2, prose(70)), (3, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["license"], r["first_word"]) for r in licenses.scan_licenses(docs).collect()] == [(1, "GPL-3.0-only", 50)]


def test_reworded_notices_are_found(spark):
    cases = [
        ("MIT", "This project is licensed under the MIT License - see the file"),
        ("GPL-3.0-or-later", """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""),
        ("LGPL-2.1-or-later", """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version."""),
        ("ISC", license_texts.TEXTS[7][1].replace("THE AUTHOR BE LIABLE", "ACME BE LIABLE").replace("and/or", "and")),
        ("BSD-2-Clause", dict(license_texts.TEXTS)["BSD-2-Clause"].replace("COPYRIGHT HOLDER OR", "REGENTS OR")),
        ("BSD-3-Clause", dict(license_texts.TEXTS)["BSD-3-Clause"].replace("the copyright holder nor", "Acme nor")),
        ("AGPL-3.0-only", "The server code is released under the GNU AGPL v3"),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
        ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ]
    docs = spark.createDataFrame([(i, prose(30) + "\n" + text + "\n" + prose(9)) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect()) == [(i, c) for i, (c, _) in enumerate(cases)]


def test_columns_named_like_those_of_the_models(spark):
    """Made-up documents that have a column ``label`` can be scored."""
    docs = spark.createDataFrame([(i, prose(20) + (" vile" if i % 2 else ""), "x") for i in range(40)] * 2, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)], "doc_id long, toxic int, quality int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        scored = score(docs, labels).collect()
        assert len(scored) == 80 and {r["label"] for r in scored} == {"x"}


def test_repeated_strings_have_a_longest_length(docs):
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, 1024)
