"""The corpus operators on small rows made up for the tests, with nulls, empty, long and repeated texts."""

import base64
import json
import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from sparkrec.llm import chat_format, fingerprint, license_scan, lm_scores, mixing, near_duplicates, pieces, quality_classifier, quality_rules, secret_scan

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the cat and the dog went to the market in the rain with a small basket for bread and milk"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def varied(seed, words=120):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words))


ODD = [None, "", " \n ", "one", "é ▁ 漢字\u0000", PROSE, PROSE, "x" * 300_000, "a b " * 40_000]


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def test_fingerprints_follow_how_much_of_a_text_changes(spark):
    texts = [varied(1), varied(1, 90) + " " + varied(2, 30), varied(3)]
    prints = [r.fingerprint for r in fingerprint.with_fingerprints(documents(spark, [*texts, texts[0], None, ""])).orderBy("doc_id").collect()]
    assert prints[0] == prints[3] and prints[4] == prints[5]
    same, part, other = fingerprint.likeness_of(np.array([prints[0]] * 3), np.array([prints[3], prints[1], prints[2]]))
    assert same == 1 and 1 > part > other >= 0


def test_near_duplicates_equal_brute_force(spark, work):
    rng = np.random.default_rng(5)
    base = varied(7, 60).split()
    texts = [*ODD[:7], "ONE"]
    for share in np.linspace(0, 0.16, 60):  # similarities on both sides of the threshold
        words = [w if rng.random() > share else f"w{rng.integers(10**9)}" for w in base]
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), work, words=2).collect()}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_pages_with_a_common_menu_meet_only_if_it_makes_them_similar(spark):
    menu = range(1000, 1080)

    def meetings(pages):  # each page has the menu and 25 to 34 shingles of its own: similarities of 0.54 to 0.62
        rows = [(i, [*menu, *range(10_000 + 100 * i, 10_025 + 100 * i + i % 10)]) for i in range(pages)]
        sets = spark.createDataFrame(rows, "doc_id long, shingles array<long>")
        members = sets.select("doc_id", F.col("doc_id").alias("component"), F.lit(True).alias("outside"))
        return near_duplicates.rare_shingle_meetings(members, sets, 80).count()

    assert meetings(400) == 0


def test_rare_shingles_find_all_pairs_with_one_from_outside(spark):
    rng = np.random.default_rng(3)
    sets = [set(range(100))]
    for _ in range(90):
        kept = rng.random(100) > rng.uniform(0, 0.2)
        sets.append({int(x) for x in np.flatnonzero(kept)} | {int(x) for x in rng.integers(100, 10**6, rng.integers(0, 20))})
    sets += [{1}, {1, 2}, {1, 2, 3, 4}, {1, 2, 3, 4, 5}]
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    members = table.select("doc_id", (F.col("doc_id") % 7).alias("component"), (F.col("doc_id") % 3 == 0).alias("outside"))
    pairs = near_duplicates.confirmed(near_duplicates.rare_shingle_pairs(members, table, 80), table, 80)
    expected = {
        (a, b)
        for a, x in enumerate(sets)
        for b, y in enumerate(sets[:a])
        if a % 7 != b % 7 and (a % 3 == 0 or b % 3 == 0) and 100 * len(x & y) >= 80 * len(x | y)
    }
    assert expected and {tuple(r) for r in pairs.collect()} == expected


def test_stages_keep_columns_with_any_name(spark):
    docs = documents(spark, [varied(31), varied(31), varied(32)]).withColumn("row_number", F.lit("x")).withColumn("_row", F.lit("y"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(tuple(r) for r in kept.select("doc_id", "row_number", "_row").collect()) == [(0, "x", "y"), (2, "x", "y")]
    with pytest.raises(ValueError, match="pieces"):
        corpus_pipeline.encode(spark, docs.withColumn("pieces", F.lit(1)), "")


def test_very_long_texts_are_searched_in_one_pass():
    rng = np.random.default_rng(9)
    protein = "\n".join("M" + "".join(rng.choice(list("ACDEFGHIKLMNPQRSTVWY"), 59)) for _ in range(50_000))
    token = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=") + ".e30.sig"  # made up for the test
    started = time.monotonic()
    assert {kind for kind, _, _ in secret_scan.find_spans(protein)} <= {"access"}  # a chain can hold AKIA by chance
    assert secret_scan.find_spans("ey" * 1_500_000 + ".a.b") == []
    # Starts of headers that never end.
    assert secret_scan.find_spans("eyJhIjox" * 300_000 + "fQ.a.b") == []
    assert secret_scan.find_spans("ey" * 500_000 + token) == [("token", 1_000_000, 1_000_000 + len(token))]
    assert time.monotonic() - started < 60


def test_one_of_each_group_stays_when_ids_repeat_or_are_null(spark):
    a, b, c = varied(21), varied(22), varied(23)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, ""), (3, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (None, c), (3, ""), (4, ""), (5, None)])


def test_no_documents(spark, work):
    empty = documents(spark, ["x"]).filter("doc_id < 0")
    assert near_duplicates.near_duplicates(empty, work).count() == 0
    assert quality_rules.judge(empty, work + "q").count() == 0
    assert mixing.mix_sources(empty, work + "m").count() == 0
    scorer, _ = quality_classifier.train(empty)
    assert quality_classifier.with_scores(empty, scorer).count() == 0
    assert secret_scan.scan(empty).count() == license_scan.scan(empty).count() == lm_scores.backoff_scores(empty).count() == 0


def test_pieces_are_the_best_scoring_ones_and_decode(spark):
    vocabulary = pieces.read_vocabulary()
    rows = pieces.with_pieces(documents(spark, ODD), vocabulary)
    back = rows.withColumn("back", pieces.decoded(spark, F.col("pieces"), vocabulary))
    assert back.filter(~F.col("back").eqNullSafe(F.col("text"))).count() == 0
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the library's own best-score search over the same scores
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = pieces.Encoder(vocabulary)
    for word in PROSE.split():
        assert encoder.encode(word) == library.encode(word)


def test_mixing_meets_weights_and_repeats_itself(spark, work):
    docs = documents(spark, ["word " * 20] * 3000, "big").unionByName(documents(spark, ["word " * 20] * 300, None))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, work, weights)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert all(abs(n - 1650) < 250 for n in sizes.values()) and len(sizes) == 2
    assert sorted(mixed.select("doc_id").collect()) == sorted(mixing.mix_sources(docs, work + "2", weights).select("doc_id").collect())


def test_secrets_need_structure(spark):
    key = bytes([0x30, 0x2E, 2, 1, 0, 0x30, 5, 6, 3, 1, 2, 3, 4, 0x22]) + b"\x04\x20" + bytes(32)  # made up: an empty key in a valid wrapping
    segment = lambda value: base64.urlsafe_b64encode(value).decode().rstrip("=")
    token = ".".join([segment(json.dumps({"alg": "none"}).encode()), segment(b"{}"), "c2ln"])
    texts = ["é password = 'abcdefgh1'", "token: short", "AKIA" + "Z" * 12, "f" * 32, base64.b64encode(key).decode(), base64.b64encode(bytes(range(60))).decode(), token, None, ""]
    found = [[(s.kind, s.start) for s in r.spans] for r in secret_scan.scan(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[("assign", 2)], [], [("access", 0)], [("hex", 0)], [("key", 0)], [], [("token", 0)], [], []]
    masked = [r.text for r in secret_scan.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "é [secret]'" and masked[1] == texts[1] and masked[7] is None


def test_licences_follow_ordered_rules():
    wrapped = "# Licensed under the Apache License,\n# Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n"
    assert license_scan.explain(license_scan.sentence_names(wrapped)) == (["Apache-2.0"], [])
    assert license_scan.explain(license_scan.sentence_names("No stop\nReleased under the MIT License. More.")) == (["MIT"], [])
    assert license_scan.explain(["bsd-source"]) == ([], ["bsd-source"])
    assert license_scan.sentence_names("A driving licence is no software licence.") == []


def test_quality_rules_count_and_reject(spark, work):
    clean = [f"{PROSE} {varied(i, 60)}" for i in range(60)]
    junk = [" ".join(w + "$$$" for w in varied(i, 70).split()) for i in range(100, 105)]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(spark, [*clean, *junk, *ODD]), work).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 65))
    assert rows[65].n_words == 0 and rows[65].base_failed and rows[73].n_repeat_words == 80_000


def test_chats_read_back(spark):
    said = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"  # made up: control strings as text
    turns = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (2, None, None, "x")], "conv_id long, turn long, role string, text string")
    text = chat_format.training_text(F.col("segments"))
    rows = {r.conv_id: r for r in chat_format.format_chats(turns).select("conv_id", "order_error", chat_format.read_turns(text).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", said), ("assistant", said)] and rows[1].order_error is None
    assert [tuple(t) for t in rows[2].turns] == [("", "x"), ("assistant", "")] and rows[2].order_error == 1


@pytest.mark.parametrize("version, stops", [("2", ";;"), ("3", ":,"), ("3", ";;")])
def test_gpl_notices_are_whole_sentences(version, stops):
    notice = f"""
    # This program is free software{stops[0]} you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation{stops[1]} either version {version} of the License, or
    # (at your option) any later version.
    """
    assert license_scan.explain(license_scan.sentence_names(notice)) == ([f"GPL-{version}.0-or-later"], [])


def made_up_key():
    """Numbers made up for the test, in the form of an RSA private key; nothing can be opened with it."""
    rng = np.random.default_rng(3)
    numbers = b"".join(b"\x02\x40" + b"\x01" + rng.bytes(63) for _ in range(8))
    body = b"\x02\x01\x00" + numbers
    return b"\x30\x82" + len(body).to_bytes(2, "big") + body


@pytest.mark.parametrize("pem", [True, False])
@pytest.mark.parametrize("start, between", [("", "\n"), ("", "\\n"), ("", "\\\\n"), ("", "\\r\\n"), ("# ", "\n# "), ("// ", "\n// "), ("//", "\n//"), ("+", "\n+"), ('"', '\\n"\n  "'), ('"', '\\n" +\n  "'), ("-- ", "\n-- ")])
def test_wrapped_keys_are_found_whole(start, between, pem):
    code = base64.b64encode(made_up_key()).decode()
    lines = [code[i : i + 64] for i in range(0, len(code), 64)]
    if pem:
        lines = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    text = f"before\n{start}{between.join(lines)}\nafter this"
    keys = [(a, b) for kind, a, b in secret_scan.find_spans(text) if kind == "key"]
    assert keys == [(text.index(lines[0]), text.index(lines[-1]) + len(lines[-1]))]


@pytest.mark.parametrize("before", ["key_", "key-", "monkey_key_", "they.", "a.b."])
def test_tokens_after_other_words_are_found(before):
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b"{}", b"made up"))
    assert secret_scan.find_spans(f"é {before}{token} end") == [("token", 2 + len(before), 2 + len(before) + len(token))]


def test_wrapped_pictures_are_no_keys():
    code = base64.b64encode(np.random.default_rng(4).bytes(20_000)).decode()
    assert secret_scan.find_spans("\\n".join(code[i : i + 76] for i in range(0, len(code), 76))) == []


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.
"""
LICENCE_TEXTS = {
    "This project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
    "The gem is available as open source under the terms of the [MIT License](https://opensource.org/licenses/MIT).": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files, to deal in it:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": ["MIT"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": ["ISC"],
    "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.": ["Apache-2.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from it.": ["BSD-3-Clause"],
    "This work is licensed under the GNU General Public License v3.0": ["GPL-3.0-only"],
    "Released under the GNU General Public License, version 2.": ["GPL-2.0-only"],
    "The tool is distributed under the GPLv2+.": ["GPL-2.0-or-later"],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "It is licensed under version 3 of the GNU Affero General Public License.": ["AGPL-3.0-only"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
    "Released under CC0 1.0.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Unless otherwise noted, texts are licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Zlib) */": ["GPL-2.0-or-later", "Zlib"],
    "This code is not licensed under the MIT License.": [],
    "The bridge is under repair, subject to the weather.": [],
}


@pytest.mark.parametrize("text", LICENCE_TEXTS)
def test_licences_in_their_usual_wordings(text):
    assert license_scan.explain(license_scan.sentence_names(text)) == (LICENCE_TEXTS[text], [])


def test_licences_without_a_version_stay_unexplained():
    assert license_scan.explain(license_scan.sentence_names("Released under the GNU General Public License.")) == ([], ["gpl-any"])


def test_backoff_scores_equal_direct_ones(spark):
    texts = [PROSE, "the cat and the fox went home", "odd", None, "went home and slept"]
    pairs = [list(zip(w, w[1:])) for w in (WORD.findall(t or "") for t in texts)]
    both, first, last = (Counter(f(p) for d in pairs for p in d) for f in (lambda p: p, lambda p: p[0], lambda p: p[1]))
    rows = {r.doc_id: r.score for r in lm_scores.backoff_scores(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and {i for i, score in rows.items() if score is not None} == {0, 1, 4}
    for i in (0, 1, 4):
        score = rows[i]
        own = Counter(pairs[i])
        logs = [math.log((both[p] - own[p]) / first[p[0]]) if both[p] > own[p] else math.log(0.4 * last[p[1]] / both.total()) for p in pairs[i]]
        assert score == pytest.approx(sum(logs) / len(logs))


def test_classifier_learns_from_votes(spark):
    clean = [f"{PROSE} {varied(i, 20)} of the {PROSE}" for i in range(150)]
    junk = [" ".join(w + "###" for w in varied(i, 60).split()) for i in range(200, 240)]
    scorer, accuracy = quality_classifier.train(documents(spark, [*clean[:120], *junk[:30], *ODD]))
    assert min(accuracy.values()) >= 0.5
    scored = quality_classifier.with_scores(documents(spark, [*clean[120:], *junk[30:]]), scorer)
    kept = [r.kept for r in scored.orderBy("doc_id").select(quality_classifier.good_enough(F.col("quality")).alias("kept")).collect()]
    assert kept == [True] * 30 + [False] * 10
