"""Text jobs against brute force on small tables that the tests make up."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from vectorfold.llm import language_id, sentencepiece_model
from vectorfold.llm.common import training_row
from vectorfold.llm.license_scan import TEMPLATES, marker_words, scan_licenses
from vectorfold.llm.lm_scoring import score_documents
from vectorfold.llm.simhash_dedup import near_duplicate_groups, simhash
from vectorfold.llm.suffix_dedup import remove_repeats
from vectorfold.llm.tokens import encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(draw, n):
    return " ".join("".join(draw.choices("aeinrst", k=draw.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    plain = [prose(draw, draw.randint(1, 300)) for _ in range(60)]
    near = [plain[0].replace(" ", "  ", i) + " x" * (i % 3) for i in range(12)]
    passage = prose(draw, 90)
    shared = [f"{prose(draw, 20)} {passage} {prose(draw, i)}" for i in range(1, 12)]
    odd = [None, "", "   ", "a", "a b", "É\U0001f600 日本語", "ab" * 3000, "=" * 900, passage * 2, plain[3], plain[3]]
    return [*plain, *near, *shared, *odd, *[plain[7]] * 20]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    rows = [(i // 2 if i < 6 else i, t, "en", 1, "old") for i, t in enumerate(texts)]
    # Columns whose names the jobs also use must do no harm.
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, at int, fp string").repartition(4).write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], docs.schema)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, nothing, texts):
    assert [simhash(t) for t in texts] == [plain_simhash(t) for t in texts]
    rows = near_duplicate_groups(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.array([r.doc_id for r in rows])
    while ((new := np.where(near, label, 10**9).min(axis=1)) != label).any():
        label = new
    assert [r.component_id for r in rows] == label.tolist()
    assert near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("length", [40, 400])
def test_repeats_match_counting_every_string(docs, nothing, length):
    found = remove_repeats(docs, length=length).select("doc_id", "lang", "at", "repeats").collect()
    data = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    counts = Counter(t[i : i + length] for _, t in data for i in range(len(t) - length + 1))
    expected = []
    for doc_id, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone & ~np.roll(gone, 1)).sum())
        expected.append((doc_id, bytes(b for b, g in zip(t, gone, strict=False) if not g), len(t), int(gone.sum()), spans))
    got = sorted((r.doc_id, bytes(r.repeats.kept), r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans) for r in found)
    assert got == sorted(expected)
    assert remove_repeats(nothing).count() == 0


def test_tokens_match_the_library(docs, nothing, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = encode_documents(docs, MODEL, spans=True).collect()
    expected = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        expected.append((r.doc_id, ids, library.decode(ids)))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in rows]
    assert sorted(got) == sorted(expected)
    assert encode_documents(nothing, MODEL).count() == 0


def with_rules(name):
    """The model with one of the library's own character maps put in."""
    rules = next(v for k, v in sentencepiece_model._fields(sentencepiece.SentencePieceNormalizer(rule_name=name).serialized_model_proto()) if k == 3)

    def field(number, value):
        size, out = len(value), b""
        while size > 127:
            out, size = out + bytes([size & 127 | 128]), size >> 7
        return bytes([number << 3 | 2]) + out + bytes([size]) + value

    with open(MODEL, "rb") as file:
        parts = sentencepiece_model._fields(file.read())
    return b"".join(field(k, v) for k, v in parts if k in (1, 2)) + field(3, rules)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
def test_spans_match_the_library(rules):
    with open(MODEL, "rb") as file:
        data = with_rules(rules) if rules else file.read()
    own, library = sentencepiece_model.PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    draw = random.Random(3)
    for text in ["", " ", "ﬁ  ½ Ａ\t b ", *("".join(draw.choices("ab é\n▁日\U0001f600 ﬁＡ", k=draw.randint(1, 60))) for _ in range(300))]:
        ids = own.encode(text)
        begins, ends = own.spans(text, ids)
        assert np.frombuffer(own.span_ends(text, ids), "<u4").tolist() == ends.tolist()
        assert begins[1:].tolist() == ends[:-1].tolist()
        pieces = library.encode(text, return_type="proto").pieces
        assert np.frombuffer(ids, "<u4").tolist()[1:-1] == [p.id for p in pieces]
        assert [*zip(begins[1:-1].tolist(), ends[1:-1].tolist(), strict=True)] == [(p.begin, p.end) for p in pieces]


def test_language_scores(docs, nothing, texts):
    train = training_row(F.col("doc_id"), 10, 0)
    rows = score_documents(docs, train).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    source = [(r.doc_id, [*(r.text or "").encode().lower().split(), b""]) for r in docs.collect()]
    counts = Counter(w for i, words in source if not held(i) for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (i, held(i), len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws), 6))
        for i, ws in source
    )
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert score_documents(nothing, train).count() == 0


def test_rare_grams_keep_their_counts(docs, monkeypatch):
    from vectorfold.llm import lm_scoring, ppm

    # Nearly all grams are looked up, in several portions.
    monkeypatch.setattr(lm_scoring, "GRAM_SHARE", 0.01)
    monkeypatch.setattr(lm_scoring, "VALUED_AT_ONCE", 50)
    grams = lambda t: ppm.grams([b" ".join((t or "").encode().lower().split())])[0]
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    source = [(r.doc_id, grams(r.text)) for r in docs.collect()]
    seen = np.concatenate([g for i, g in source if not held(i)])
    trie = ppm.ContextTrie([np.unique(seen & np.uint64(ppm.mask(j)), return_counts=True) for j in range(ppm.ORDER + 1)])
    rows = score_documents(docs, training_row(F.col("doc_id"), 10, 0)).collect()
    expected = sorted((i, float(trie.log10(g).sum())) for i, g in source)
    assert np.allclose(sorted((r.doc_id, r.score) for r in rows), expected)


def test_byte_model_is_a_distribution():
    from vectorfold.llm import ppm

    packed, _ = ppm.grams([b"abracadabra abraham", b"", b"a cab"])
    levels = [np.unique(packed & np.uint64(ppm.mask(j)), return_counts=True) for j in range(ppm.ORDER + 1)]
    trie = ppm.ContextTrie(levels)
    for context in (b"\0\0\0\0\0", b"dabra", b"zzabr", b"zzzzz"):
        head = np.uint64(int.from_bytes(context, "big") << 8)
        assert (10 ** trie.log10(head | np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1, abs=1e-9)


def test_language_of_mixed_and_odd_texts(spark, nothing):
    # Invented sentences.
    samples = {"en": "the cat and the dog were in the house with that thing", "de": "der hund und die katze sind nicht in dem haus gewesen", "ru": "собака и кошка были в доме весь день"}
    model = language_id.fit(spark.createDataFrame([(t, k) for k, t in samples.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string"))
    rows = [(t,) for t in [*samples.values(), None, "", "123 !?", f"{samples['en']} {samples['de']} {samples['de']}"]]
    found = language_id.predict_languages(spark.createDataFrame(rows, "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "ru", "und", "und", "und", "de"]
    assert 0.5 < found[-1].lang_score < 0.8
    assert [tuple(s) for s in found[-1].lang_spans] == [("en", 0, 12), ("de", 12, 22)] and found[3].lang_spans == []
    labels, _ = model.label_words([f"{samples['en']} {samples['ru']}"])
    assert [model.names[i] for i in labels[0]] == ["en"] * 12 + ["ru"] * 8
    assert language_id.fit(nothing).predict(["text"]) == [("und", 0.0, [])]


def test_licenses(spark, nothing):
    clause = TEMPLATES["MIT"].split()
    draw = random.Random(1)
    rows = [
        (1, f"{prose(draw, 500)} {' '.join(clause)} {prose(draw, 500)}"),
        (2, " ".join(["changed", *clause[1:]])),
        (3, " ".join(clause[: len(clause) // 2])),
        (4, "LICENSED under CC BY-NC 4.0!"),
        (5, None),
        (6, "license"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (4, "CC-BY-NC-4.0 notice")]
    assert all(0.8 <= r.containment <= 1 for r in found)
    assert scan_licenses(nothing).count() == 0
    markers = set(marker_words([" ".join(clause)]))
    assert markers & set(clause)


def test_licenses_in_their_published_wording(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ).split()
    others = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    }
    # One word of the clause is changed, each in turn.
    rows = [("MIT", " ".join([*mit[:i], "changed", *mit[i + 1 :]])) for i in range(0, len(mit), 6)] + [*others.items()]
    found = scan_licenses(spark.createDataFrame(rows, "name string, text string"), key="name").collect()
    assert sorted((r.name, r.license) for r in found) == sorted((name, name) for name, _ in rows)


def test_decoded_text_round_trips(texts):
    with open(MODEL, "rb") as file:
        model = sentencepiece_model.PieceModel(file.read())
    for text in texts:
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert digest(model.decode(model.encode(text or ""))) == digest(text or "")
