"""Corpus operators against brute force, on small rows made up for the tests:
nulls, empty and very long texts, repeated rows, and clashing column names."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import (
    byte_bpe, embedding_dedup, license_scan, line_dedup, ngram_join, packing, personal_data, quality, secret_scan, token_files,
)
from cardledger.llm import text as T
from cardledger.llm.components import connected_components, written

WORDS = [f"w{i}" for i in range(400)] + ["the", "of", "and"]
SCHEMA = "doc_id long, text string, lang string, source string, rank string, words string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    rows = [(i, t, "en", f"site{i % 7}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "é " * 30, "a　b", "x" * 30_000, "1" * 5_000, prose(1, 20_000)]


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (7, 7), (21, 20)] + [(100 + i, 101 + i) for i in range(50)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20} | {100 + i: 100 for i in range(51)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("n,percent,block", [(3, 90, 600), (5, 80, 600), (5, 80, 2_000_000)])
def test_near_duplicates(spark, n, percent, block):
    base = [prose(i, 120).split() for i in range(6)]
    texts = list(ODD)
    for i, words in enumerate(base):
        for k in range(8):
            changed = list(words)
            for j in range(k):
                changed[(17 * j + i) % 120] = f"new{i}{j}{k}"
            texts.append(" ".join(changed))
    texts += texts[-3:] + [t.upper() for t in texts[-2:]]
    grams = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    label = list(range(len(texts)))
    for i in label[:]:
        for j in range(i):
            both = len(grams[i] & grams[j])
            if both and 100 * both >= percent * len(grams[i] | grams[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    got = ngram_join.near_duplicates(frame(spark, texts), n, percent, block).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == [(i, len(g), label[i]) for i, g in enumerate(grams)]


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_similar_sets_have_a_common_key(percent):
    r, bands = np.random.default_rng(percent), ngram_join.size_bands(percent)
    for _ in range(500):
        shared = int(r.integers(1, 300))
        every = shared * 100 // percent  # as few in common as similar sets may have
        own = shared + int(r.integers(0, every - shared + 1))
        grams = r.integers(0, 2**64, every, dtype=np.uint64)
        pair = [np.sort(grams[:own]), np.sort(np.concatenate([grams[:shared], grams[own:]]))]
        keys = [set(ngram_join.region_keys(grams, bands, percent).tolist()) for grams in pair]
        assert every == shared or keys[0] & keys[1]


def test_texts_that_share_passages_with_many_others_form_no_group(spark):
    passage = lambda i, j: prose(1_000 * min(i, j) + max(i, j), 60)
    texts = [" ".join(passage(i, j) for j in range(12) if j != i) for i in range(12)]
    assert ngram_join._groups(ngram_join._signatures(frame(spark, texts), 3, 90)).count() == 0


def test_a_large_group_is_split_where_sets_share_only_frequent_ngrams(spark):
    common = prose(0, 200)
    texts = [f"{common} {' '.join(f'w{i}x{j}' for j in range(200))}" for i in range(8)]
    docs = frame(spark, [*texts, texts[3] + " end", texts[3]])
    chained = ngram_join._signatures(docs, 5, 80).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    left = ngram_join._regrouped(docs, chained.withColumn("group", F.lit(1).cast("long")), 5, 80, block=1_000).collect()
    assert sorted(r.doc_id for r in left) == [3, 8] and len({r.group for r in left}) == 1


def test_near_duplicates_leave_one_table(spark):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cardledger")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert ngram_join.near_duplicates(frame(spark, [prose(1, 50), prose(1, 50), None])).count() == 3
    assert [name.rpartition("-")[0] for name in set(os.listdir(folder)) - before] == ["near-duplicates"]


def test_near_duplicates_of_an_empty_table(spark):
    assert ngram_join.near_duplicates(frame(spark, [])).count() == 0


def test_token_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = frame(spark, [*ODD, prose(3, 50), "a  b \n\n c"])
    token_files.write_token_files(docs, path, f"file://{tmp_path}/t", end_id=2)
    got = token_files.read_token_files(spark, f"file://{tmp_path}/t").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc.doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_byte_bpe(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = [*ODD, "  it's  12 ٣٤ !!?\r\n x", "💩 é̂"]
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.BytePairs.load(path).ranks, special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, texts), path), path).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        assert (row.ids, bytes(row.decoded)) == (own.encode_ordinary(text or ""), (text or "").encode())


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = frame(spark, [*ODD, *[prose(i, 20 * i) for i in range(40)]])
    pieces = written(packing.cut_documents(docs, path, end_id=0, capacity=512), "pieces")
    rows = packing.pack_pieces(pieces, capacity=512).collect()
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= 1.05 * -(-sum(r.length for r in rows) // 512) + 1
    tokenizer = Tokenizer.from_file(path)
    for doc in docs.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(r.ids) for r in own) == ids and all(r.length == 512 for r in own[1:])


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(0)
    centres = r.normal(size=(40, 16))
    vectors = [(centres[i % 40] + r.normal(size=16) * 0.25).tolist() for i in range(600)]
    vectors += vectors[:20] + [[0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: np.array(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links, label = Counter(), list(range(len(rows)))
    for i, a in good.items():
        for j, b in good.items():
            if j < i and i % 2 == j % 2 and len(a) == len(b) and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b):
                links.update([i, j])
                x, y = label[i], label[j]
                label = [min(x, y) if z in (x, y) else z for z in label]
    assert sum(links.values()) > 100
    got = embedding_dedup.near_duplicate_vectors(table, block=50).orderBy("vec_id").collect()
    assert [tuple(x) for x in got] == [(i, links[i], label[i], label[i] == i) for i in range(len(rows))]


def test_vectors_with_repeated_and_null_ids_and_many_lengths(spark):
    near = lambda i: [float(i == 0), float(i == 1), 0.1]
    rows = [(7, near(0)), (8, [1.0, 0.0, 0.0]), (7, near(1)), (9, [0.0, 1.0, 0.0]), (None, [0.0, 1.0, 0.01]), (None, [0.0, 0.0, 1.0])]
    # Every length has a pair of equal direction, under ids of its own.
    rows += [(100 * n + i, [float(i + 1)] * n) for n in range(4, 1_010) for i in (0, 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int").coalesce(4)
    got = Counter(map(tuple, embedding_dedup.near_duplicate_vectors(table).collect()))
    want = [(7, 1, 7, True), (8, 1, 7, False), (7, 2, 7, True), (9, 2, 7, False), (None, 2, 7, False), (None, 0, None, True)]
    want += [(100 * n + i, 1, 100 * n, i == 0) for n in range(4, 1_010) for i in (0, 1)]
    assert got == Counter(want)
    assert embedding_dedup.near_duplicate_vectors(table.where("false")).count() == 0


def test_boilerplate_lines(spark):
    shared, rare = "this line is on every site of the web", "this one is on very few sites only"
    texts = [f"own {i} {prose(i, 5)}\n{shared}\n{rare if i < 4 else ''}" for i in range(14)] + [None, "", shared]
    got = [r.text for r in line_dedup.remove_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()]
    want = [t if i == 0 or not t else "\n".join(x for x in t.split("\n") if x != shared) for i, t in enumerate(texts)]
    assert got == want


def test_short_boilerplate_lines(spark):
    texts = [f"own {i}\n\nMenu\n \t\n{'Few' if i < 4 else ''}" for i in range(14)]
    got = [r.text for r in line_dedup.remove_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], *(t.replace("Menu\n", "") for t in texts[1:])]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "mail ann@mail.example.com or call +1 (555) 555-0101, from 10.0.0.256 or 10.0.0.25 card 4111 1111 1111 1111 not 4111111111111112"
    found = written(personal_data.candidate_spans(frame(spark, [text, *ODD])), "spans")
    found = personal_data.find_personal_data(found, personal_data.train_classifier(found))
    base = {r.doc_id: [text[s.start : s.end] for s in r.base] for r in found.where("size(base) > 0").collect()}
    assert base == {0: ["ann@mail.example.com", "+1 (555) 555-0101", "10.0.0.25", "4111 1111 1111 1111"]}
    masked = personal_data.mask(found)
    assert masked.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert masked.orderBy("doc_id").first().text == (
        "mail <email> or call <phone>, from 10.0.0.256 or <ip> card <card> not 4111111111111112"
    )


@pytest.mark.parametrize("cues", [0, 2])
@pytest.mark.parametrize("strict", [20, 4_000, 200_000])
def test_loose_number_after_a_cue_word(spark, strict, cues):
    # Made-up numbers: strict ones with a country code, with or without cue words.
    texts = ["call 212-555-0142 now", "item 123-456-7890 in stock", *["see +1 212 555 0101 ok", "phone +1 212 555 0101 ok"][: cues or 1]]
    few = written(personal_data.candidate_spans(frame(spark, texts)), "spans")
    many = few.where("doc_id >= 2").select(F.explode(F.sequence(F.lit(1), F.lit(strict // max(cues, 1)))), "*").drop("col")
    model = personal_data.train_classifier(few.where("doc_id < 2").unionByName(many))
    spans = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(few, model).collect()}
    assert (spans[0], spans[1]) == (1, 0)


def brute_spans(text, patterns):
    return sorted((m.start(), m.end()) for p in patterns for m in re.finditer(p, text))


def test_spans_of_random_texts(spark):
    # Made-up texts of few characters, so that spans touch, repeat and overlap.
    r = random.Random(11)
    patterns = ["a+", "[ab]c", "é."]
    texts = ["".join(r.choices("aabcé \n😀", k=r.choice([0, 3, 40, 3_000]))) for _ in range(60)]
    table = frame(spark, texts)
    for i, p in enumerate(patterns):
        table = table.withColumn(f"s{i}", T.located(F.col("text"), p, T.matches(F.col("text"), p)))
    cut = T.replaced(F.col("text"), F.array_sort(F.concat("s0", "s1")), lambda s: F.concat(F.lit("<"), F.length(s["match"]).cast("string"), F.lit(">")))
    got = table.select("text", "s0", T.apart(F.col("s1"), F.col("s2")).alias("free"), cut.alias("cut")).collect()
    for row in got:
        text = row.text
        assert [(s.start, s.end) for s in row.s0] == brute_spans(text, patterns[:1])
        assert all(s.match == text[s.start : s.end] and text[: s.start].endswith(s.before) for s in row.s0)
        others = brute_spans(text, patterns[2:])
        free = [(a, b) for a, b in brute_spans(text, patterns[1:2]) if not any(c < b and a < d for c, d in others)]
        assert [(s.start, s.end) for s in row.free] == free
        out, at = "", 0
        for a, b in brute_spans(text, patterns[:2]):
            if a >= at:
                out += text[at:a] + f"<{b - a}>"
            at = max(at, b)
        assert row.cut == out + text[at:]


def test_text_with_many_addresses(spark):
    # Made-up server log.  The time limit is far above what linear work takes.
    text = " ".join(f"u{i}@mail.example.com 10.0.{i % 250}.{i % 199}" for i in range(50_000))
    started = time.monotonic()
    found = written(personal_data.candidate_spans(frame(spark, [text])), "spans")
    found = personal_data.find_personal_data(found, personal_data.train_classifier(found))
    row = found.select(F.size("base").alias("n"), F.size("spans").alias("all")).first()
    assert (row.n, row["all"]) == (100_000, 100_000)
    assert personal_data.mask(found).first().text == " ".join(["<email> <ip>"] * 50_000)
    assert time.monotonic() - started < 100


def test_secrets(spark):
    # Made-up keys: random characters are found, patterned ones aren't.
    r = random.Random(5)
    key = lambda n: "".join(r.choice("ABCDEFGHJKMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789+/") for _ in range(n))
    texts = [f"see {key(60)} here" for _ in range(30)] + ["see " + "zzzz1111" * 8 + " here"] * 30
    texts += ["my Token = 'abc123'", "token=abc", "AKIA" + "A1" * 8, "0123456789abcdef01234567", *ODD]
    spans = written(secret_scan.candidate_spans(frame(spark, texts)), "spans")
    rows = secret_scan.find_secrets(spans, secret_scan.text_limits(spans)).orderBy("doc_id").collect()
    kinds = [[s.kind for s in row.spans] for row in rows]
    assert sum(k == ["random"] for k in kinds[:30]) >= 26
    assert kinds[30:60] == [[]] * 30
    assert kinds[60:64] == [["assign"], [], ["access"], ["hex"]]


def test_random_keys_of_every_alphabet(spark):
    # Made-up keys among many paths, which are plain text.
    r = random.Random(8)
    texts = [f"see /{'/'.join(r.choice(['usr', 'share', 'lib2', 'local', 'python3', 'site']) for _ in range(9))}" for _ in range(600)]
    alphabets = [letters for _, letters in secret_scan.ALPHABETS]
    lower, upper = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    for letters in [*alphabets, lower, upper]:
        texts += ["see " + "".join(r.choice(letters) for _ in range(40)) for _ in range(60)]
    spans = written(secret_scan.candidate_spans(frame(spark, texts)), "spans")
    rows = secret_scan.find_secrets(spans, secret_scan.text_limits(spans)).orderBy("doc_id").collect()
    found = [len(row.spans) > 0 for row in rows]
    assert sum(found[:600]) <= 30
    assert all(sum(found[i : i + 60]) >= 50 for i in range(600, len(texts), 60))


def test_keys_with_few_digits(spark):
    # Made-up keys with one digit or none, and long words and names without any.
    r = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    texts = ["see " + "".join(r.choice(letters) for _ in range(21)) + r.choice(["7", "k"]) for _ in range(60)]
    texts += ["krankenversicherungskarte", "internationalization", "getApplicationConfigurationValue", "otorrinolaringologia"] * 15
    spans = written(secret_scan.candidate_spans(frame(spark, texts)), "spans")
    rows = secret_scan.find_secrets(spans, secret_scan.text_limits(spans)).orderBy("doc_id").collect()
    found = [len(row.spans) > 0 for row in rows]
    assert sum(found[:60]) >= 48 and not any(found[60:])


def distance(p, q):
    """Jensen-Shannon distance, written out."""
    middle = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    halves = [sum(a * math.log2(a / m) for a, m in zip(x, middle) if a > 0) for x in (p, q)]
    return math.sqrt(max(sum(halves) / 2, 0))


def test_quality(spark):
    texts = [*ODD, "spam " * 200, prose(2, 300), "# $ % & " * 60 + prose(3, 100), "a b\n\na b\n \na b\nc", "日本語の文章です。" * 20, "The 😀 of É\n" * 9]
    rows = quality.judge(quality.document_features(frame(spark, texts))).orderBy("doc_id").collect()
    common = quality.COMMON_WORDS["en"].split()
    for row, text in zip(rows, texts, strict=True):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (row.n_symbols, row.n_dup_lines) == (symbols, len(lines) - len(set(lines)))
        if not text:
            assert not any(row.char_shares) and not any(row.word_shares)
            continue
        classes = [len(re.findall(c, text)) for c in ("[A-Z]", "[0-9]", r"[#*$%&|<>]", r"[^\x00-\x7f]", r"[\x20\x09-\x0d]")]
        shares = [n / len(text) for n in [*classes, len(text) - sum(classes)]]
        assert row.char_shares == pytest.approx(shares) and sum(row.char_shares) == pytest.approx(1)
        profile = quality.CHAR_PROFILES["en"]
        assert row.char_distance == pytest.approx(distance(shares, [*profile, 1 - sum(profile)]))
        if words:
            counts = Counter(w.lower() for w in words)
            single = [counts[w] for w in common[:10]]
            listed = [*single, sum(counts[w] for w in common[10:])]
            shares = [n / len(words) for n in [*listed, len(words) - sum(listed)]]
            assert row.word_shares == pytest.approx(shares)
            assert row.word_distance == pytest.approx(distance(shares, quality.word_profile()))
    assert not rows[9].kept and rows[9].base_failed


def test_quality_of_plain_and_scrambled_prose(spark):
    # Made up for the test.
    plain = {
        "en": "The ferry left the harbour at seven, and by the time it reached the island the fog had lifted from most of the "
        "bay. A man on the upper deck said that he had made the trip for thirty years and that it was never the same twice. "
        "We walked from the pier to the old lighthouse, which is now a small museum, and talked with the keeper about the "
        "storms of last winter. In the afternoon the wind turned to the west, so the boat was late, but nobody seemed to mind.",
        "de": "Die Fähre verließ den Hafen um sieben Uhr, und als sie die Insel erreichte, hatte sich der Nebel über der Bucht "
        "gelichtet. Ein Mann auf dem oberen Deck sagte, dass er die Fahrt seit dreißig Jahren macht und dass sie nie gleich "
        "ist. Wir gingen von der Mole zu dem alten Leuchtturm, der heute ein kleines Museum ist, und sprachen mit dem Wärter "
        "über die Stürme des letzten Winters. Am Nachmittag drehte der Wind nach Westen, und das Schiff kam zu spät in den Hafen.",
    }
    rows = []
    for i, (lang, text) in enumerate(plain.items()):
        rows += [(4 * i, text, lang), (4 * i + 1, text.upper(), lang), (4 * i + 2, re.sub(r"(?<=\w) ", "&& ", text), lang), (4 * i + 3, text.upper(), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda d: {r.doc_id: r.kept for r in quality.judge(quality.document_features(d)).collect()}
    assert kept(docs) == {i: i % 4 in (0, 3) for i in range(8)}
    # A verdict doesn't depend on the other documents.
    assert kept(docs.where("doc_id = 2")) == {2: False} and kept(docs.where("doc_id = -1")) == {}


def test_licenses(spark):
    texts = ["x\nReleased under the MIT License.", "Redistribution and use in source and binary forms, with or without\nmodification, are "
             "permitted provided that the following conditions are met: 1.", "no license here", *ODD]
    rows = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT"], ["BSD"], *[[]] * (len(texts) - 2)]


MIT = """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD = """Copyright (c) 2020, Example Inc.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of Example Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY.
"""


def commented(text):
    return "/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\nint main() {}"


def test_whole_license_notices(spark):
    joined = MIT.replace("Example\n\n", "Example\n")
    texts = [MIT, joined, BSD, GPL, *map(commented, (MIT, BSD, GPL)), MIT.replace("\n", "\r\n")]
    rows = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    mit, bsd, gpl = ["MIT"], ["BSD-3-Clause"], ["GPL-3.0-or-later"]
    assert [r.licenses for r in rows] == [mit, mit, bsd, gpl, mit, bsd, gpl, mit]


def test_common_licenses(spark):
    library = GPL.replace("program is free", "library is free").replace("GNU General", "GNU Lesser General")
    notices = {
        "GPL-2.0-or-later": GPL.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2"),
        "GPL-2.0": "it is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
                   "License version 2 as\npublished by the Free Software Foundation.",
        "LGPL-2.1-or-later": library.replace("version 3", "version 2.1"),
        "LGPL-3.0-or-later": library,
        "AGPL-3.0-or-later": GPL.replace("GNU General", "GNU Affero General"),
        "AGPL-3.0": "   GNU AFFERO GENERAL PUBLIC LICENSE\n      Version 3, 19 November 2007\n\n Copyright (C) 2007",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not",
        "ISC": "Copyright (c) 2020, Ann Example\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
               "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission "
               "notice appear in all copies.\n\nTHE SOFTWARE",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        "Apache-2.0": "   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS",
        "proprietary": "Copyright 2020 Example Inc. All rights reserved.",
    }
    texts = [*notices.values(), BSD.replace("Example Inc.\n", "Example Inc.\nAll rights reserved.\n", 1)]
    rows = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*([name] for name in notices), ["BSD-3-Clause"]]


def test_notices_inside_sentences(spark):
    holder = "the Example Institute of Very Long Names for Made Up Holders of Rights in Test Data and All of Its Friends"
    texts = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later\n": "GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "Distributed under the terms of the GNU General Public License v3.0.": "GPL-3.0",
        "It is available under the GPLv3 or later, as you like.": "GPL-3.0-or-later",
        "This software is released under the Apache License 2.0.": "Apache-2.0",
        "Released under the 2-clause BSD license": "BSD-2-Clause",
        BSD.replace("Example Inc. nor", f"{holder} nor"): "BSD-3-Clause",
        BSD.partition("3. ")[0]: "BSD-2-Clause",
        "The MIT License is short, and the GPL is long.": None,
        "He was released under the condition that he mit der Bahn fuhr; the shop is licensed under local law.": None,
        "Which license is better, Apache 2.0 or MIT?": None,
        "a study published by MIT": None,
    }
    rows = license_scan.scan_licenses(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[name] if name else [] for name in texts.values()]


def test_checksums_match_the_library(spark):
    data = np.arange(5, dtype="<u4").tobytes()
    assert spark.createDataFrame([(data,)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(data)
