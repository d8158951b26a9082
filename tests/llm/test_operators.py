"""The text-corpus operators against plain Python versions, on small made-up rows with odd cases among them."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirante.llm import main_text, packing, repetition, secrets, vectors, web_archives
from mirante.llm.licenses import RULES, SENTENCES, find_licenses
from mirante.llm.mixing import mix_documents
from mirante.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from mirante.llm.url_rules import judge_urls, mine_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int, seed: int = 1) -> list:
    """Random words, near and exact copies, then null, empty, blank, short, non-ASCII and very long texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(n)]
    for base in texts[:n // 4]:
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [base, " ".join(words), base.upper()]
    return texts + [None, "", " \n\t ", "one", "two words", "É é\u00a0ß \x0b x", "a b c " * 30_000, "line\nline\n\nline \nline", "# $ % & | < > * " * 20]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", f"s{i % 3}", 0.5) for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept double").repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def test_repetition_measures_equal_plain_counts(documents, texts):
    rows = repetition.repetition_measures(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert repetition.without_repetitive(documents).columns == documents.columns


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, documents, texts, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    root = lambda i: i if label[i] == i else root(label[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    rows = near_duplicate_classes(spark, documents, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):  # larger than one block; many pairs lie below the threshold
        words = list(base)
        for k in rng.sample(range(150), rng.randint(1, 3)):
            words[k] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_secrets_by_pattern_and_by_field(spark):
    # All values below are random and made up for the test.
    hidden = "ghp_" + "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bD1fG3hJ5"
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("aeiourstnl", k=rng.randint(2, 9))) for _ in range(120))
    rows = [(i, prose()) for i in range(60)] + [(100, f'é Token : "abcdefghijkl" x'), (101, f"{prose()} auth = \"{hidden}\" {prose()}"), (102, None),
                                                (103, ""), (104, "token = password: abcdefghijklmnop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert found[100] == [("assign", 2, 23)]
    text = dict(rows)[101]
    assert [(k, text[a:b]) for k, a, b in found[101]] == [("tagged", hidden)]
    assert found[102] == found[103] == found[104] == [] and not any(found[i] for i in range(60))
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert hidden not in masked[101] and "[secret]" in masked[101] and masked[5] == dict(rows)[5] and masked[102] is None


def test_field_finds_the_best_tags():
    rng = np.random.default_rng(0)
    tokens = secrets.tokenise(np.frombuffer(b"a b1 key = 9f8e7d6c5b4a3f2e1d0c x y", np.uint8), np.array([0, 35]))
    for _ in range(30):
        field = secrets.Field(rng.normal(size=(int(secrets._OFFSETS[-1]), 3)) * 2, rng.normal(size=(3, 3)))
        score, best = field.scores(tokens.features), None
        for path in np.ndindex(*[3] * len(score)):
            value = sum(score[i, t] for i, t in enumerate(path)) + sum(field.moves[a, b] for a, b in zip((2, *path), (*path, 2)))
            best = max(best or (value, path), (value, path))
        assert tuple(field.tag(tokens)) == best[1]


def test_packing_places_every_piece_once(spark, documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack_documents(spark, documents, path).cache()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces.collect():
        by_doc[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p[2] for p in sorted(by_doc[i])) == ids.tobytes()
        assert len(by_doc[i]) == -(-len(ids) // 1024)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 1024
    assert packing.packed_sequences(pieces).count() == len(by_sequence)


def test_mixture_meets_weights_and_redistributes_among_siblings(spark):
    # a/x offers too little for its weight; its sibling a/y takes over before b does.
    rows = [(i, "word " * 10, d, lang) for i, (d, lang) in enumerate([("a", "x")] * 10 + [("a", "y")] * 400 + [("b", "x")] * 400 + [("b", None)] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string")
    mixed = mix_documents(spark, docs, {"domain": F.col("domain"), "lang": F.col("lang")}, {"domain": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1}}, 0.5, 2)
    taken = collections.Counter((r.domain, r.lang) for r in mixed.collect())
    assert taken["a", "x"] == 20 and abs(taken["a", "x"] + taken["a", "y"] - 203) <= 2 and abs(sum(taken.values()) - 407) <= 4
    assert taken["b", None] == 10


def test_licenses_by_sentence_sequences(spark):
    mit = f"{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}".replace("to deal", "to\ndeal")
    rows = [(1, mit), (2, "Text.\nReleased under the MIT Licence."), (3, None), (4, "no such thing"), (5, SENTENCES["mit-notice"])]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: []}


#: Licence notices as published, line ends included.
NOTICES = {
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,""",
    "GPL-2.0-or-later": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "Apache-2.0": """Copyright 2020 A. Name

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Name Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

(2) Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "ISC": """Copyright (c) 2020 A Name
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def test_licenses_find_notices_as_published(spark):
    rows = [(name, text) for name, text in NOTICES.items()]
    rows += [(" ".join(ids), "\n".join(SENTENCES[i].replace("*", "A. Name") for i in ids)) for _, ids in RULES]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {name: [name] for name in NOTICES} | {" ".join(ids): [name] for name, ids in RULES}


def test_url_rules_listed_then_mined(spark):
    labelled = spark.createDataFrame([(f"http://site{i % 7}.example.com/{'win-casino' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(400)],
                                     "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://A.Example.org/es/1"), (2, "x://org"), (3, None), (4, "no url"), (5, "http://q.com/casino-win?x"), (6, "http://q.com/news")],
                                  "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled, {"org/": "allow", "example.org/es/": "block"}).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("org", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("q.com", "/casino-win", None, "block"), 6: ("q.com", "/news", None, "allow")}
    assert mine_rules(labelled.where("bad is null")).isEmpty()


def test_small_rejected_host_gives_a_rule_in_a_large_table(spark):
    url = F.when(F.col("id") < 30, "http://spam.example.com/").otherwise(F.concat(F.lit("http://site"), F.col("id") % 50, F.lit(".example.com/")))
    labelled = spark.range(20_000).select(url.alias("url"), ((F.col("id") < 30) | (F.col("id") % 3 == 0)).alias("bad"))
    assert [(r.tokens, r.confidence) for r in mine_rules(labelled).collect()] == [(["spam"], 1.0)]


def test_url_rules_use_tokens_that_most_urls_have(spark):
    # Shops under .com are rejected, most others are not; two thirds of all URLs are under .com.
    kinds = [("http://a.com/shop", True, 95), ("http://a.com/shop", False, 5), ("http://a.org/shop", False, 40), ("http://a.com/news", False, 180), ("http://a.org/news", False, 100)]
    labelled = spark.createDataFrame([(url, bad) for url, bad, n in kinds for _ in range(n)], "url string, bad boolean")
    assert [(sorted(r.tokens), r.confidence) for r in mine_rules(labelled).collect()] == [(["com", "shop"], 0.95)]
    most = spark.createDataFrame([("http://casino.a/", True)] * 60 + [("http://b.a/", False)] * 40, "url string, bad boolean")
    assert [r.tokens for r in mine_rules(most).collect()] == [["casino"]]


def test_archives_round_trip(spark, tmp_path):
    def arc(version, records):
        about = f"{version} 0 test\nfields\n".encode()
        extra = " 200 - - 0 f.arc" if version == 2 else ""
        out = f"filedesc://f.arc 0.0.0.0 20250101000000 text/plain{extra} {len(about)}\n".encode() + about + b"\n"
        for url, block in records:
            out += f"{url} 192.0.2.1 20250203040506 text/html{extra} {len(block)}\n".encode() + block + b"\n"
        return out
    bodies = [b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\nsame\r\n\r\n", b"HTTP/1.1 200 OK\r\nA: 2\r\n\r\nsame\r\n\r\n", b"", "é\x00 raw".encode()]
    files = spark.createDataFrame([(arc(1, [("http://a/b c", bodies[0]), ("u:1", bodies[2])]),), (arc(2, [("u:2", bodies[1]), ("u:3", bodies[3])]),), (None,)], "content binary")
    records = web_archives.mark_revisits(web_archives.convert_arc(files), F.col("url"))
    web_archives.write_warc(records, str(tmp_path / "warc"))
    back = {r.url: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(back) == {"http://a/b%20c", "u:1", "u:2", "u:3"} and back["u:2"].date == "2025-02-03T04:05:06Z"
    assert back["http://a/b%20c"].record_type == "revisit" and back["http://a/b%20c"].refers_to == back["u:2"].record_id
    assert back["http://a/b%20c"].payload_bytes == 8 and bytes(back["u:2"].payload) == b"same\r\n\r\n" and bytes(back["u:3"].payload) == bodies[3]
    assert back["u:3"].payload_digest == base64.b32encode(hashlib.sha1(bodies[3]).digest()).decode()


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[200:900] = x[200]  # more equal vectors than neighbours asked for
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    score = x[::20].astype(float) @ x.astype(float).T
    hits = 0
    for q, s in zip(range(0, 1500, 20), score):
        s[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -np.round(s, 9)))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 5 * 75
    assert found[400] == [200, 201, 202, 203, 204]
    assert vectors.nearest(table, table.where("vec_id = 2000")).isEmpty()


def test_queries_in_sparse_regions_get_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    dense = np.eye(64)[rng.integers(0, 40, 3000)] * 10 + rng.normal(size=(3000, 64)) * 0.01
    sparse = np.eye(64)[np.arange(40) % 20 + 44] * 50
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(np.concatenate([dense, sparse]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(table, table.where("vec_id % 20 = 0")).groupBy("query_id").count().collect()
    assert len(found) == 152 and {r["count"] for r in found} == {20}
    few = vectors.nearest(table.where("vec_id >= 3028"), table.where("vec_id >= 3028")).groupBy("query_id").count().collect()
    assert len(few) == 12 and {r["count"] for r in few} == {11}


def test_main_text_keeps_the_article_only(spark):
    page = ('<html><head><title>no</title></head><body><header>no</header><nav>no</nav><div class="cookie-notice">no</div><article><h1>T<i>i</i>tle &amp</h1>'
            '<p title="a>b">One\n two<br>three &lt;b&gt;<script>no("</p>")</script><form>no</form><div id="comments">no</div></article><footer>no')
    rows = [(1, "http://h/1", page), (2, None, None), (3, "http://h/3", ""), (4, "x", "plain <b>te</b>xt"), (5, "http://h/5", "<body><div class=menu>no</div><p>yes")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("Title & One two three <b>", 25), 2: ("", 0), 3: ("", 0), 4: ("plain text", 10), 5: ("yes", 3)}


def test_main_text_tells_article_headers_from_page_headers_and_comments(spark):
    def page(i):
        return (f'<body><div class="siteHeader">no</div><article class="post"><header class="entry-header"><h1>Title {i}</h1></header><p>Text {i * i}</p>'
                f'<article class="comment">no {i}</article></article><article class="comment">no, {"longer than the article " * 9}</article>'
                f'<div class="commentList">no {i}</div></body>')
    rows = [(i, f"http://h/{i}", page(i)) for i in range(8)] + [(9, "http://alone/", page(9))]
    got = {r.page_id: r.text for r in main_text.main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} Text {i * i}" for i in [*range(8), 9]}


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert repetition.repetition_measures(none).isEmpty() and secrets.secret_spans(none).isEmpty() and find_licenses(none).isEmpty()
    assert near_duplicate_classes(spark, none).isEmpty() and packing.pack_documents(spark, none).isEmpty()
    assert mix_documents(spark, none, {"lang": F.col("lang")}, {}).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_texts(spark, pages).isEmpty() and judge_urls(pages, spark.createDataFrame([], "url string, bad boolean"), {}).isEmpty()
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(table, table).isEmpty() and web_archives.convert_arc(spark.createDataFrame([], "content binary")).isEmpty()
