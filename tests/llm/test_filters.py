"""Quality rules, toxicity, licences, URL rules and the archive."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timezone
from urllib.parse import urljoin

from pyspark.sql import functions as F

from vitrine.llm import license_rules, quality_rules, toxicity, url_rules, warc_store


def test_statistics_match_plain_counting(docs, texts):
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        again = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        want[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    rows = quality_rules.text_statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in rows} == want


def test_repeats_and_symbols(spark):
    df = spark.createDataFrame([(1, "a b c a b c a"), (2, "x x x x"), (3, "p\nq\np\n\n\np"), (4, "#a |b| <c> A!")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.text_statistics(df).collect()}
    assert [got[i].n_repeat_words for i in (1, 2, 3)] == [7, 4, 0]
    assert got[3].n_dup_lines == 2 and (got[4].n_symbols, got[4].n_capitals, got[4].n_exclamations) == (5, 1, 1)


def test_decision_list_finds_the_threshold(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        junk = i % 5 == 0
        rows.append((i, " ".join(("w%d%s" % (draw.randrange(10**6), "$$" if junk else "")) for _ in range(60)), int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = quality_rules.remove_poor(docs, docs.select("doc_id", "quality"))
    assert {r.doc_id for r in kept.collect()} == {i for i, _, good in rows if good}
    rules = quality_rules.learn_from_labels(docs, docs.select("doc_id", "quality"))
    assert "symbols per word" in str(rules)
    assert str(quality_rules.learn_from_labels(docs, docs.select("doc_id", "quality").limit(0))) == "else accept"


def test_toxicity_on_held_out_texts(spark, texts):
    draw = random.Random(2)
    words = texts[6].split()
    rows = []
    for i in range(400):
        some = draw.sample(words, 80)
        if i % 4 == 0:
            some[draw.randrange(80)] = draw.choice(["zorkface", "Grubhead"])  # insults made up for the test
        rows.append((i, " ".join(some), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300)
    assert right >= 95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "zorkface " * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(odd, model).collect()}
    assert got[1] == got[2] < 0.5 < got[3]
    assert toxicity.train(docs, docs.limit(0)).intercept == 0


def test_licenses(spark):
    mit = "Released under the MIT License."
    grant = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'
    rows = [(1, f"Words first.\n{mit}"), (2, grant), (3, f"{grant}\nAll rights reserved."), (4, None), (5, ""), (6, "The MIT licence is short."), (7, f"{mit} {mit}")]
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["Apache-2.0", "all-rights-reserved"], 4: [], 5: [], 6: [], 7: ["MIT"]}


def test_common_notices_and_texts(spark):
    lgpl = """
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the
 *    documentation and/or other materials provided with the distribution.
"""
    names = """ * 3. Neither the name of Example Works nor the names of its contributors may be
 *    used to endorse or promote products derived from this software."""
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This work is licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; terms may apply.": ["CC-BY-SA-3.0"],
        "Licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "// Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in compliance with the License.": ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "Released under the GNU GPLv3+.": ["GPL-3.0-or-later"],
        "It is distributed under the GNU Affero General Public License version 3.": ["AGPL-3.0-only"],
        "The code is released under the ISC license.": ["ISC"],
        "The game was released under the GPL.": ["GPL"],
        lgpl: ["LGPL-2.1-or-later"],
        bsd: ["BSD-2-Clause"],
        bsd + names: ["BSD-3-Clause"],
        "One. Two. Three. This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "This project is not licensed under the MIT License.": [],
        "The code isn't released under the GPL but under the zlib license.": ["Zlib"],
        "It may not be distributed under the terms of the GNU General Public License, version 3.": [],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0-only"],
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
        "The permit was released under a limit of 3 clauses. A licence is long.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))
    own = license_rules.scan_licenses(docs, names=[("House-1", "isc license")], known=[("long", "a licence is long")], rules=[("Long", ["long"])])
    assert [r.licenses for r in own.orderBy("doc_id").collect() if r.licenses] == [["House-1"], ["Long"]]


def test_poor_documents_go_and_columns_stay(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60 if i % 2 else 5)), -i, "mine", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, _words string, row string")
    kept = quality_rules.remove_poor(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 2]


def test_link_targets_are_resolved_like_a_browser(spark):
    pages = ["http://a.org/x/y.html?q=1#f", "https://a.org", "http://a.org/x/"]
    targets = ["//b.org/c", "/d", "page.html", "../up?a=1&amp;b=2", "./z/../w", "?n=2", "#top", "https://c.org/e&amp;f", "..", "a/b/../../../../r"]
    df = spark.createDataFrame([(p, t) for p in pages for t in targets], "url string, target string")
    got = df.select("url", "target", url_rules.resolve(F.col("target"), F.col("url")).alias("found")).collect()
    assert [(r.url, r.target, r.found) for r in got] == [(r.url, r.target, urljoin(r.url, r.target.replace("&amp;", "&"))) for r in got]


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    link = '<head><link rel="canonical" href="%s"></head>'
    pages = spark.createDataFrame([
        (1, "http://A.Bad.net/x?q", None), (2, "https://mirror.com/x", link % "http://A.Bad.net/x?q"), (3, "https://other.com/", ""),
        (4, "https://good.org/fr/1", link % "https://mirror.com/x"), (5, None, link % "/x"), (6, "mailto:x", None),
        (7, "https://alias.com/a", '<meta http-equiv="refresh" content="0; url=/b">'), (8, "https://alias.com/b", link % "http://c.net/"),
    ], "page_id long, url string, html string")
    rules = url_rules.rule_table(spark, (("net/", "block"), ("org/fr/", "allow")))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(pages, rules).collect()}
    assert got[1] == ("a.bad.net", "/x", "net/", "block") and got[4][2:] == ("org/fr/", "allow")
    assert got[2][2:] == (None, "allow")  # joined with a blocked and an allowed page
    assert got[3][3] == "allow" and got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("alias.com", "/a", None, "block") and got[8][3] == "block"


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(1, "u1", "same"), (2, "u2", "same"), (3, "u3", None), (4, "u4", ""), (5, "u\r\n5", "é" * 50_000), (6, None, "same")]
    warc_store.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3
    facts = {r.page_id: r for r in warc_store.payload_facts(spark, str(tmp_path)).collect()}
    for r in warc_store.read_records(spark, str(tmp_path)).collect():
        payload = (dict((i, h) for i, _, h in pages)[r.page_id] or "").encode()
        header, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert bytes(r.payload) == payload and header.startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert body == (payload if facts[r.page_id].record_type == "response" else b"") + b"\r\n\r\n"
        assert facts[r.page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: (f.record_type, f.refers_to) for i, f in facts.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None)}


def test_archive_keeps_all_payloads_of_a_page_fetched_again(spark, tmp_path):
    pages = [(1, "u1", "A"), (1, "u1", "B"), (5, "u5", "A")]
    warc_store.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    records = warc_store.read_records(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in records) == [(1, b"A"), (1, b"B"), (5, b"A")]
    facts = warc_store.payload_facts(spark, str(tmp_path)).collect()
    assert sorted((f.page_id, f.record_type, f.refers_to or 0) for f in facts) == [(1, "response", 0), (1, "revisit", 5), (5, "response", 0)]


def test_archive_stores_each_payload_once(spark, tmp_path):
    pages = [(1, "u1", "A"), (1, "u1", "A"), (None, "u2", "A"), (None, "u3", "B"), (None, "u4", "B"), (2, "u5", "C"), (2, "u5", "D")]
    captured = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    warc_store.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path), captured=captured)
    assert sorted(bytes(r.payload) for r in spark.read.parquet(f"{tmp_path}/payloads").collect()) == [b"A", b"B", b"C", b"D"]
    records = warc_store.read_records(spark, str(tmp_path)).collect()
    assert Counter((r.page_id, bytes(r.payload).decode()) for r in records) == Counter((i, h) for i, _, h in pages)
    assert all(b"\r\nWARC-Date: 2026-03-01T12:00:00Z\r\n" in bytes(r.record) for r in records)
    names = {re.search(rb"WARC-Record-ID: (\S+)", bytes(r.record))[1] for r in records if r.page_id == 2}
    assert len(names) == 2
