"""Benchmark passages, against a search for every window."""

from __future__ import annotations

import re

from vitrine.llm.decontaminate import find_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_passages_match_every_window(spark, docs, texts):
    long = _words(texts[6])
    items = [("a", " ".join(long[500:530])), ("a", " ".join(long[500:530])), ("b", "ONE"), ("c", None), ("d", "!?"), ("e", " ".join(_words(texts[60])[3:14])), ("f", "not there at all")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {}
    for i, text in texts.items():
        words, hit, found = _words(text), set(), set()
        for name, item in items:
            sought = _words(item)
            size = min(10, len(sought))
            for p in range(len(sought) - size + 1) if size else ():
                for q in range(len(words) - size + 1):
                    if words[q : q + size] == sought[p : p + size]:
                        hit |= set(range(q, q + size))
                        found.add(name)
        want[i] = (len(words), len(hit), found)
    rows = find_passages(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in rows} == want
    longest = next(r for r in rows if r.doc_id == 6).matches
    assert ("a", 500, 30) in [tuple(m) for m in longest]
    clean = remove_contaminated(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]} and clean.columns == docs.columns


def test_without_documents_or_items(spark, docs, no_docs):
    bench = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert find_passages(no_docs, bench).count() == 0
    assert find_passages(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
