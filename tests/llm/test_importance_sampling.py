"""The draw and its scores, against a plain reading of the same texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vitrine.llm.importance_sampling import resample


def _features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def _expected(rows, target, percent, least_words):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    all_s, all_t, out = sum(corpus.values()), sum(wanted.values()), []
    for doc_id, text in rows:
        n_words, found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_s + 10000) / ((corpus[b] + 1) * (all_t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize(("percent", "least_words", "accuracy"), [(25, 20, 0.001), (50, 0, 0.2), (100, 1, 0.001)])
def test_draw_matches_a_full_sort(spark, docs, texts, percent, least_words, accuracy):
    target = [texts[50], "Lo ba-mi 42 " + "x" * 200, None, ""]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words, accuracy=accuracy)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(list(texts.items()), target, percent, least_words)


def test_repeated_and_missing_ids_and_ties(spark, texts):
    rows = [(None, texts[50]), (None, texts[50]), (7, texts[50]), (7, texts[50]), (7, texts[51]), (8, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = resample(docs, docs, percent=50, least_words=1)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(rows, [t for _, t in rows], 50, 1)


def test_no_documents_and_no_target(spark, docs, no_docs):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs).count() == docs.count()
