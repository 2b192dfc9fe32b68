"""The similarity join and the components it rests on, against all pairs compared one by one."""

from __future__ import annotations

import pytest

from vitrine.llm.components import connected_components
from vitrine.llm.jaccard_join import Similarity, keep_one, near_duplicates, similarity_join


def _shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _components(nodes, links):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(docs, texts, words, percent):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _components(sets, links)
    rows = near_duplicates(docs, Similarity(words=words, percent=percent, word_bits=12)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(rows) == len(sets) and len(set(want.values())) < len(sets)


def test_links_are_similar_and_span_the_groups(docs, texts):
    groups, links = similarity_join(docs)
    rows, of = groups.collect(), {}
    for r in rows:
        of.setdefault(r.set_id and bytes(r.set_id), []).append(r.doc_id)
    pairs = [(of[bytes(x.set_a)], of[bytes(x.set_b)], x.similarity) for x in links.collect()]
    for a, b, similarity in pairs:
        s, t = _shingles(texts[a[0]], 5), _shingles(texts[b[0]], 5)
        assert similarity == len(s & t) / len(s | t) >= 0.8
    same = [(ids[0], i) for key, ids in of.items() if key for i in ids]
    assert pairs and _components(texts, [*same, *((a[0], b[0]) for a, b, _ in pairs)]) == {r.doc_id: r.component_id for r in rows}


def test_one_of_each_group_stays(docs, texts):
    kept = keep_one(docs)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {0, 1, 2, 3, 10} <= ids and not ids & {4, 40} and kept.columns == docs.columns


def test_one_row_stays_where_ids_repeat_or_are_missing(spark, texts):
    a, b, c = (" ".join(texts[6].split()[i : i + 100]) for i in (0, 200, 400))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, b + " end"), (3, c + " end"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(((r.doc_id, r.text) for r in keep_one(docs).collect()), key=str)
    assert kept == sorted([(1, a), (2, c), (2, b + " end"), (None, None), (None, None)], key=str)
    groups = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert groups == sorted([(1, 1), (1, 1), (None, 1), (None, 2), (None, 2), (2, 2), (2, 2), (3, 2), (None, None), (None, None)], key=str)


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, *star, (7, 7), (None, 3)], "a long, b long")
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert {r.node: r.component for r in connected_components(edges).collect()} == want
    assert connected_components(edges.limit(0)).count() == 0
