"""The chosen-path join, against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest

from tests.llm.test_near_duplicates import _components, _shingles
from vitrine.llm.chosen_path import ChosenPath, near_copies, similar_sets


def _expected(rows, words, percent):
    sets = [_shingles(t, words) for _, t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    of = _components(range(len(rows)), links)
    ids = {c: min((rows[i][0] for i in of if of[i] == c and rows[i][0] is not None), default=None) for c in set(of.values())}
    return sorted(((rows[i][0], len(sets[i]), ids[of[i]] if ids[of[i]] is not None else rows[i][0]) for i in of), key=str)


def _found(result):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in result.collect()), key=str)


@pytest.mark.parametrize(("words", "percent", "small"), [(5, 85, 50), (3, 70, 2)])
def test_classes_match_all_pairs(docs, texts, words, percent, small):
    want = _expected(list(texts.items()), words, percent)
    got = near_copies(docs, ChosenPath(words=words, percent=percent, small=small))
    assert _found(got) == want and len({c for *_, c in want}) < len(want)
    assert {r.doc_id for r in got.filter("kept").collect()} == {i for i, _, c in want if i == c}


def test_form_letters_are_branched_until_they_part(spark):
    """Letters with the same wording and other names: close to the threshold on both sides."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(200)]

    def letter(blanks):
        words = list(base)
        for k in range(blanks):
            words[10 + 18 * k] = f"x{draw.randrange(10**9)}"
        return " ".join(words)

    rows = [(i, letter(6)) for i in range(150)]
    rows += [(1000 + i, rows[i][1] + f" end{i}") for i in range(0, 150, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert _found(near_copies(docs, ChosenPath(small=5))) == _expected(rows, 5, 85)


def test_repeated_and_missing_ids(spark, texts):
    a, b = texts[50] + texts[51], texts[52] + texts[53]
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b + " end"), (2, ""), (2, None), (None, None), (3, a + " end")]
    assert _found(near_copies(spark.createDataFrame(rows, "doc_id long, text string"))) == _expected(rows, 5, 85)


def test_links_are_similar(docs, texts):
    rows, links = similar_sets(docs)
    of = {bytes(r.set_id): _shingles(texts[r.doc_id], 5) for r in rows.collect() if r.set_id}
    found = links.collect()
    assert found
    for link in found:
        s, t = of[bytes(link.set_a)], of[bytes(link.set_b)]
        assert link.similarity == len(s & t) / len(s | t) >= 0.85


def test_no_documents(no_docs):
    assert near_copies(no_docs).count() == 0
