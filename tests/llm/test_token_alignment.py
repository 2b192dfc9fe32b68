"""Alignment of two tokenizers, against both libraries and all pairs of tokens compared one by one."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrine.llm import token_alignment
from vitrine.llm.tokens import tokenizer_path

ODD = [
    None, "", " ", "a", "two  spaces \n\n\tand tabs", "it's <|endoftext|> and </s> as text", "a ▁ b", "漢字 kana é é   x\x00y", "🙂" * 40, "don't\nDon't",
]


def _ranges(pieces):
    at = 0
    for i, piece in pieces:
        yield i, at, at + len(piece)
        at += len(piece)


def _bytes_of(symbols):
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    return bytes(table[c] for c in symbols)


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(tokenizer_path(token_alignment.BYTE_BPE))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=tokenizer_path(token_alignment.PIECE_BPE))


def _plain(text, libraries):
    """Groups and links of one text."""
    first, second = libraries
    whole = (" " + (text or "")).encode()
    a = [(i, _bytes_of(first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    if not text or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
        return [], [], [], []
    a, b = list(_ranges(a)), list(_ranges(b))
    shared = sorted({e for *_, e in a} & {e for *_, e in b})
    groups, at = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, s, e in side if at <= s and e <= end) for side in (a, b)))
        at = end
    return a, b, groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_alignment_matches_all_pairs(spark, texts, libraries, common, monkeypatch):
    monkeypatch.setattr(token_alignment, "_COMMON_PAIRS", common)
    rows = [(i, t) for i, t in texts.items() if i != 6] + list(enumerate(ODD, 200)) + [(None, "one two"), (None, "one two"), (200, "one")]
    aligned, pairs = token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    plain = [(i, *_plain(t, libraries)) for i, t in rows]
    documents = Counter(pair for *_, links in plain for pair in set(links))
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    want = [
        (i, len(a), len(b), len(groups), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for i, a, b, groups, links in plain
    ]
    assert sorted((tuple(r) for r in aligned.collect()), key=str) == sorted(want, key=str)
    assert {((r.a, r.b), r.documents, r.best) for r in pairs.collect()} == {(p, n, n == most[p[0]]) for p, n in documents.items()}


def test_very_long_text_and_other_columns(docs, texts, libraries):
    row = token_alignment.align_tokens(docs)[0].filter("doc_id = 6").first()
    assert row.n_a == len(libraries[0].encode(" " + texts[6], add_special_tokens=False).ids) and row.n_b == len(libraries[1].encode(texts[6]))
    assert row.n_links == row.n_a + row.n_b - row.n_groups


def test_no_documents(no_docs):
    aligned, pairs = token_alignment.align_tokens(no_docs)
    assert aligned.count() == pairs.count() == 0
