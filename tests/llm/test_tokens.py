"""Token ids, packing, coded files and counts, against the tokenizer libraries."""

from __future__ import annotations

import random
from heapq import heappop, heappush

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm.packing import cut, pack, sequences
from vitrine.llm.token_counts import PIECE_BPE, PieceCounter, count_tokens
from vitrine.llm.token_files import canonical_codes, code_lengths, read_token_files, write_token_files
from vitrine.llm.tokens import WORD_BPE, Encoder, token_ids, tokenizer_path

# invented texts that try the tokenizers' special cases
ODD = ["It's 42 o'clock, WE'RE here!'s", "ΟΔΟΣ", "é é ÀÖ×÷ß", "日本語 😀 ok", "<|endoftext|> x <|startoftext|>", "<s> </s>", "a b\x1cc\x85d", "\x00", "▁▁x  y ", "  lead\n\n\ttail  "]


def _ids(texts):
    library = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    return {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}


def _read(value):
    return np.frombuffer(value, "<u4").tolist()


def test_ids_match_the_library():
    encoder, library = Encoder(tokenizer_path(WORD_BPE)), Tokenizer.from_file(tokenizer_path(WORD_BPE))
    assert encoder.by_piece
    for text in ODD:
        assert _read(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_id_once(docs, texts):
    want = _ids(texts)
    packed = pack(cut(token_ids(docs, tokenizer_path(WORD_BPE)), 512), 512)
    rows = packed.orderBy("doc_id", "start").collect()
    joined, used = {i: [] for i in texts}, {}
    for r in rows:
        assert r.start == len(joined[r.doc_id]) and r.length == len(_read(r.ids)) and r.doc_tokens == len(want[r.doc_id])
        joined[r.doc_id] += _read(r.ids)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == want
    for places in used.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    least = sum(r.length for r in rows) / 512
    assert len(used) <= 11 / 9 * least + 1  # what first-fit decreasing guarantees
    full = {r.sequence_id: _read(r.ids) for r in sequences(packed, 512, pad_id=7).collect()}
    assert all(len(ids) == 512 for ids in full.values())
    assert all(full[r.sequence_id][r.offset : r.offset + r.length] == _read(r.ids) for r in rows)


def test_packing_nothing(no_docs):
    assert pack(cut(token_ids(no_docs, tokenizer_path(WORD_BPE)))).count() == 0


def test_files_give_back_all_ids_in_order(spark, docs, no_docs, texts, tmp_path):
    write_token_files(token_ids(docs, tokenizer_path(WORD_BPE), width="<u2"), f"{tmp_path}/ids")
    want, before = _ids(texts), 0
    for r in read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        assert (r.start, _read(r.ids)) == (before, want.pop(r.doc_id))
        before += len(r.ids) // 4
    assert not want
    write_token_files(token_ids(no_docs, tokenizer_path(WORD_BPE), width="<u2"), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_ids_over_16_bits(spark, docs, tmp_path):
    ids = [5, 70_000, 65_536, 70_000, 131_071]
    wide = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes()))], "doc_id long, ids binary")
    write_token_files(wide, f"{tmp_path}/wide", width="<u4")
    assert [_read(r.ids) for r in read_token_files(spark, f"{tmp_path}/wide").collect()] == [ids]
    with pytest.raises(Exception, match="token id 70000 does not fit <u2"):
        token_ids(docs, tokenizer_path(WORD_BPE), end_id=70_000, width="<u2").collect()


def test_codes_are_prefix_free_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free, limited = code_lengths(counts, 16), code_lengths(counts, 5)
    heap, least = sorted(counts.tolist()), 0
    while len(heap) > 1:  # the total of a Huffman code is the sum of all its merges
        pair = heappop(heap) + heappop(heap)
        heappush(heap, pair)
        least += pair
    assert int((free * counts).sum()) == least and limited.max() == 5
    for lengths in (free, limited):
        codes = [f"{c:0{n}b}" for c, n in zip(canonical_codes(lengths), lengths, strict=True)]
        assert not any(a != b and b.startswith(a) for a in codes for b in codes)


def test_counts_match_the_library(docs, texts):
    path = tokenizer_path(PIECE_BPE)
    library, counter, draw = sentencepiece.SentencePieceProcessor(model_file=path), PieceCounter(path), random.Random(5)
    for text in [*ODD, *("".join(draw.choice("ab  \n▁é日<s>/0") for _ in range(40)) for _ in range(300))]:
        assert counter.count(text) == len(library.encode(text)), text
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts.items()}
