"""Token ids of texts by a public tokenizer, with the work shared between equal words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
_CACHED_PIECES = 900_000  # bounds a worker's memory

# how a vocabulary of lower-cased words splits text into pieces
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# the same for texts of ASCII and Latin-1 letters alone, where lower-casing is plain too
_SIMPLE_TEXT = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
_SIMPLE_PIECES = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """The ids of each piece met so far, as bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.model = tokenizer.model
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in byte-level vocabularies
        other = [b for b in range(256) if b not in kept]
        self.alphabet = {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(other)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.clear()
        symbols = piece.encode().decode("latin-1").translate(self.alphabet)
        self[piece] = found = np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()
        return found


class Encoder:
    """Ids as the tokenizers library gives them for a whole text, without special tokens added.

    For vocabularies of lower-cased words, simple texts are split here and the
    library encodes each distinct piece once; other texts and vocabularies go
    through the library as they are.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(self.tokenizer.to_str())
        steps = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = ((rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0].get("pattern")
        self.by_piece = steps == ["NFC", "Replace", "Lowercase"] and split == {"Regex": _SPLIT}
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.pieces = _Pieces(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; none for a null text."""
        text = text or ""
        if self.by_piece and _SIMPLE_TEXT.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.pieces.__getitem__, _SIMPLE_PIECES.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file; its pieces stay known from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def token_ids(docs: DataFrame, path: str, end_id: int | None = 2, width: str = "<u4") -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text, ...)``: ids as little-endian unsigned numbers, then ``end_id``.

    ``width`` is ``<u4`` for 32 bits or ``<u2`` for 16, which holds ids below 65,536; a larger one is an error.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def narrow(ids: bytes) -> bytes:
        if width == "<u4":
            return ids
        wide = np.frombuffer(ids, "<u4")
        if wide.max(initial=0) > np.iinfo(width).max:
            raise ValueError(f"token id {wide.max()} does not fit {width}")
        return wide.astype(width).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(path)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([narrow(of.encode(t.as_py()) + end) for t in part["text"]], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
