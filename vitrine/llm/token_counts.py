"""Token counts by byte-pair merging, without producing any ids.

A text starts as a linked list of characters. A heap holds the adjacent pairs
that form a vocabulary entry, best rank first; each pop merges one pair and
offers the two pairs around it. The count is the number of starting symbols
less the merges made.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.tokens import tokenizer_path

PIECE_BPE = "piece_bpe_32k.model"
_CACHED_PARTS = 1_000_000  # bounds a worker's memory
_SPACE = "▁"  # how vocabularies write a space


class PieceCounter:
    """Counts as the sentencepiece library gives them for a byte-pair vocabulary with byte fallback."""

    def __init__(self, path: str) -> None:
        library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        normal = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in normal}
        # no entry goes on with a space or a line break after another character: texts can be cut there
        inside = "".join({pair for piece in self.rank for pair in map("".join, zip(piece, piece[1:], strict=False))})
        spaces = any(a != _SPACE and b == _SPACE for piece in self.rank for a, b in zip(piece, piece[1:], strict=False))
        self.parts = None if spaces else re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n" if "\n" not in inside else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.known: dict[str, int] = {}

    def merge(self, part: str) -> int:
        """Tokens of a piece of text that no merge leaves."""
        rank = self.rank
        symbols: list[str | None] = list(part)
        count = sum(1 if s in rank else len(s.encode()) for s in part)  # characters without an entry become bytes
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        heap = [(rank[pair], i, pair) for i in range(len(part) - 1) if (pair := part[i : i + 2]) in rank]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if symbols[i] is None or j == len(symbols) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = pair, None, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
                if (new := pair + symbols[after[i]]) in rank:
                    heappush(heap, (rank[new], i, new))
            if before[i] >= 0 and (new := symbols[before[i]] + pair) in rank:
                heappush(heap, (rank[new], before[i], new))
            count -= 1
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = _SPACE + text.replace(" ", _SPACE)
        if self.parts is None:
            return self.merge(text)
        total, known = 0, self.known
        for part in self.parts.findall(text):
            n = known.get(part)
            if n is None:
                n = self.merge(part)
                if len(known) >= _CACHED_PARTS:
                    known.clear()
                if len(part) <= 64:
                    known[part] = n
            total += n
        return total


_COUNTERS: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text, ...)``; a null text has none of either.

    ``path`` names the vocabulary file. Other columns are ignored.
    """
    path = path or tokenizer_path(PIECE_BPE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(path) or _COUNTERS.setdefault(path, PieceCounter(path))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark, root: str, limit: int = 4096) -> DataFrame:
    """Token counts of the documents of the table folder ``root``, and which exceed a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
