"""Packing documents into training sequences of equal length.

Documents are cut into pieces that fit a sequence. Pieces are dealt at random
into groups of bounded size, and each group is packed on its own: longest piece
first, into the first sequence with room for it. A tournament tree over the
room left in each sequence finds that one in logarithmic time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import WORD_BPE, token_ids, tokenizer_path
from vitrine.session import materialize

_GROUP_SEQUENCES = 1_000


def cut(documents: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pieces of at most ``capacity`` ids of ``documents(doc_id, ids)``.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and the piece's ``ids``. Documents without ids
    have no piece.
    """
    n = F.octet_length("ids") / 4
    starts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), n.cast("long") - 1, F.lit(capacity).cast("long")))
    pieces = documents.select("doc_id", "ids", n.cast("long").alias("doc_tokens"), F.explode(starts).alias("start"))
    return pieces.select(
        "doc_id", "start", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"), "doc_tokens",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * capacity)).alias("ids"),
    )


class _Rooms:
    """Room left in each sequence, under a tree whose nodes hold the larger of their two children."""

    def __init__(self, sequences: int, capacity: int) -> None:
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` ids into the first sequence that has room: its number and the room it had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        room, found = most[node], node - self.leaves
        most[node] = room - size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found, room


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece."""
    rooms = _Rooms(len(lengths), capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequence[i], room = rooms.take(int(lengths[i]))
        offset[i] = capacity - room
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` there of each; columns of these names are replaced.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to
    ``capacity``; rows may repeat. Offsets leave no gap. An empty input gives
    an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, math.ceil(total / capacity / _GROUP_SEQUENCES))
    # by the whole row, so that rows without an id are dealt out too
    place = F.pmod(F.xxhash64(*(name for name, kind in pieces.dtypes if not kind.startswith(("map", "variant")))), F.lit(groups))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        first = rows["group of sequences"].to_numpy().astype(np.int64) << 32
        return rows.drop(["group of sequences"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in pieces.dtypes), "sequence_id long", "offset long"])
    return pieces.select("*", place.alias("group of sequences")).groupBy("group of sequences").applyInArrow(fill, schema)


def sequences(packed: DataFrame, capacity: int = 4096, pad_id: int = 0) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the packed pieces (with their ``ids``) joined up and padded to ``capacity`` ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    padding = F.lit(np.full(capacity, pad_id, "<u4").tobytes())
    return joined.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.substring(F.concat(ids, padding), F.lit(1), F.lit(4 * capacity)).alias("ids"))


def training_sequences(docs: DataFrame, path: str | None = None, capacity: int = 4096) -> DataFrame:
    """The documents of ``docs(doc_id, text, ...)`` as padded sequences of token ids, ready to train on.

    Returns ``sequence_id``, ``doc_ids`` (the document of each piece, in order)
    and ``ids``, ``capacity`` little-endian unsigned 32-bit numbers.
    """
    return sequences(pack(cut(token_ids(docs, path or tokenizer_path(WORD_BPE)), capacity), capacity), capacity)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids instead of the ids themselves.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. ``path``
    names the vocabulary file. Each document ends with id 2, so that it has at
    least one piece.
    """
    pieces = cut(token_ids(docs, path or tokenizer_path(WORD_BPE)), capacity)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), capacity)


def packed_documents(spark, root: str) -> DataFrame:
    """The documents of the table folder ``root`` packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
