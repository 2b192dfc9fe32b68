"""Token ids in Huffman-coded files.

Codes are canonical and limited in length, built from the counts of all ids,
so a file needs only the code lengths. Ids are written in blocks of whole
documents; each block can be read alone and notes the bit at which every 256th
id begins, so that all these stretches are decoded side by side with one table
lookup per id. A folder holds ``codes`` and ``blocks`` as Parquet tables:
Spark commits them whole on any storage, also when executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tokens import WORD_BPE, token_ids, tokenizer_path
from vitrine.session import work_dir

BLOCK_IDS = 1 << 16
STRETCH = 256
_LONGEST = 16  # bits of a code, or as many as the number of different ids needs


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits per symbol for the least total with no code over ``longest`` bits (package-merge)."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    rounds, merged = [], leaves
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.r_[leaves, pairs]
        by = np.argsort(both, kind="stable")
        rounds.append(by < len(leaves))  # which entries of the merged row are single symbols
        merged = both[by]
    lengths, take = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for single in reversed(rounds):
        n = int(single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: shorter codes first, then in the order of the symbols."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    longest = int(lengths.max(initial=1))
    steps = np.left_shift(1, longest - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order])
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Codes one after the other, and the bit where every ``STRETCH``-th begins."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    words = np.zeros(int(ends[-1] if len(ends) else 0) // 32 + 3, np.uint64)
    # a code lies within the 64 bits from the 32-bit word it begins in; codes never share a bit, so sums join them
    wide = codes.astype(np.uint64) << (64 - (begins & 31) - lengths).astype(np.uint64)
    word, first = np.unique(begins >> 5, return_index=True)
    if len(word):
        words[word] += np.add.reduceat(wide >> np.uint64(32), first)
        words[word + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), begins[::STRETCH]


def unpack_bits(data: bytes, starts: np.ndarray, n: int, table: np.ndarray, bits: np.ndarray, longest: int) -> np.ndarray:
    """``n`` symbols: ``table`` and ``bits`` give the symbol and the code length for the next ``longest`` bits."""
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = starts.astype(np.int64).copy(), np.zeros((len(starts), STRETCH), np.uint32)
    for i in range(min(n, STRETCH)):
        if i == n - (len(starts) - 1) * STRETCH:
            at = at[:-1]  # the last stretch ends here
        next_ = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - longest)
        next_ = next_.astype(np.int64)
        out[: len(at), i] = table[next_]
        at += bits[next_]
    return out.reshape(-1)[:n]


def _id_counts(ids: DataFrame, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids in use and how often each occurs; no more rows than the vocabulary has entries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch["ids"]:
                more = np.bincount(np.frombuffer(value.as_buffer(), width))
                if len(more) > len(counts):
                    counts, more = more, counts
                counts[: len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    return rows["id"].to_numpy(), rows["n"].to_numpy()


def write_token_files(documents: DataFrame, folder: str, width: str = "<u2") -> None:
    """Write ``documents(doc_id, ids)`` to ``folder`` in ascending order of ``doc_id`` (nulls first).

    ``ids`` holds little-endian unsigned numbers of ``width``: ``<u2`` for 16 bits, or ``<u4`` for 32. Rows may repeat; other columns are ignored.
    """
    spark = documents.sparkSession

    # ids are made once: a first table of them feeds the counts and then the coder
    first = f"{work_dir(spark, 'token-ids')}/data"
    documents.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).write.option("compression", "zstd").parquet(first)
    ids = spark.read.parquet(first)
    symbols, counts = _id_counts(ids, width)
    lengths = code_lengths(counts, max(_LONGEST, len(counts).bit_length()))
    codes = canonical_codes(lengths)
    spark.createDataFrame(pa.table({"id": pa.array(symbols, pa.int64()), "bits": pa.array(lengths, pa.int64())})).coalesce(1).write.parquet(f"{folder}/codes")
    size = int(symbols.max(initial=0)) + 1
    code_of, bits_of = np.zeros(size, np.uint32), np.zeros(size, np.uint8)
    code_of[symbols], bits_of[symbols] = codes, lengths
    coder = spark.sparkContext.broadcast((code_of, bits_of))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_of, bits_of = coder.value
        part, start, size, held, docs = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            all_ids = np.concatenate(held)
            data, marks = pack_bits(code_of[all_ids], bits_of[all_ids].astype(np.int64))
            row = {"part": part, "start": start, "doc_ids": [d for d, _ in docs], "sizes": [n for _, n in docs], "marks": marks.tolist(), "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"], batch["ids"], strict=True):
                held.append(np.frombuffer(value.as_buffer(), width))
                docs.append((doc_id.as_py(), len(held[-1])))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, held, docs = start + size, 0, [], []
        if docs:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64())), ("data", pa.binary())])
    ddl = "part int, start long, doc_ids array<long>, sizes array<long>, marks array<long>, data binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(code, ddl).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` (32-bit numbers) of a folder's documents; ``start`` counts the ids of all documents before it."""
    codes = spark.read.parquet(f"{folder}/codes").orderBy("id").toArrow()
    symbols, lengths = codes["id"].to_numpy(), codes["bits"].to_numpy()
    longest = int(lengths.max(initial=1))
    table, bits = np.zeros(1 << longest, np.uint32), np.zeros(1 << longest, np.uint8)
    first = canonical_codes(lengths) << (longest - lengths)
    for symbol, begin, length in zip(symbols.tolist(), first.tolist(), lengths.tolist(), strict=True):
        end = begin + (1 << (longest - length))
        table[begin:end], bits[begin:end] = symbol, length
    decoder = spark.sparkContext.broadcast((table, bits))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = decoder.value
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["sizes"]])
                ids = unpack_bits(row["data"], np.array(row["marks"], np.int64), int(ends[-1]), table, bits, longest)
                own = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                starts = pa.array(row["before"] + row["start"] + ends[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), starts, pa.array(own, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # one row per written part, so a single task can add them up
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(F.broadcast(sizes.select("part", before.alias("before"))), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_round_trip(spark, root: str) -> DataFrame:
    """Write the token ids of the table folder ``root``'s documents to files and describe what those files hold."""
    folder = f"{work_dir(spark, 'token-files')}/documents"
    write_token_files(token_ids(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path(WORD_BPE), width="<u2"), folder)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
