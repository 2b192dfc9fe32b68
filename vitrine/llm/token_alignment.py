"""How the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into ranges of bytes. Where both end a token, the
text falls into groups that can be translated on their own; inside a group,
tokens are linked when their ranges overlap. Counting in how many documents
two ids are linked gives, for each id of the first vocabulary, its usual
counterparts in the second.

A task works on Arrow columns for many documents at once: token lists are
flattened, cumulative sums of token lengths give each token's end in its
document, and a hash join on those ends brings the two tokenizers together.
Link counts are grouped in the task and added up by Spark.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrine.llm.token_counts import PIECE_BPE
from vitrine.llm.tokens import tokenizer_path
from vitrine.llm.words import blocks, utf8
from vitrine.session import materialize

BYTE_BPE = "byte_bpe_50k.json"
_BLOCK_BYTES = 1 << 21
_COMMON_PAIRS = 1 << 20  # pairs whose counts every task holds; the others are joined
_PARTIAL_COUNTS = 1 << 20  # pairs a task groups before it passes them on
# where no token goes on with a space after another character, a text can be cut there
_UNITS = re.compile(r"(?<=\S)(?= \S)")
# how byte-level vocabularies split text into pieces
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Vocabulary:
    """The bytes of every token, one after the other, and where each begins."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = pa.array([str(i) for i in range(len(tokens))])
        self.crosses_spaces = any(b" " in t.lstrip(b" ") for t in tokens)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` in a row."""
        length = self.length[ids]
        skipped = np.repeat(self.start[ids] - (np.cumsum(length) - length), length)
        return self.bytes[skipped + np.arange(len(skipped))]


def _byte_level(path: str) -> tuple[_Vocabulary, Callable[[list[str]], list[list[int]]]]:
    """The vocabulary and the encoder of a byte-level tokenizer; strings of special tokens are plain text."""
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    library.no_truncation()
    library.no_padding()
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in such vocabularies
    byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    added = library.get_added_tokens_decoder()
    names = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    tokens = [b"" if i in added else bytes(byte_of[c] for c in name) for i, name in enumerate(names)]
    rules = json.loads(library.to_str())
    merged = [library.token_to_id("".join(pair)) for pair in rules["model"]["merges"]]
    if merged == sorted(merged) and not rules["normalizer"] and rules["pre_tokenizer"].get("use_regex"):
        # ids follow the order of merges, so they serve as ranks: the same ids at a third of the time
        ranks = {token: i for i, token in enumerate(tokens) if token}
        fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        return _Vocabulary(tokens), lambda texts: [fast.encode_ordinary(t) for t in texts]
    return _Vocabulary(tokens), lambda texts: [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def _pieces(path: str) -> tuple[_Vocabulary, Callable[[list[str]], list[list[int]]]]:
    """The vocabulary and the encoder of a tokenizer that puts a space before each text and falls back to bytes."""
    library = SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return _Vocabulary(tokens), lambda texts: library.encode([t[1:] for t in texts], num_threads=1)


_LOADED: dict[tuple[str, str], list] = {}


def _tokenizers(paths: tuple[str, str]) -> list:
    if paths not in _LOADED:
        _LOADED[paths] = [_byte_level(paths[0]), _pieces(paths[1])]
    return _LOADED[paths]


def _encode(texts: list[str], tokenizers: list) -> list[pa.Array]:
    """For each tokenizer the list of ids of every text. Texts begin with a space; each distinct unit is encoded once."""
    whole = any(vocabulary.crosses_spaces for vocabulary, _ in tokenizers)
    split = [[t] if whole else _UNITS.split(t) for t in texts]
    ends = np.cumsum([0, *map(len, split)])
    units = pa.array([u for parts in split for u in parts], pa.string()).dictionary_encode()
    distinct, found = units.dictionary.to_pylist(), []
    for _, encode in tokenizers:
        ids = pa.array(encode(distinct), pa.list_(pa.int32())).take(units.indices)
        before = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())]
        found.append(pa.ListArray.from_arrays(before[ends].astype(np.int32), pc.list_flatten(ids)))
    return found


def _token_ends(ids: pa.Array, vocabulary: _Vocabulary, name: str) -> pa.Table:
    """Every token's id as ``name`` and ``at``: its document in the upper bits, then the byte of it where the token ends."""
    document, flat = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids)
    total = np.cumsum(vocabulary.length[flat.to_numpy()])
    before = np.r_[0, total][ids.offsets.to_numpy()[:-1]]
    return pa.table({"at": (document << 40) + total - before[document], name: flat})


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings, the next one up to each of ``ends``, joined into one string each."""
    return pc.binary_join(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values), separator)


def _spelled(ids: pa.Array, vocabulary: _Vocabulary, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text give its bytes back."""
    bytes_ = vocabulary.spell(pc.list_flatten(ids).to_numpy())
    ends = np.r_[0, np.cumsum(vocabulary.length[pc.list_flatten(ids).to_numpy()])][ids.offsets.to_numpy()]
    if np.array_equal(ends, at) and np.array_equal(bytes_, raw):
        return np.ones(len(ids), np.bool_)
    return np.array([np.array_equal(bytes_[a:b], raw[c:d]) for a, b, c, d in zip(ends, ends[1:], at, at[1:], strict=False)], np.bool_)


_FACTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), *((f, pa.int64()) for f in _FACTS), ("groups_sha256", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("pair", pa.int64()), ("documents", pa.int64()),
])
_ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>, pair long, documents long"


def _align(block: pa.RecordBatch, tokenizers: list) -> tuple[pa.RecordBatch, pa.Table]:
    """A row for every document of the block, and in how many of them each pair of ids is linked.

    ``pairs`` holds a document's linked ids, the first in the upper 32 bits,
    and ``times`` how many of its tokens link them.
    """
    texts = pc.binary_join_element_wise("", block["text"].cast(pa.string()), " ")
    used = pc.not_equal(pc.fill_null(block["text"], ""), "").to_numpy(zero_copy_only=False)
    vocabularies = [v for v, _ in tokenizers]
    place = np.flatnonzero(used)
    texts = texts.take(pa.array(place))
    ids = _encode(texts.to_pylist(), tokenizers)
    raw, at = utf8(texts)
    good = _spelled(ids[0], vocabularies[0], raw, at) & _spelled(ids[1], vocabularies[1], raw, at)
    if not good.all():
        place, ids = place[good], [i.take(pa.array(np.flatnonzero(good))) for i in ids]
        ids = [pa.ListArray.from_arrays(np.r_[0, np.cumsum(pc.list_value_length(i).to_numpy())].astype(np.int32), pc.list_flatten(i)) for i in ids]

    ends = [_token_ends(i, v, name) for i, v, name in zip(ids, vocabularies, "ab", strict=True)]
    cuts = ends[0].join(ends[1], "at", join_type="full outer", use_threads=False).combine_chunks()
    cuts = cuts.take(pa.array(np.argsort(cuts["at"].to_numpy())))
    from_a, from_b = (cuts[c].is_valid().to_numpy() for c in "ab")
    document = cuts["at"].to_numpy() >> 40
    both = np.flatnonzero(from_a & from_b)  # the last token of a group ends here, on either side
    groups = [
        _joined(v.names.take(pc.list_flatten(i)), np.cumsum(own)[both], ",")
        for i, v, own in zip(ids, vocabularies, (from_a, from_b), strict=True)
    ]
    n_groups = np.bincount(document[both], minlength=len(place))
    written = _joined(pc.binary_join_element_wise(*groups, "|"), np.cumsum(n_groups), ";")

    # between two cuts lie one token of each side: a link
    a, b = (pc.fill_null_backward(cuts[c]).to_numpy().astype(np.int64) for c in "ab")
    linked = pa.table({"document": document, "pair": (a << 32) + b}).group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    linked = linked.take(pa.array(np.argsort(linked["document"].to_numpy(), kind="stable"))).combine_chunks()
    sizes = np.zeros(len(block), np.int64)
    sizes[place] = np.bincount(linked["document"].to_numpy(), minlength=len(place))
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    columns = {"doc_id": block["doc_id"]}
    for name, of in zip(_FACTS, [*(pc.list_value_length(i).to_numpy() for i in ids), n_groups, np.bincount(document, minlength=len(place))], strict=True):
        column = np.zeros(len(block), np.int64)
        column[place] = of
        columns[name] = pa.array(column)
    digests = [""] * len(block)
    for i, text in zip(place, written, strict=True):
        digests[i] = hashlib.sha256(text.as_buffer()).hexdigest()
    columns["groups_sha256"] = pa.array(digests)
    for name, values in (("pairs", "pair"), ("times", "count_all")):
        columns[name] = pa.ListArray.from_arrays(offsets, linked[values].combine_chunks() if len(linked) else pa.array([], pa.int64()))
    none = pa.nulls(len(block), pa.int64())
    counts = linked.select(["pair"]).group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "documents"])
    return pa.RecordBatch.from_arrays([*columns.values(), none, none], schema=_ALIGNED), counts


def _added_up(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])


def _count_rows(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """Partial counts as rows of the same table, without a document."""
    for part in counts.combine_chunks().to_batches(1 << 16):
        empty = [pa.nulls(len(part), field.type) for field in list(_ALIGNED)[:-2]]
        yield pa.RecordBatch.from_arrays([*empty, part["pair"], part["documents"]], schema=_ALIGNED)


def _common(counts: DataFrame) -> pa.Table:
    """``pair, documents, best`` of the most frequent pairs, at most ``_COMMON_PAIRS`` of them."""
    level = F.floor(4 * F.log2("documents"))
    room, least = _COMMON_PAIRS, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred rows at most
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return counts.filter(level >= least if least is not None else F.lit(False)).select("pair", "documents", "best").toArrow()


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``n_best, count_sum`` of every aligned document."""
    common = aligned.sparkSession.sparkContext.broadcast({c: v.to_numpy() for c, v in zip(("pair", "documents", "best"), _common(counts).columns, strict=True)})
    facts = ["row", "doc_id", *_FACTS, "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = pa.array(common.value["pair"]), common.value["documents"], common.value["best"]
        for batch in batches:
            pairs, times = batch["pairs"].flatten(), batch["times"].flatten().to_numpy()
            row = pc.list_parent_indices(batch["pairs"]).to_numpy()
            found = pc.fill_null(pc.index_in(pairs, value_set=known), -1).to_numpy()
            hit, rare = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
            sums = [np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)]
            np.add.at(sums[0], row[hit], times[hit] * best[found[hit]])
            np.add.at(sums[1], row[hit], times[hit] * documents[found[hit]])
            ends = np.searchsorted(row[rare], np.arange(len(batch) + 1)).astype(np.int32)
            left = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int64())) for v in (pairs.to_numpy()[rare], times[rare])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in facts), *map(pa.array, sums), *left], [*facts, "n_best", "count_sum", "pairs", "times"])

    ddl = f"row long, {_ALIGNED_DDL.split(', pairs')[0]}, n_best long, count_sum long, pairs array<long>, times array<long>"
    found = materialize(aligned.select(*facts, "pairs", "times").mapInArrow(look_up, ddl), "common-links")
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_counts")
    )
    return found.join(rare, "row", "left").select(
        *facts[1:6], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_counts", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The alignment of every document, and the linked ids of the whole corpus.

    The first result has a row for each of ``docs(doc_id, text, ...)``:
    ``doc_id``, the tokens of either side (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links to the counterpart that is the most frequent
    one of its first id, ties included), ``count_sum`` (the documents that hold
    a link, summed over links) and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. The second result has ``a, b, documents,
    best`` for every pair of ids linked anywhere.

    ``byte_path`` names a byte-level vocabulary, applied to a space and the
    text, and ``piece_path`` one of pieces, which adds that space itself. Null
    and empty texts, and texts that either tokenizer does not give back byte
    for byte, have no tokens: zeros and an empty digest. Rows that repeat an
    id, or have none, are kept and counted each; other columns are ignored.
    """
    paths = (byte_path or tokenizer_path(BYTE_BPE), piece_path or tokenizer_path(PIECE_BPE))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, counts, held = _tokenizers(paths), [], 0
        for batch in batches:
            for block in blocks(batch, "text", _BLOCK_BYTES):
                rows, found = _align(block, tokenizers)
                yield rows
                counts.append(found)
                held += len(found)
                if held > _PARTIAL_COUNTS:
                    counts = [_added_up(counts)]
                    held = len(counts[0])
                    if held > _PARTIAL_COUNTS // 2:
                        yield from _count_rows(counts[0])
                        counts, held = [], 0
        if counts:
            yield from _count_rows(_added_up(counts))

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED_DDL)
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = rows.filter("pair is not null").groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    counts = materialize(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # at most a row for each id of the vocabulary
    counts = materialize(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-ranks")
    pairs = counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents", "best")
    return _with_counts(rows.filter("pair is null"), counts), pairs


def aligned_documents(spark, root: str) -> DataFrame:
    """How a byte-level vocabulary and one of pieces cover the documents of the table folder ``root``."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"))[0]
