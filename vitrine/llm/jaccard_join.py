"""Near-duplicate documents: an exact set-similarity join of word shingles.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent``. A set keeps its tokens in one global
order, rarest first. Linked sets differ in few tokens, so they agree within a
short prefix of that order:

* rare tokens are indexed one by one, which makes short lists;
* a prefix that runs on into frequent tokens is extended and indexed by pairs
  of frequent tokens of the same class, since one frequent token alone would
  bring together everything that quotes a popular passage.

How frequent a token can be follows from the rarest of its words, counted over
all documents in a table of fixed size. Sets that share an index entry are
compared with the entry's hub first: the one that shares most entries with
others, which in a group of near copies is the text they stem from. Only sets
which that leaves in different components are paired with each other. Parities
of the sets (each differing token flips one bit) rule most pairs out before
the tokens are read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.words import blocks, letter_codes, mix, word_hashes
from vitrine.session import materialize

WHITE_SPACE = b" \t\n\r\x0b\x0c"
_PARITY_LONGS = 16
_PARITIES = [f"p{i}" for i in range(_PARITY_LONGS)]
_BLOCK_ROWS = 2_000  # bounds the parities a task holds at once
_LEVEL_SHIFT = np.uint64(58)  # a token: its words' frequency level, then a hash


@dataclass(frozen=True)
class Similarity:
    """``words`` per shingle and the least similarity in ``percent``; ``word_bits`` sizes the table of word counts."""

    words: int = 5
    percent: int = 80
    word_bits: int = 22

    @property
    def smallest(self) -> int:
        """The fewest tokens of a set that can be linked with a different one."""
        return math.ceil(self.percent / (100 - self.percent))

    @property
    def classes(self) -> int:
        """Classes of frequent tokens: as many as leave every set enough pairs."""
        return max(1, self.smallest - 1)


def _word_levels(docs: DataFrame, rule: Similarity) -> tuple[np.ndarray, int]:
    """Per word bucket the logarithm of its count, and the level from which words are frequent."""
    codes = letter_codes(WHITE_SPACE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << rule.word_bits, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                hashes, _ = word_hashes(block["text"], codes)
                np.add.at(counts, (hashes & np.uint64(len(counts) - 1)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        for i in range(0, len(used), 1 << 16):
            part = used[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["bucket", "n"])

    levels = (
        docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        .select(F.col("bucket").cast("int"), F.floor(F.log2("n")).cast("byte").alias("level"), "n")
    )
    levels = materialize(levels, "word-levels")
    total = levels.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = math.ceil(math.log2(64 + 4 * total / (1 << rule.word_bits)))
    # at most one row per bucket, whatever the input
    rows = levels.filter(F.col("level") >= 2).select("bucket", "level").toArrow()
    table = np.zeros(1 << rule.word_bits, np.uint8)
    table[rows["bucket"].to_numpy()] = rows["level"].to_numpy()
    return table, frequent


def _token_sets(block: pa.RecordBatch, codes: np.ndarray, levels: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted tokens; a text of fewer words is one shingle."""
    hashes, at = word_hashes(block["text"], codes)
    level = levels[(hashes & np.uint64(len(levels) - 1)).astype(np.int64)]
    n = max(0, len(hashes) - words + 1)
    shingle, rank = np.zeros(n, np.uint64), np.full(n, 63, np.uint8)
    for k in range(words):
        shingle = mix(shingle + hashes[k : k + n])
        rank = np.minimum(rank, level[k : k + n])
    tokens = (rank.astype(np.uint64) << _LEVEL_SHIFT) | (shingle >> np.uint64(6))
    for first, last in zip(at[:-1], at[1:], strict=True):
        if last - first >= words:
            yield np.unique(tokens[first : last - words + 1])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for h in hashes[first:last]:
                whole = mix(whole + h)
            yield whole >> np.uint64(6)
        else:
            yield np.zeros(0, np.uint64)


def _index_entries(tokens: np.ndarray, rare: int, rule: Similarity) -> np.ndarray:
    """Index entries of a set: its first tokens, or hashes of pairs of frequent ones."""
    n = len(tokens)
    if n < rule.smallest:
        return np.zeros(0, np.uint64)
    need = n + (-rule.percent * n) // 100 + 1  # one more than can be missing in a linked set
    if rare >= need:
        return tokens[:need]
    frequent = tokens[rare:]
    kind = mix(frequent) % np.uint64(rule.classes)
    again = np.ones(len(frequent), np.int64)
    again[np.unique(kind, return_index=True)[1]] = 0  # a class's first token makes no pair
    size = int(np.searchsorted(np.cumsum(again), need - rare)) + 1
    entries = [tokens[:rare]]
    for c in np.unique(kind[:size]):
        own = frequent[:size][kind[:size] == c]
        i, j = np.triu_indices(len(own), 1)
        entries.append(mix(own[i] * np.uint64(3) + own[j]))
    return np.concatenate(entries)


def _profiles(docs: DataFrame, rule: Similarity, levels, frequent: int) -> DataFrame:
    """``doc_id, text_key`` of every document with its set's size, digest (also cut to a number, ``key``), parities and index entries.

    Of equal sets in one task only the first carries entries.
    """
    codes = letter_codes(WHITE_SPACE)
    fields = [("doc_id", pa.int64()), ("text_key", pa.int64()), ("n", pa.int64()), ("set_id", pa.binary()), ("key", pa.int64()), ("entries", pa.list_(pa.int64()))]
    schema = pa.schema(fields + [(p, pa.int64()) for p in _PARITIES])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in (b.slice(i, _BLOCK_ROWS) for b in batches for i in range(0, len(b), _BLOCK_ROWS)):
            for block in blocks(batch, "text"):
                ids, sizes, keys, entries, parity = [], [], [], [], np.zeros((len(block), _PARITY_LONGS * 64), np.uint8)
                for i, tokens in enumerate(_token_sets(block, codes, levels.value, rule.words)):
                    key = hashlib.blake2b(tokens, digest_size=16).digest() if len(tokens) else None
                    rare = int(np.searchsorted(tokens, np.uint64(frequent) << _LEVEL_SHIFT))
                    ids.append(key)
                    sizes.append(len(tokens))
                    keys.append(int.from_bytes(key[:8], "little", signed=True) if key else None)
                    entries.append(None if key in seen else _index_entries(tokens, rare, rule).view(np.int64))
                    seen.add(key)
                    parity[i] = np.bincount((tokens % np.uint64(parity.shape[1])).astype(np.int64), minlength=parity.shape[1]) & 1
                bits = np.packbits(parity, axis=1).view(np.int64)
                columns = [block["doc_id"], block["text_key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(keys, pa.int64()), pa.array(entries, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(bits[:, k].copy()) for k in range(_PARITY_LONGS)], schema=schema)

    ddl = "doc_id long, text_key long, n long, set_id binary, key long, entries array<long>, " + ", ".join(f"{p} long" for p in _PARITIES)
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(profile, ddl)


def _tokens_of(docs: DataFrame, wanted: DataFrame, rule: Similarity, levels) -> DataFrame:
    """``doc, tokens`` of the sets in ``wanted(doc, set_id, text_key)``, from the texts they came from.

    The keys of the texts are folded into a bit table of fixed size, so that
    texts are read again in place and few others are cut into tokens.
    """
    size = 1 << 22
    slot = F.pmod("text_key", F.lit(size)).cast("int").alias("slot")
    marked = np.zeros(size, np.bool_)
    marked[wanted.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))
    codes = letter_codes(WHITE_SPACE)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            slots = batch["slot"].to_numpy()
            asked = (marked.value[slots >> 3] >> (7 - (slots & 7))) & 1
            for block in blocks(batch.filter(pa.array(asked.astype(np.bool_))), "text"):
                found = {}
                for t in _token_sets(block, codes, levels.value, rule.words):
                    key = hashlib.blake2b(t, digest_size=16).digest()
                    if key not in seen:  # copies of a text are one set
                        seen.add(key)
                        found[key] = t.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["set_id", "tokens"])

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).select("text", slot)
    found = texts.mapInArrow(tokens, "set_id binary, tokens array<long>")
    return found.join(wanted.select("doc", "set_id"), "set_id").select("doc", "tokens").dropDuplicates(["doc"])


def _near(rule: Similarity) -> Column:
    """Whether two sets ``x`` and ``y`` can be similar enough, by their sizes and the parities that differ."""
    sizes = 100 * F.least("x_n", "y_n") >= rule.percent * F.greatest("x_n", "y_n")
    flipped = sum((F.bit_count(F.col(f"x_{p}").bitwiseXOR(F.col(f"y_{p}"))) for p in _PARITIES), F.lit(0))
    return sizes & ((100 + rule.percent) * flipped <= (100 - rule.percent) * (F.col("x_n") + F.col("y_n")))


def _sided(df: DataFrame, side: str) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{side}_{c}") for c in df.columns))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, rule: Similarity, levels) -> DataFrame:
    """``a, b, similarity`` of those ``pairs(x_key, y_key)`` of sets that are similar enough."""
    facts = sets.select("key", "doc", "n", *_PARITIES)
    likely = pairs.join(_sided(facts, "x"), "x_key").join(_sided(facts, "y"), "y_key").filter(_near(rule))
    likely = materialize(likely.select(F.col("x_doc").alias("a"), F.col("y_doc").alias("b")), "likely-pairs")
    ends = likely.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = materialize(sets.select("doc", "set_id", "first.text_key").join(ends, "doc"), "wanted-sets")
    tokens = _tokens_of(docs, wanted, rule, levels)
    both = likely.join(tokens.toDF("a", "s"), "a").join(tokens.toDF("b", "t"), "b")
    common = F.size(F.array_intersect("s", "t"))
    both = both.select("a", "b", common.alias("common"), (F.size("s") + F.size("t") - common).alias("all"))
    return materialize(both.filter(100 * F.col("common") >= rule.percent * F.col("all")).select("a", "b", (F.col("common") / F.col("all")).alias("similarity")), "verified")


def _grouped(docs: DataFrame, rule: Similarity) -> tuple[DataFrame, DataFrame]:
    """``doc_id, text_key, n, set_id, first`` for every row of ``docs``, and the links ``set_a, set_b, similarity``.

    ``first`` describes the first row of the group: the one with the smallest
    ``doc_id`` (nulls last), then the smallest key of its text. It is null for
    texts without words.
    """
    spark = docs.sparkSession
    table, frequent = _word_levels(docs, rule)
    levels = spark.sparkContext.broadcast(table)
    profiles = materialize(_profiles(docs, rule, levels, frequent), "profiles")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    sets = profiles.filter("n > 0").groupBy("set_id").agg(F.min(place).alias("first"), *(F.first(c).alias(c) for c in ("key", "n", *_PARITIES)))
    sets = materialize(sets.withColumn("doc", F.monotonically_increasing_id()), "sets")

    entries = profiles.select("key", F.explode("entries").alias("entry"))
    several = entries.groupBy("entry").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low <> high").select("entry")
    shared = materialize(entries.join(several, "entry").distinct(), "shared-entries")
    ties = shared.groupBy("key").agg(F.count(F.lit(1)).alias("ties"))
    hubs = shared.join(ties, "key").groupBy("entry").agg(F.max(F.struct("ties", "key")).alias("hub"))
    with_hub = shared.join(hubs, "entry").select(F.col("key").alias("x_key"), F.col("hub.key").alias("y_key")).filter("x_key <> y_key").distinct()
    links = _verified(with_hub, docs, sets, rule, levels)
    merged = connected_components(links.select("a", "b"))

    labels = sets.join(merged, sets["doc"] == merged["node"], "left").select("key", "n", F.coalesce("component", "doc").alias("label"), *_PARITIES)
    members = shared.join(labels, "key")
    split = members.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high").select("entry")
    members = members.join(split, "entry", "left_semi")
    x, y = _sided(members, "x"), _sided(members, "y")
    apart = (x["x_entry"] == y["y_entry"]) & (F.col("x_label") < F.col("y_label")) & _near(rule)
    rest = x.join(y, apart).select("x_key", "y_key").distinct()
    links = links.union(_verified(rest, docs, sets, rule, levels))

    merged = connected_components(links.select("a", "b"))
    firsts = merged.join(sets, sets["doc"] == merged["node"]).groupBy("component").agg(F.min("first").alias("group_first"))
    merged = merged.join(materialize(firsts, "group-firsts"), "component")
    classes = sets.join(merged, sets["doc"] == merged["node"], "left").select("set_id", F.coalesce("group_first", "first").alias("first"))
    groups = profiles.select("doc_id", "text_key", "n", "set_id").join(classes, "set_id", "left").select("doc_id", "text_key", "n", "set_id", "first")
    # two sets can each be the hub of an entry they share
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").distinct()
    ends = sets.select("doc", "set_id")
    links = links.join(ends.toDF("a", "set_a"), "a").join(ends.toDF("b", "set_b"), "b").select("set_a", "set_b", "similarity")
    return groups, links


def similarity_join(docs: DataFrame, rule: Similarity = Similarity()) -> tuple[DataFrame, DataFrame]:
    """The groups of :func:`near_duplicates` with each row's ``set_id``, and the verified links ``set_a, set_b, similarity``.

    Rows with equal sets of shingles share a ``set_id`` (null without words),
    so a link holds for all rows of its two sets. The links span each
    component; they do not list every pair of similar sets in it, whose number
    grows with the square of its size.
    """
    groups, links = _grouped(docs, rule)
    return groups.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"), "set_id"), links


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    Words are split at ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; texts without words (null or
    blank) have none and are linked with nothing. Rows that repeat an id, or
    have none, are compared each with its own text; other columns are ignored.
    """
    return similarity_join(docs, rule)[0].drop("set_id")


def similar_shingles(spark, root: str) -> DataFrame:
    """Documents of the table folder ``root`` grouped at 90% of common three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), Similarity(words=3, percent=90))


def keep_one(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, of equal ids any one.

    Rows without an id stay only where no row of their group has one.
    """
    groups = materialize(_grouped(docs, rule)[0].filter("first is not null").select("doc_id", "text_key", "first"), "groups")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    rest = docs.join(_named(groups.filter(~is_first)), _same_row(docs), "left_anti")
    repeated = materialize(groups.filter(is_first).groupBy("doc_id", "text_key").count().filter("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return rest
    copies = rest.join(_named(repeated), _same_row(rest), "left_semi").withColumn(_TEXT_KEY, F.xxhash64("text"))
    return rest.join(_named(repeated), _same_row(rest), "left_anti").union(copies.dropDuplicates(["doc_id", _TEXT_KEY]).drop(_TEXT_KEY))


_TEXT_KEY = "key of the text"  # a name that no table is likely to use


def _named(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("doc_id").alias("id of the row"), F.col("text_key").alias(_TEXT_KEY)).distinct()


def _same_row(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").eqNullSafe(F.col("id of the row")) & (F.xxhash64(docs["text"]) == F.col(_TEXT_KEY))
