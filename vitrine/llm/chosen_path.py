"""Near-duplicate documents by the chosen-path set similarity join.

Each distinct set of word shingles gets a signature of minwise values. A tree
branches the sets recursively: at a node, one position of the signature (now
and then two) is chosen at random, and sets with the same value there go down
together. The expected number of branches is the inverse of the similarity
wanted, so that two similar enough sets keep meeting at some node however deep
it lies, while others part. Independent trees are repeated until a linked pair
is found with the wanted probability.

The nodes of all trees are rows of one table. Each set is first compared with
a few hubs, sets that meet many others, which joins groups of near copies at
linear cost. What still lies in different components is compared
exhaustively where a node is small, and branched further where it is not.
Every link is confirmed on the full sets.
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

_CODES = letter_codes(b" \t\n\r\x0b\x0c")
_LEVELS = 32
_CHOICES = 4  # positions of the signature that a level can choose from
_POSITIONS = _LEVELS * _CHOICES
_MULTIPLIERS = mix(np.arange(1, _POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
_PARITIES = [f"p{i}" for i in range(16)]  # 1,024 bits; each shingle flips one
_HUBS = 5
_SLOTS = 1 << 22
_BLOCK_ROWS = 2_000


@dataclass(frozen=True)
class ChosenPath:
    """``words`` per shingle, the least similarity in ``percent``, and how the trees search.

    ``recall`` is the probability of finding a pair of exactly that
    similarity, were all its nodes large for eight levels; others are found
    more surely. A node is small when at most ``small`` of its sets lie outside its
    largest component.
    """

    words: int = 5
    percent: int = 85
    recall: float = 0.999
    small: int = 1_000

    @property
    def smallest(self) -> int:
        """The fewest shingles of a set that can be linked with a different one."""
        return math.ceil(self.percent / (100 - self.percent))

    @property
    def branches(self) -> float:
        """Expected branches of a node."""
        return min(100 / self.percent, float(_CHOICES))

    @property
    def trees(self) -> int:
        """Trees needed for ``recall``, from the chance that a pair parts in one."""
        parted, apart = 0.0, 1 - self.percent / 100
        for _ in range(8):
            lost = apart + (1 - apart) * parted
            whole, rest = divmod(self.branches, 1)
            parted = lost**whole * (1 - rest + rest * lost)
        return math.ceil(math.log(1 - self.recall) / math.log(parted))


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    hashes, at = word_hashes(texts, _CODES)
    n = max(0, len(hashes) - words + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(words):
        shingles = mix(shingles + hashes[k : k + n])
    for first, last in zip(at[:-1], at[1:], strict=True):
        if last - first >= words:
            yield np.unique(shingles[first : last - words + 1])
        else:
            whole = np.array([last - first], np.uint64)
            for h in hashes[first:last]:
                whole = mix(whole + h)
            yield whole[: last - first]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minwise values of non-empty sets, one row each."""
    tokens = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), _POSITIONS), np.uint32)
    for k, multiplier in enumerate(_MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(tokens * multiplier, starts) >> np.uint64(32)
    return out


def _profiles(docs: DataFrame, rule: ChosenPath) -> DataFrame:
    """``doc_id, text_key, n, set_id`` of every document; of equal sets in one task only the first has a ``signature`` and parities."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                for block in blocks(batch.slice(start, _BLOCK_ROWS), "text"):
                    ids, sizes, new = [], [], {}
                    for i, tokens in enumerate(_shingle_sets(block["text"], rule.words)):
                        key = hashlib.blake2b(tokens, digest_size=16).digest() if len(tokens) else None
                        ids.append(key)
                        sizes.append(len(tokens))
                        if len(tokens) >= rule.smallest and key not in seen:
                            seen.add(key)
                            new[i] = tokens
                    signatures: list[bytes | None] = [None] * len(block)
                    if new:
                        for i, row in zip(new, _signatures(list(new.values())), strict=True):
                            signatures[i] = row.tobytes()
                    bits = np.zeros((len(block), 64 * len(_PARITIES)), np.uint8)
                    for i, tokens in new.items():
                        bits[i] = np.bincount((tokens % np.uint64(bits.shape[1])).astype(np.int64), minlength=bits.shape[1]) & 1
                    parities = np.packbits(bits, axis=1).view(np.int64)
                    columns = [block["doc_id"], block["text_key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())]
                    columns += [pa.array(parities[:, k].copy(), mask=np.array([s is None for s in signatures], np.bool_)) for k in range(len(_PARITIES))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n", "set_id", "signature", *_PARITIES])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    ddl = "doc_id long, text_key long, n long, set_id binary, signature binary, " + ", ".join(f"{p} long" for p in _PARITIES)
    return texts.mapInArrow(profile, ddl)


def _descend(signatures: np.ndarray, tree: np.ndarray, path: np.ndarray, levels: range, branches: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow the trees from the nodes ``path`` down: which row goes on, and the node it reaches."""
    order = np.stack([np.random.default_rng(seed).permutation(_POSITIONS) for seed in range(int(tree.max(initial=0)) + 1)])
    row = np.arange(len(path))
    for level in levels:
        draw = mix(path + np.uint64(level))
        go_on = []
        for branch in range(math.ceil(branches)):
            share = min(1.0, branches - branch)  # the last branch is taken by chance, alike for all sets of a node
            at = np.flatnonzero((draw >> np.uint64(11)).astype(np.float64) < share * 2.0**53)
            position = order[tree[row[at]], _CHOICES * level + ((draw[at] + np.uint64(branch)) % np.uint64(_CHOICES)).astype(np.int64)]
            value = signatures[row[at], position].astype(np.uint64)
            go_on.append((row[at], mix(path[at] ^ mix((position.astype(np.uint64) << np.uint64(32)) + value))))
        row, path = (np.concatenate(part) for part in zip(*go_on, strict=True))
    return row, path


def _nodes(sets: DataFrame, levels: range, rule: ChosenPath) -> DataFrame:
    """The nodes that ``sets`` reach at the end of ``levels``: from the roots, or from the column ``path`` of a ``tree``."""
    roots = "path" not in sets.columns

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, _BLOCK_ROWS) for i in range(0, len(batch), _BLOCK_ROWS)):
                signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, _POSITIONS)
                if roots:
                    at, tree = np.repeat(np.arange(len(block)), rule.trees), np.tile(np.arange(rule.trees), len(block))
                    path = mix(tree.astype(np.uint64) + np.uint64(1))
                else:
                    at, tree, path = np.arange(len(block)), block["tree"].to_numpy(), block["path"].to_numpy().view(np.uint64)
                row, path = _descend(signatures[at], tree, path, levels, rule.branches)
                yield pa.RecordBatch.from_arrays([pa.array(tree[row]), pa.array(path.view(np.int64)), block["set"].take(pa.array(at[row]))], ["tree", "path", "set"])

    return sets.select(*([] if roots else ["tree", "path"]), "set", "signature").mapInArrow(branch, "tree long, path long, set long")


def _near(rule: ChosenPath) -> Column:
    """Whether two sets ``x`` and ``y`` can be similar enough, by their sizes and the parities that differ."""
    sizes = 100 * F.least("x_n", "y_n") >= rule.percent * F.greatest("x_n", "y_n")
    differ = sum((F.bit_count(F.col(f"x_{p}").bitwiseXOR(F.col(f"y_{p}"))) for p in _PARITIES), F.lit(0))
    return sizes & ((100 + rule.percent) * differ <= (100 - rule.percent) * (F.col("x_n") + F.col("y_n")))


def _sided(df: DataFrame, side: str) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{side}_{c}") for c in df.columns))


def _full_sets(docs: DataFrame, wanted: DataFrame, rule: ChosenPath) -> DataFrame:
    """``set, tokens`` of the sets in ``wanted(set, set_id, text_key)``, from the texts they came from.

    The texts' keys are folded into a bit table of fixed size, so that few other texts are cut into shingles again.
    """
    slot = F.pmod("text_key", F.lit(_SLOTS)).cast("int").alias("slot")
    bits = np.zeros(_SLOTS, np.bool_)
    bits[wanted.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            slots = batch["slot"].to_numpy()
            asked = (shared.value[slots >> 3] >> (7 - (slots & 7))) & 1
            for block in blocks(batch.filter(pa.array(asked.astype(np.bool_))), "text"):
                found = {}
                for tokens in _shingle_sets(block["text"], rule.words):
                    key = hashlib.blake2b(tokens, digest_size=16).digest()
                    if key not in seen:
                        seen.add(key)
                        found[key] = tokens.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["set_id", "tokens"])

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).select("text", slot)
    tokens = texts.mapInArrow(cut, "set_id binary, tokens array<long>")
    return tokens.join(wanted.select("set", "set_id"), "set_id").select("set", "tokens").dropDuplicates(["set"])


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, rule: ChosenPath) -> DataFrame:
    """``a, b, similarity`` of those ``pairs(x_set, y_set)`` that are similar enough."""
    facts = sets.select("set", "n", *_PARITIES)
    likely = pairs.distinct().join(_sided(facts, "x"), "x_set").join(_sided(facts, "y"), "y_set").filter(_near(rule))
    likely = materialize(likely.select(F.col("x_set").alias("a"), F.col("y_set").alias("b")), "likely-pairs")
    ends = likely.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = materialize(sets.select("set", "set_id", "text_key").join(ends, "set"), "wanted-sets")
    tokens = materialize(_full_sets(docs, wanted, rule), "full-sets")
    both = likely.join(tokens.toDF("a", "s"), "a").join(tokens.toDF("b", "t"), "b")
    common = F.size(F.array_intersect("s", "t"))
    both = both.select("a", "b", common.alias("common"), (F.size("s") + F.size("t") - common).alias("all"))
    return materialize(both.filter(100 * F.col("common") >= rule.percent * F.col("all")).select("a", "b", (F.col("common") / F.col("all")).alias("similarity")), "links")


def _stars(nodes: DataFrame) -> DataFrame:
    """``x_set, y_set``: every set with the few hubs that it meets most often.

    A node's hub is the set that meets the most others over all nodes; in a
    group of near copies that is the text they stem from.
    """
    fame = nodes.groupBy("set").agg(F.sum("size").alias("fame"))
    hubs = nodes.select("path", "set").join(fame, "set").groupBy("path").agg(F.max_by("set", "fame").alias("hub"))
    met = nodes.select("path", "set").join(hubs, "path").filter("set <> hub").groupBy("set", "hub").agg(F.count(F.lit(1)).alias("times"))
    often = F.slice(F.sort_array(F.collect_list(F.struct("times", "hub")), asc=False), 1, _HUBS)  # a set has a hub for each of its nodes at most
    pairs = met.groupBy("set").agg(often.alias("hubs")).select("set", F.explode("hubs.hub").alias("hub"))
    return pairs.select(F.least("set", "hub").alias("x_set"), F.greatest("set", "hub").alias("y_set"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``set, component`` after ``links(a, b, ...)`` have joined some of the ``classes(set, component)``."""
    if links.isEmpty():
        return classes
    return connected_components(classes.union(links.select("a", "b")).toDF("a", "b")).toDF("set", "component")


def _search(docs: DataFrame, sets: DataFrame, rule: ChosenPath) -> tuple[DataFrame, DataFrame]:
    """``set, component`` of the sets that are linked with any, and the links ``a, b, similarity`` that show it."""
    spark, depth = docs.sparkSession, 2
    links = spark.createDataFrame([], "a long, b long, similarity double")
    classes = spark.createDataFrame([], "set long, component long")
    nodes = _nodes(sets.filter("signature is not null"), range(depth), rule)
    while True:
        nodes = materialize(nodes, "nodes")
        shared = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        nodes = materialize(nodes.join(shared, "path"), "shared-nodes")
        if depth == 2:  # deeper nodes hold the same groups again
            found = _confirmed(_stars(nodes), docs, sets, rule)
            links, classes = links.union(found), _merged(classes, found)

        placed = nodes.drop("size").join(classes, "set", "left").withColumn("component", F.coalesce("component", "set"))
        # sets outside a node's largest component have something left to be compared with
        crowds = placed.groupBy("path", "component").agg(F.count(F.lit(1)).alias("size"))
        crowds = crowds.groupBy("path").agg((F.sum("size") - F.max("size")).alias("outside"), F.max_by("component", "size").alias("main")).filter("outside > 0")
        placed = materialize(placed.join(crowds, "path").join(sets.select("set", "n", *_PARITIES), "set"), "open-nodes")
        last = depth == _LEVELS
        small = placed if last else placed.filter(F.col("outside") <= rule.small)
        x, y = _sided(small.filter("component <> main"), "x"), _sided(small, "y")
        # of two sets outside the largest component one is enough to bring the pair up
        apart = (F.col("x_path") == F.col("y_path")) & ((F.col("y_component") == F.col("y_main")) | (F.col("x_component") < F.col("y_component"))) & _near(rule)
        pairs = x.join(y, apart & (F.col("x_component") != F.col("y_component")))
        found = _confirmed(pairs.select(F.least("x_set", "y_set").alias("x_set"), F.greatest("x_set", "y_set").alias("y_set")), docs, sets, rule)
        links, classes = links.union(found), _merged(classes, found)
        large = placed.filter(F.col("outside") > rule.small)
        if last or large.isEmpty():
            return classes, links
        nodes = _nodes(large.select("tree", "path", "set").join(sets, "set"), range(depth, min(2 * depth, _LEVELS)), rule)
        depth = min(2 * depth, _LEVELS)


def similar_sets(docs: DataFrame, rule: ChosenPath = ChosenPath()) -> tuple[DataFrame, DataFrame]:
    """The classes of :func:`near_copies` with each row's ``set_id``, and the links between sets.

    Links are ``set_a, set_b, similarity``. They hold for all rows of their two
    sets and span each class; they do not list every similar pair in it.
    """
    profiles = materialize(_profiles(docs, rule), "profiles")
    sets = profiles.filter("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.max("n").alias("n"), F.max("signature").alias("signature"), *(F.max(p).alias(p) for p in _PARITIES)
    )
    sets = materialize(sets.withColumn("set", F.monotonically_increasing_id()), "sets")
    merged, links = _search(docs, sets, rule)
    classes = sets.select("set", "set_id", "first_id").join(merged, "set", "left").withColumn("component", F.coalesce("component", "set"))
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(firsts, "component").select("set_id", "component_id")
    rows = profiles.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(classes, "set_id", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")
    names = sets.select("set", "set_id")
    links = links.join(names.toDF("a", "set_a"), "a").join(names.toDF("b", "set_b"), "b").select("set_a", "set_b", "similarity").distinct()
    return rows, links


def near_copies(docs: DataFrame, rule: ChosenPath = ChosenPath()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text, ...)``.

    Two documents are linked when their sets of word shingles have a Jaccard
    similarity of at least ``rule.percent``; ``component_id`` is the smallest
    ``doc_id`` that a chain of links reaches, and ``kept`` marks the rows that
    have it. Words are split at ASCII white space, with A-Z lower-cased. A text
    of fewer words than a shingle is one shingle; null and blank texts have
    none, are linked with nothing and stay. Rows that repeat an id are compared
    each with its own text, and all those with the smallest id stay; rows
    without an id stay only where their whole class has none. Other columns are
    ignored.
    """
    rows = similar_sets(docs, rule)[0].drop("set_id")
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies_of_documents(spark, root: str) -> DataFrame:
    """Near copies among the documents of the table folder ``root``, at 85% of common five-word shingles."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
