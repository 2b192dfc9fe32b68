"""Benchmark passages in training documents, found through suffix arrays.

Each task turns its documents into shards and sorts the suffixes of a shard by
their words. Every suffix of every test item is then looked up by binary
search, which gives all places where a passage of the item stands verbatim.
Nothing is shuffled: only the test items, which are few, travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import blocks, letter_codes, word_hashes

# every byte that is no digit, letter or part of a character beyond ASCII
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SHARD_WORDS = 1 << 21
TEST_BYTES = 256 << 20  # the most text of test items that tasks are sent


@dataclass
class _TestItems:
    """Test items as word numbers, and the windows that count as a passage."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place
    names: list  # item ids
    windows: np.ndarray  # one row per test suffix: its first words, -1 beyond a short item
    lengths: np.ndarray  # words per window
    item: np.ndarray  # the item of each window, as a place in ``names``
    at: np.ndarray  # where the window begins, counted over all items with a gap between them

    @property
    def shortest(self) -> int:
        return int(self.lengths.min()) if len(self.lengths) else 0


def _test_items(benchmark: DataFrame, window: int) -> _TestItems:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > TEST_BYTES:
        raise ValueError(f"test items hold {size} bytes of text; pass them in parts of at most {TEST_BYTES}")
    rows = items.toArrow().combine_chunks()
    hashes, starts = word_hashes(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), letter_codes(SEPARATORS))
    vocabulary, words = np.unique(hashes, return_inverse=True)
    windows, lengths, item, at = [], [], [], []
    for i, (first, last) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        size = min(window, last - first)
        for p in range(first, last - size + 1 if size else first):
            windows.append(np.r_[words[p : p + size], np.full(window - size, -1)])
            lengths.append(size)
            item.append(i)
            at.append(p + i)
    return _TestItems(
        vocabulary, rows["item_id"].to_pylist(), np.array(windows, np.int64).reshape(-1, window), np.array(lengths, np.int64), np.array(item, np.int64), np.array(at, np.int64)
    )


def _suffix_array(words: np.ndarray, depth: int, least: int) -> np.ndarray:
    """Places in ``words`` ordered by the ``depth`` words that follow; unknown words are -1.

    Places where fewer than ``least`` known words follow are left out.
    """
    unknown = np.flatnonzero(words < 0)
    runs = np.diff(np.r_[-1, unknown])  # each unknown word ends a run of known ones
    keep = runs > least
    first, count = unknown[keep] - runs[keep] + 1, runs[keep] - least
    order = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    for k in reversed(range(depth)):
        order = order[np.argsort(words[np.minimum(order + k, len(words) - 1)], kind="stable")]
    return order


def _bound(order: np.ndarray, words: np.ndarray, tests: _TestItems, after: bool) -> np.ndarray:
    """For every window the first place in ``order`` at (or ``after``) the suffixes that begin with it."""
    depth = np.arange(tests.windows.shape[1])
    low, high = np.zeros(len(tests.lengths), np.int64), np.full(len(tests.lengths), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        there, sought = words[order[middle][:, None] + depth], tests.windows[open_]
        differs = (there != sought) & (depth < tests.lengths[open_, None])
        row, first = np.arange(len(open_)), differs.argmax(axis=1)
        right = np.where(differs.any(axis=1), there[row, first] < sought[row, first], after)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def _passages(words: np.ndarray, doc_of: np.ndarray, tests: _TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of a shard lie in a test passage; the (document, item) pairs; each pair's longest match as (length, place)."""
    depth = tests.windows.shape[1]
    covered = np.zeros(len(words) + 1, np.int64)
    found, longest = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    order = _suffix_array(words, depth, tests.shortest)
    low, high = _bound(order, words, tests, after=False), _bound(order, words, tests, after=True)
    matched = np.flatnonzero(high > low)
    total = np.cumsum((high - low)[matched])
    item_ends = np.flatnonzero(np.diff(tests.item[matched], append=-1)) + 1
    begin = 0
    while begin < len(matched):  # whole items, with a bounded number of places where possible
        limit = (total[begin - 1] if begin else 0) + SHARD_WORDS
        ends = item_ends[item_ends > begin]
        end = ends[max(0, np.searchsorted(total[ends - 1], limit, side="right") - 1)]
        some = matched[begin:end]
        count = (high - low)[some]
        which = np.repeat(some, count)
        place = order[np.repeat(low[some] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        np.add.at(covered, place, 1)
        np.add.at(covered, place + tests.lengths[which], -1)
        # windows that follow each other in both texts make one longer match
        line = place - tests.at[which]
        by = np.lexsort((place, line))
        place, line, which = place[by], line[by], which[by]
        fresh = np.r_[True, (np.diff(place) != 1) | (np.diff(line) != 0)]
        run = np.flatnonzero(fresh)
        length = np.diff(np.r_[run, len(place)]) - 1 + tests.lengths[which[run]]
        pair = doc_of[place[run]] * len(tests.names) + tests.item[which[run]]
        best = np.lexsort((place[run], -length, pair))
        pairs, at = np.unique(pair[best], return_index=True)
        found.append(pairs)
        longest.append(np.c_[length[best][at], place[run][best][at]])
        begin = end
    return np.cumsum(covered[:-1]) > 0, np.concatenate(found), np.concatenate(longest)


def _shards(batches: Iterator[pa.RecordBatch], tests: _TestItems) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Runs of documents with their words as numbers (-1: in no test item) and the place of each document's first word."""
    codes = letter_codes(SEPARATORS)
    held, numbers, begins, size = [], [], [], 0

    def shard():
        return pa.Table.from_batches(held), np.concatenate([*numbers, np.full(tests.windows.shape[1], -1)]), np.concatenate(begins)

    for batch in batches:
        for block in blocks(batch, "text"):
            hashes, starts = word_hashes(block["text"], codes)
            place = np.searchsorted(tests.vocabulary, hashes)
            known = tests.vocabulary[np.minimum(place, len(tests.vocabulary) - 1)] == hashes if len(tests.vocabulary) else np.zeros(len(hashes), np.bool_)
            # an unknown word after each document keeps passages from running across
            numbers.append(np.insert(np.where(known, place, -1), starts[1:], -1))
            begins.append(size + starts[:-1] + np.arange(len(block)))
            held.append(block)
            size += len(numbers[-1])
            if size >= SHARD_WORDS:
                yield shard()
                held, numbers, begins, size = [], [], [], 0
    if held:
        yield shard()


def _search(tests: _TestItems, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per shard: its rows, words per document, words in passages, and the matches."""
    for rows, words, begins in _shards(batches, tests):
        ends = np.r_[begins[1:], len(words) - tests.windows.shape[1]] - 1
        doc_of = np.repeat(np.arange(len(begins) + 1), np.diff(np.r_[begins, len(words) - tests.windows.shape[1], len(words)]))
        covered, pairs, longest = _passages(words, doc_of, tests)
        hits = np.r_[0, np.cumsum(covered)]
        yield rows, begins, ends - begins, hits[ends] - hits[begins], pairs, longest


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Verbatim benchmark passages of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, its number of words ``n_words``, how many of them lie
    in a passage of ``window`` words of an item (``n_hit``), and ``matches``:
    for each such item of ``benchmark(item_id, text)`` its id and the longest
    verbatim match, as first word and number of words. Words are lower-cased
    runs of letters, digits and characters beyond ASCII. An item of fewer
    words counts as one passage; one without words matches nothing, and so
    does a null text. Items may repeat; extra columns are ignored.
    """
    tests = docs.sparkSession.sparkContext.broadcast(_test_items(benchmark, window))
    match = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = tests.value.names
        for rows, begins, n_words, n_hit, pairs, longest in _search(tests.value, batches):
            matches: list[list | None] = [[] for _ in begins]
            for pair, (length, place) in zip(pairs.tolist(), longest.tolist(), strict=True):
                doc, item = divmod(pair, len(names))
                matches[doc].append({"item_id": names[item], "start": place - int(begins[doc]), "words": length})
            columns = [rows["doc_id"].combine_chunks(), pa.array(n_words), pa.array(n_hit), pa.array(matches, pa.list_(match))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "matches"])

    ddl = "doc_id long, n_words long, n_hit long, matches array<struct<item_id: string, start: long, words: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, ddl)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage (see :func:`find_passages`)."""
    tests = docs.sparkSession.sparkContext.broadcast(_test_items(benchmark, window))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, n_hit, _, _ in _search(tests.value, batches):
            yield from rows.filter(pa.array(n_hit == 0)).to_batches()

    return docs.mapInArrow(clean, docs.schema)


def contamination(spark, root: str) -> DataFrame:
    """How much of each document of the table folder ``root`` stands in its benchmark, with a digest of the items' ids."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull()))
    return found.select("doc_id", "n_words", "n_hit", F.sort_array(items).alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
