"""Documents drawn so that their features are spread as in a target collection.

Every run of one or two words is a feature, hashed into a fixed number of
buckets. A bucket's gain is the logarithm of how much more frequent it is in
the target; a document's weight is the mean gain of its features, looked up in
one array. Gumbel noise on the weights turns "the highest scores" into a draw
without replacement.

The lowest score drawn is found without sorting everything: a quantile sketch
gives a bracket around it, exact counts above and inside the bracket confirm
or widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import positions
from vitrine.llm.words import blocks, utf8
from vitrine.session import materialize

BUCKETS = 10_000
_LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.arange(256) > 127
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True
# the usual table of a CRC-32 that goes on byte by byte, derived from the checksums of single bytes
_STEP = np.array([~zlib.crc32(bytes([255 - b])) & 0xFFFFFFFF for b in range(256)], np.uint32) ^ np.uint32(0x00FFFFFF)


def _with_byte(crc: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """Each checksum continued by one more byte."""
    state = ~crc
    return ~(_STEP[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8)))


def _with_words(crc: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each checksum continued by the word at its place; all words advance by a letter at a time."""
    crc, length = crc.copy(), ends - starts
    for i in np.flatnonzero(length > _LONG_WORD):
        crc[i] = zlib.crc32(raw[starts[i] : ends[i]], int(crc[i]))
    length = np.where(length > _LONG_WORD, 0, length)
    order = np.argsort(-length, kind="stable")
    still = len(length) - np.searchsorted(np.sort(length), np.arange(_LONG_WORD), side="right")
    for k, n in enumerate(still):
        live = order[:n]
        crc[live] = _with_byte(crc[live], raw[starts[live] + k])
    return crc


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and the number of words of each text."""
    raw, at = utf8(texts)
    raw = _LOWER[raw]
    edge = np.zeros(len(raw) + 1, np.bool_)
    edge[at] = True
    inside = np.r_[False, _IN_WORD[raw], False]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    text = np.searchsorted(at, starts, side="right") - 1
    words = _with_words(np.zeros(len(starts), np.uint32), raw, starts, ends)
    second = np.flatnonzero(text[1:] == text[:-1]) + 1  # words that follow another one of their text
    pairs = _with_words(_with_byte(words[second - 1], np.uint32(ord(" "))), raw, starts[second], ends[second])
    return np.r_[text, text[second]], np.r_[words, pairs] % np.uint32(BUCKETS), np.bincount(text, minlength=len(texts))


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts(text, ...)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                counts += np.bincount(_features(block["text"])[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one row per bucket
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, with add-one smoothing."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))))


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; the weight is the floored mean gain, 0 without features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, bucket, n_words = _features(block["text"])
                n = np.bincount(text, minlength=len(block))
                total = np.bincount(text, weights=shared.value[bucket], minlength=len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, "doc_id long, n_words long, n_features long, weight long")


def _best_first() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row").asc()]


def _cutoff(scored: DataFrame, draw: int, total: int, accuracy: float) -> tuple:
    """``score, doc_id, row`` of the row at place ``draw`` of ``total`` scored ones, best first."""
    margin = accuracy
    while True:
        place = 1 - draw / total
        low, high = scored.approxQuantile("score", [max(0.0, place - margin), min(1.0, place + margin)], accuracy)
        if margin >= 1:
            low, high = -np.inf, np.inf
        bracket = F.col("score").between(low, high)
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(bracket)).first()
        if above < draw <= above + inside:
            at = positions(scored.filter(bracket), _best_first(), name="place", kind="long")
            return tuple(at.filter(F.col("place") == draw - above).select("score", "doc_id", "row").first())
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, accuracy: float = 0.001) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, favouring those like ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs(doc_id, text, ...)``; ``rank`` counts the drawn rows from 1, highest
    score first and then smallest ``doc_id``, and is null for all others.
    ``target`` needs a ``text``. Words are runs of ASCII letters and digits and
    of all other characters beyond ASCII, with A-Z lower-cased. A null or
    wordless text has no features, weight 0 and is not drawn (unless
    ``least_words`` is 0); rows that repeat an id, or have none, are drawn each
    on its own. An empty target leaves all weights to the corpus counts. Other
    columns are ignored. ``accuracy`` is the error allowed to the quantile
    sketch; it changes the work, never the result.
    """
    weighed = weigh(docs, bucket_gains(feature_counts(docs), feature_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weighed.withColumn("score", score.cast("long")).withColumn("row", F.monotonically_increasing_id()), "scored")
    eligible = scored.filter(F.col("n_words") >= least_words)
    total = eligible.count()
    draw = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not draw:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id, row = _cutoff(eligible, draw, total, accuracy)
    last = F.coalesce(F.col("doc_id"), F.lit(np.iinfo(np.int64).max))
    at = np.iinfo(np.int64).max if doc_id is None else doc_id
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & ((last < at) | ((last == at) & (F.col("row") <= row))))
    )
    ranked = positions(scored.filter(drawn), _best_first(), name="rank", kind="long").select(*columns, "rank")
    return ranked.union(scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))


def documents_like_benchmark(spark, root: str) -> DataFrame:
    """A quarter of the longer documents of the table folder ``root``, drawn to resemble its benchmark texts."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
