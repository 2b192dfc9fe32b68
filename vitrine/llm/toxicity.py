"""Toxicity scores from a linear classifier over character n-grams.

Which n-grams occur in a text is all the classifier sees. Each n-gram is
scaled by its naive Bayes log-count ratio, the logarithm of how much more often
toxic texts hold it than others do, before a logistic regression weighs it.
Counts come from Spark aggregations over a bounded sample of labelled
documents; scoring reads each text once, in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import mix
from vitrine.session import materialize

_STEP = 1 << 20  # characters of a text looked at together


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the labelled documents used, ``features`` the n-grams kept, ``least_docs`` drops rarer ones."""

    sample: int = 20_000
    features: int = 4_096
    least_docs: int = 5
    bits: int = 22
    smoothing: float = 1.0
    regularisation: float = 3e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each kept n-gram (by its slot number) and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int


def _grams(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Slot numbers of a text's n-grams of four to six characters, white space read as one space around words."""
    text = f" {' '.join((text or '').lower().split())} "
    for i in range(0, len(text), _STEP):
        c = np.frombuffer(text[i : i + _STEP + 5].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        if len(c) < 6:
            c = np.r_[c, np.full(6 - len(c), ord(' '), np.uint64)]
        two = c[:-1] * np.uint64(0x100000001B3) + c[1:]
        four = two[:-2] * np.uint64(0x9E3779B97F4A7C15) + two[2:]
        yield (mix(four) >> np.uint64(64 - bits)).astype(np.int64)
        yield (mix(four[:-1] * np.uint64(31) + c[4:]) >> np.uint64(64 - bits)).astype(np.int64)
        yield (mix(four[:-2] * np.uint64(37) + two[4:]) >> np.uint64(64 - bits)).astype(np.int64)


def _slots(text: str | None, bits: int, wanted: np.ndarray) -> np.ndarray:
    """The distinct slots of a text that ``wanted`` marks."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *(g[wanted[g]] for g in _grams(text, bits))]))


def _labelled_sample(docs: DataFrame, labels: DataFrame, training: Training) -> DataFrame:
    """Up to ``training.sample`` labelled documents, drawn by a hash of their ids; ids with several labels count as toxic if one says so."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.sample)
    # the sample's size is bounded, so it can go to every task
    joined = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")
    return materialize(joined.repartition(8, "doc_id"), "toxicity-sample")


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit the classifier on ``docs(doc_id, text)`` labelled by ``labels(doc_id, toxic)`` with toxic 0 or 1.

    Without documents of both kinds, the model gives every text the share of
    toxic labels (one half without labels).
    """
    sample = _labelled_sample(docs, labels, training)
    toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    share = (toxic + 1) / (total + 2)
    empty = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))), training.bits)
    if toxic in (0, total):
        return empty
    bits, size = training.bits, 1 << training.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, everything = np.zeros((2, size), np.int32), np.ones(size, np.bool_)
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                counts[label.as_py(), _slots(text.as_py(), bits, everything)] += 1
        used = np.flatnonzero(counts.any(axis=0))
        for i in range(0, len(used), 1 << 16):
            part = used[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1, part].astype(np.int64)), pa.array(counts[0, part].astype(np.int64))], ["slot", "toxic", "clean"])

    counted = sample.mapInArrow(count, "slot long, toxic long, clean long").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = counted.filter(F.col("toxic") + F.col("clean") >= training.least_docs)
    a = F.lit(training.smoothing)
    ratio = F.log((F.col("toxic") + a) / (toxic + 2 * a)) - F.log((F.col("clean") + a) / (total - toxic + 2 * a))
    # n-grams that tell the kinds apart most: by ratio and by how many documents hold them
    strength = F.abs(ratio) * F.sqrt(F.col("toxic") / toxic + F.col("clean") / (total - toxic))
    kept = counted.select("slot", ratio.alias("ratio"), strength.alias("strength")).orderBy(F.desc("strength"), "slot").limit(training.features).toArrow()
    if not len(kept):
        return empty
    slots, ratios = kept["slot"].to_numpy(), kept["ratio"].to_numpy()
    wanted = np.zeros(size, np.bool_)
    wanted[slots] = True

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [[str(s) for s in _slots(text.as_py(), bits, wanted)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(grams, pa.list_(pa.string()))], ["toxic", "grams"])

    rows = materialize(sample.mapInArrow(present, "toxic int, grams array<string>"), "toxicity-features")
    steps = [
        CountVectorizerModel.from_vocabulary([str(s) for s in slots], inputCol="grams", outputCol="presence"),
        ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="presence", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", labelCol="toxic", regParam=training.regularisation, standardization=False, maxIter=60),
    ]
    steps[0].setBinary(True)
    fitted = Pipeline(stages=steps).fit(rows).stages[-1]
    return ToxicityModel(slots, fitted.coefficients.toArray() * ratios, float(fitted.intercept), bits)


def _scores(model: ToxicityModel):
    wanted, order = np.zeros(1 << model.bits, np.bool_), np.argsort(model.slots)
    wanted[model.slots] = True
    slots, weights = model.slots[order], model.weights[order]

    def score(texts: pa.Array) -> np.ndarray:
        sums = np.array([weights[np.searchsorted(slots, _slots(text.as_py(), model.bits, wanted))].sum() for text in texts], np.float64)
        return 1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500)))

    return score


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row of ``docs(doc_id, text, ...)``.

    A null text scores like an empty one. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _scores(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(of(batch["text"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more; a model without n-grams tells no texts apart and removes none."""
    if not len(model.slots):
        return docs

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _scores(model)
        for batch in batches:
            yield batch.filter(pa.array(of(batch["text"]) < limit))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id):
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark, root: str) -> DataFrame:
    """Toxicity of each document of the table folder ``root``, learned from the labels of those not held out."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    scored = score(docs, train(docs, labels.filter(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
