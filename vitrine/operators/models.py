"""Learned models over the pipeline history, trained and applied with Spark ML.

* ``failure_category_model``: a failure report's category from the leading
  phrases of its evidence messages and its failed phase (hashed term counts,
  multinomial naive Bayes).
* ``suite_failure_model``: the chance that a push fails a test suite, from the
  kinds of files it changes and its diff size (logistic regression on
  suite-by-file-type crosses).

Both split by time: train on history before a cut-off, predict after it.
Features and models are Spark ML stages, so training and scoring are
distributed and stay in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.paths import FILE_TYPES
from vitrine.functions.timeutil import instant_lit
from vitrine.operators.changes import SUITES, _pushes
from vitrine.operators.outcomes import run_suite_outcomes
from vitrine.sources.schemas import DIAGNOSES, EVIDENCE

CATEGORIES = ["database", "configuration", "infrastructure", "application", "observability", "test-reliability", "unknown"]


def message_head(message):
    """The leading phrase of a log message: the text before its first colon,
    or its first word when there is no colon."""
    m = F.coalesce(message, F.lit(""))
    return F.lower(F.trim(F.when(F.instr(m, ":") > 0, F.substring_index(m, ":", 1)).otherwise(F.substring_index(m, " ", 1))))


def report_documents(reports: DataFrame) -> DataFrame:
    """Per report: its label (first diagnosis category, may be null) and the text of its evidence.

    Each evidence item contributes its message's leading phrase, once as a
    whole-phrase token and once as words; the free text after it and the
    item ids are left out because they are not about the failure kind.
    """
    ev = F.coalesce(F.from_json("evidence", EVIDENCE), F.array().cast(EVIDENCE))
    item_text = F.transform(ev, lambda e: F.concat_ws(
        " ",
        F.concat(F.lit("phrase_"), F.regexp_replace(message_head(e["message"]), "[^\\p{L}\\p{N}]+", "_")),
        message_head(e["message"]),
    ))
    text = F.concat_ws(" ", F.concat(F.lit("phase_"), F.coalesce("failed_phase", F.lit(""))), F.concat_ws(" ", item_text))
    first = F.try_element_at(F.coalesce(F.from_json("diagnoses", DIAGNOSES), F.array().cast(DIAGNOSES)), F.lit(1))
    return reports.select("report_id", "created_at", first["category"].alias("label_text"), text.alias("text"))


def failure_category_model(reports: DataFrame, cutoff: str = "2026-06-01T00:00:00Z", num_features: int = 1 << 16) -> DataFrame:
    """Predict the category of each labelled report created on or after ``cutoff``.

    Trained on labelled reports created before it. Returns report_id, category.
    """
    docs = report_documents(reports).filter(F.col("label_text").isNotNull())
    cut = instant_lit(cutoff)
    train = docs.filter(F.col("created_at") < cut)
    test = docs.filter(F.col("created_at") >= cut)
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}_.-]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        NaiveBayes(featuresCol="tf", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    to_text = IndexToString(inputCol="prediction", outputCol="category", labels=labels)
    return to_text.transform(scored).select("report_id", "category")


def _equals(value: str):
    return lambda x: x == F.lit(value)


def _push_features(pull_requests: DataFrame) -> DataFrame:
    from vitrine.functions.paths import file_type

    p = _pushes(pull_requests)
    files = F.col("files_")
    types = F.transform(files, lambda f: file_type(f["path"]))
    cols = [F.col("number").alias("pr_number"), F.col("head_sha").alias("commit_sha")]
    for t in FILE_TYPES:
        cols.append(F.size(F.filter(types, _equals(t))).cast("double").alias(f"n_{t}"))
    adds = F.aggregate(files, F.lit(0).cast("long"), lambda a, f: a + F.coalesce(f["additions"], F.lit(0)))
    dels = F.aggregate(files, F.lit(0).cast("long"), lambda a, f: a + F.coalesce(f["deletions"], F.lit(0)))
    cols += [F.log1p(adds.cast("double")).alias("log_additions"), F.log1p(dels.cast("double")).alias("log_deletions"),
             F.log1p(F.size(files).cast("double")).alias("log_files")]
    return p.select(*cols)


def suite_failure_features(test_runs: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """One row per (run, suite) with a Succeeded or Failed result, its label and features."""
    outcomes = run_suite_outcomes(test_runs)
    started = test_runs.select("run_id", "started_at")
    joined = outcomes.join(_push_features(pull_requests), ["pr_number", "commit_sha"]).join(started, "run_id")
    feats = []
    for s in SUITES:
        is_s = (F.col("suite") == F.lit(s)).cast("double")
        feats.append(is_s.alias(f"suite_{s}"))
        for t in FILE_TYPES:
            feats.append((is_s * F.least(F.col(f"n_{t}"), F.lit(1.0))).alias(f"x_{s}_{t}"))
        for extra in ("log_additions", "log_deletions", "log_files"):
            feats.append((is_s * F.col(extra)).alias(f"x_{s}_{extra}"))
    base = [F.col(f"n_{t}") for t in FILE_TYPES] + [F.col("log_additions"), F.col("log_deletions"), F.col("log_files")]
    return joined.select("run_id", "suite", "started_at", F.col("failed").cast("double").alias("label"), *base, *feats)


def suite_failure_model(test_runs: DataFrame, pull_requests: DataFrame, cutoff: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """fail_probability for each (run, suite) pair of runs started on or after ``cutoff``."""
    data = suite_failure_features(test_runs, pull_requests)
    inputs = [c for c in data.columns if c not in ("run_id", "suite", "started_at", "label")]
    cut = instant_lit(cutoff)
    train = data.filter(F.col("started_at") < cut)
    test = data.filter(F.col("started_at") >= cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("run_id", "suite", vector_to_array("probability")[1].alias("fail_probability"))
