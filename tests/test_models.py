"""Held-out quality of the learned models on the larger table folder."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import models
from vitrine.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_dir(), "sf0.1")


def test_failure_category_accuracy(spark, sf01):
    reports = read_table(spark, sf01, "failure_reports")
    pred = models.failure_category_model(reports)
    truth = models.report_documents(reports).select("report_id", "label_text")
    joined = pred.join(truth, "report_id")
    assert joined.count() == pred.count() > 0
    acc = joined.agg(F.avg((F.col("category") == F.col("label_text")).cast("double"))).first()[0]
    assert acc >= 0.6
    assert {r.category for r in pred.collect()} <= set(models.CATEGORIES)


def test_suite_failure_auc(spark, sf01):
    runs, prs = read_table(spark, sf01, "test_runs"), read_table(spark, sf01, "pull_requests")
    pred = models.suite_failure_model(runs, prs)
    labels = models.suite_failure_features(runs, prs).select("run_id", "suite", "label")
    scored = pred.join(labels, ["run_id", "suite"])
    assert scored.filter((F.col("fail_probability") < 0) | (F.col("fail_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="fail_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.7
