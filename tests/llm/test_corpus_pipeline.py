"""All stages in a row, on invented documents."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline


def _tables(spark, rows, passage):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, "doc_id long, text string, n long, text_key string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0), 0) for i in range(50, 80)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_clean_documents_come_out_as_sequences(spark, texts):
    words = texts[6].split()
    clean = {i: " ".join(words[200 * i : 200 * i + 150]) for i in range(1, 30)}
    leaked = " ".join(words[9000:9100])
    rows = [(i, t, 1, "x") for i, t in clean.items()] + [(100, clean[1], 1, None), (101, clean[2] + " end", None, "x"), (None, clean[3], 1, "x"), (102, leaked, 1, "x"), (103, None, 1, "x"), (104, "", 1, "x")]
    out = corpus_pipeline.run(spark, _tables(spark, rows, " ".join(words[9020:9040]))).collect()
    assert {i for r in out for i in r.doc_ids} == set(clean)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in out])
    assert all(len(r.ids) == 4 * 4096 for r in out) and (ids == 2).sum() == len(clean)


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, _tables(spark, [], "one two three")).count() == 0
