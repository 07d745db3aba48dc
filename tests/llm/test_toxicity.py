"""Toxicity scores learned from confirmed toxic and unlabelled text."""

import numpy as np

from quoteflow.llm import toxicity


def test_unlabelled_text_serves_as_both_classes():
    draw = np.random.default_rng(4)
    share, n = 0.3, 6000
    toxic = draw.random(n) < share
    x = (draw.random((n, 30)) < np.where(toxic[:, None] & (np.arange(30) < 5), 0.6, 0.05)).astype(np.float32)
    confirmed = x[:3000][toxic[:3000]]
    weights = toxicity.fit_risk(confirmed, x[:3000], share)
    found = x[3000:] @ weights[:-1] + weights[-1] > 0
    assert (found == toxic[3000:]).mean() > 0.95


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    caught, spared = found.selectExpr("avg(case when toxic = 1 then predicted end)",
                                      "avg(case when toxic = 0 then 1 - predicted end)").first()
    assert caught > 0.8 and spared > 0.99


def test_odd_rows_are_scored(spark, documents, no_documents):
    labels = spark.createDataFrame([(i, int(i % 9 == 0) if i % 4 else None) for i in range(130)] + [(None, 1), (9, 1), (9, 1)],
                                   "doc_id long, toxic int")
    words = toxicity.fit_toxicity(documents, labels)
    rows = toxicity.score(documents, words).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert toxicity.score(no_documents, words).count() == 0
    for marks in (labels.where("toxic = 0"), labels.where("false")):
        assert toxicity.score(documents, toxicity.fit_toxicity(documents, marks)).where("score > 1e-9").count() == 0
