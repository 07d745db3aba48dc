"""Document statistics, boosted trees and the two-view classifier."""

import re
from collections import Counter

import numpy as np
import pytest

from quoteflow.llm import cotraining, quality_rules


def counted(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_of_odd_texts(spark, documents, texts):
    extra = ["one two three\none two three\n \n \nx", "a b c d e f g h i " * 3, "a b c d e f g h x a b c d e f g h", "a " * 9]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge(documents.select("doc_id", "text").union(more),
                                                     quality_rules.fit_rules(documents, labels)).collect()}
    for doc, text in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(extra))]:
        r = rows[doc]
        expected = counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)[:80]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_trees_learn_and_keep_their_direction():
    draw = np.random.default_rng(0)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7) | (draw.random(4000) < 0.05)).astype(float)
    model = quality_rules.fit_trees(x[:3000], y[:3000], [1, -1, 0])
    assert ((model.score(x[3000:]) > 0) == (y[3000:] > 0)).mean() > 0.93
    steps = np.linspace(0, 1, 200)
    for at in draw.random((20, 3)):
        line = np.tile(at, (200, 1))
        assert (np.diff(model.score(np.c_[steps, line[:, 1:]])) >= -1e-12).all()
        assert (np.diff(model.score(np.c_[line[:, 0], steps, line[:, 2]])) <= 1e-12).all()


@pytest.fixture(scope="module")
def landed(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def test_held_out_quality(landed):
    documents, labels = landed
    trees = quality_rules.fit_rules(documents, labels.where("doc_id % 2 = 0"))
    held = quality_rules.judge(documents, trees).join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_words >= 20")
    right = held.selectExpr("avg(cast(kept = (quality = 1) as int))").first()[0]
    assert right > 0.98


def test_held_out_classes(landed):
    documents, labels = landed
    views = cotraining.fit_views(documents, labels.where("doc_id % 4 <> 0"))
    held = cotraining.classify(documents, views).join(labels.where("doc_id % 4 = 0"), "doc_id")
    good = "quality = 1 and toxic = 0"
    kept, caught = held.selectExpr(f"avg(case when {good} then cast(kept as int) end)",
                                   f"avg(case when not ({good}) then cast(not kept as int) end)").first()
    assert kept > 0.97 and caught > 0.9


def test_odd_rows_are_scored(documents, no_documents, spark):
    labels = spark.createDataFrame([(i, None if i == 3 else i % 2, None) for i in range(90)] + [(None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    views = cotraining.fit_views(documents, labels)
    assert cotraining.classify(documents, views).count() == documents.count()
    kept = cotraining.keep_fit(documents, views)
    assert kept.columns == documents.columns and kept.count() <= documents.count()
    assert quality_rules.keep_good(documents, quality_rules.fit_rules(documents, labels)).columns == documents.columns
    for frame in (documents, no_documents):
        blank = cotraining.fit_views(frame, labels.where("false"))
        assert cotraining.classify(frame, blank).where("kept").count() == frame.count()
        assert quality_rules.judge(frame, quality_rules.fit_rules(frame, labels.where("false"))).count() == frame.count()
