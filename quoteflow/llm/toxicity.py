"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Unlabelled text holds toxic documents too, so it cannot serve as the harmless
class.  The share of toxic documents is known, and the risk of the harmless
class is what unlabelled text gives, less that share of what toxic text gives.
The estimate of that risk must not fall below zero; where it would, the
classifier has begun to fit single documents, and the step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.cotraining import choose_features, word_features
from quoteflow.llm.words import WordIds, split_words, text_slices

CONFIRMED_ROWS = 4_000
UNLABELLED_ROWS = 12_000
WORD_FEATURES = 600
TOXIC_FROM = 0.7
HELD_OUT_OF_3 = 1  # crc32(doc_id) % 3 of documents whose labels are never learned from


@dataclass
class ToxicWords:
    """Chosen word features, ascending, with a weight for each, then the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        slot_of = {f: slot for slot, f in enumerate(self.features.tolist())}
        self.slots = WordIds(lambda words: [[slot_of[f] for f in word_features(w) if f in slot_of] for w in words],
                             max_chars=12_000_000)

    def __reduce__(self):
        return ToxicWords, (self.features, self.weights)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Documents and slots of the features that each text holds, every pair once."""
        codes, offsets, words = split_words(texts)
        slots, ends = self.slots.spread(self.slots.rows(words)[codes], offsets)
        docs = np.repeat(np.arange(len(texts)), np.diff(ends))
        pairs = pa.array(docs * len(self.features) + slots).unique().to_numpy()
        return np.divmod(pairs, max(len(self.features), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        docs, slots = self.present(texts)
        z = np.bincount(docs, self.weights[slots], len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_risk(toxic: np.ndarray, unlabelled: np.ndarray, share: float, ridge: float = 5e-5, steps: int = 400,
             rate: float = 0.05) -> np.ndarray:
    """Weights, then the intercept, that minimise the non-negative risk estimate under logistic loss.

    ``share`` is the share of toxic documents in ``unlabelled``.
    """
    def with_one(x: np.ndarray) -> np.ndarray:
        return np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)

    toxic, unlabelled = with_one(toxic), with_one(unlabelled)
    at = np.zeros(toxic.shape[1], toxic.dtype)
    at[-1] = np.log(share / (1 - share))
    speed, size = np.zeros_like(at), np.zeros_like(at)
    penalty = np.r_[np.full(len(at) - 1, ridge), 0].astype(at.dtype)
    for step in range(1, steps + 1):
        z_toxic, z_any = toxic @ at, unlabelled @ at
        p_toxic, p_any = (1 / (1 + np.exp(-np.clip(z, -50, 50))) for z in (z_toxic, z_any))
        harmless = np.logaddexp(0, z_any).mean() - share * np.logaddexp(0, z_toxic).mean()
        slope = p_any @ unlabelled / len(unlabelled) - share * (p_toxic @ toxic) / len(toxic)
        if harmless < 0:
            slope = -slope
        else:
            slope = slope - share * ((1 - p_toxic) @ toxic) / len(toxic) + penalty * at
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope ** 2
        at = at - rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.999 ** step)) + 1e-8)
    return at


def fit_toxicity(documents: DataFrame, labels: DataFrame, confirmed_rows: int = CONFIRMED_ROWS,
                 unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicWords:
    """Learn from at most ``confirmed_rows`` toxic documents and the texts of ``unlabelled_rows`` others.

    Both samples are drawn from the rows of ``labels`` with a doc_id and a toxic
    mark, by a hash of doc_id; of the second only the texts are used.  Without
    any toxic document every score is next to 0.
    """
    marked = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), "toxic")
    order = [F.xxhash64("_id"), F.col("_id")]
    drawn = marked.where("toxic = 1").orderBy(*order).limit(confirmed_rows).select("_id", F.lit(1.0).alias("_good")).union(
        marked.orderBy(*order).limit(unlabelled_rows).select("_id", F.lit(0.0)))
    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("doc_id", "_good", "text"))
    share = marked.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    words = ToxicWords(choose_features(rows, WORD_FEATURES), np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            docs, slots = words.present(part["text"])
            order = np.argsort(docs, kind="stable")
            ends = np.searchsorted(docs[order], np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["_good"], pa.ListArray.from_arrays(ends, pa.array(slots[order], pa.int32()))],
                ["doc_id", "toxic", "slots"])

    table = rows.mapInArrow(run, "doc_id long, toxic double, slots array<int>").toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    toxic = table["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return ToxicWords(words.features, np.r_[np.zeros(len(words.features)), -np.inf])
    slots = table["slots"].combine_chunks()
    x = np.zeros((len(toxic), len(words.features)), np.float32)
    x[np.repeat(np.arange(len(x)), np.diff(slots.offsets.to_numpy())), slots.flatten().to_numpy()] = 1
    return ToxicWords(words.features, fit_risk(x[toxic], x[~toxic], min(max(share, 1e-6), 1 - 1e-6)).astype(np.float64))


def score(documents: DataFrame, words: ToxicWords) -> DataFrame:
    """Rows (doc_id, score, predicted) for all documents, by nothing but their texts.

    Null and empty texts get the score of a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = words.scores(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for judging the scores."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == HELD_OUT_OF_3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all landed documents; a third of the labels is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    words = fit_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()))
    return score(documents, words).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
