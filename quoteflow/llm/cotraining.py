"""Document classifier trained on two views that teach each other.

One model sees a document's words, the other its metadata (source, language,
length).  Over a few rounds each labels the unlabelled documents it is sure
of, and the other learns from them.  The views are then calibrated together on
held-out labels, and every document gets one probability of being fit for
training: of good quality and not toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.words import WordIds, split_words, sums, text_slices

LABELLED_ROWS = 8_000
UNLABELLED_ROWS = 4_000
WORD_FEATURES = 1_000
ROUNDS = 3
SURE = 0.97
METADATA = ["source", "lang", "n_chars"]
META_SLOTS = 128
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def word_features(word: str) -> list[int]:
    """Hashes of a word's core, of its beginnings, and of the marks around it."""
    core = EDGES.sub("", word.lower())
    marks = word[len(core):] if word.lower().startswith(core) else word.replace(core, "", 1)
    names = [f"w:{core}", *(f"p:{core[:k]}" for k in range(3, min(len(core), 9)))]
    names += [f"m:{marks}"] if marks else []
    return [crc32(n.encode()) - (1 << 31) for n in names]


@dataclass
class Views:
    """A fitted pair of views: chosen word features, weights of both, and how they combine."""

    features: np.ndarray
    text: np.ndarray = field(default_factory=lambda: np.zeros(3))
    meta: np.ndarray = field(default_factory=lambda: np.zeros(META_SLOTS + 1))
    mix: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def __post_init__(self) -> None:
        self.slot_of = {f: slot for slot, f in enumerate(self.features.tolist())}
        self.slots = WordIds(lambda words: [self._slots(w) for w in words], max_chars=12_000_000)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("slots", "slot_of")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.__post_init__()

    def _slots(self, word: str) -> list[int]:
        return [self.slot_of[f] for f in word_features(word) if f in self.slot_of]

    def text_view(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and slots of the word features present, and two shares for each document."""
        codes, offsets, words = split_words(texts)
        slots, ends = self.slots.spread(self.slots.rows(words)[codes], offsets)
        docs, slots = _present(np.repeat(np.arange(len(texts)), np.diff(ends)), slots)
        return docs, slots, shares(codes, offsets)

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Probability of each document from the text, the metadata, and both."""
        docs, slots, dense = self.text_view(batch["text"])
        text = np.bincount(docs, self.text[slots], len(batch)) + dense @ self.text[-3:-1] + self.text[-1]
        meta = self.meta[meta_slots(batch)].sum(1) + self.meta[-1]
        both = self.mix[0] * text + self.mix[1] * meta + self.mix[2]
        return 1 / (1 + np.exp(-np.clip(np.stack([text, meta, both]), -50, 50)))


def shares(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of words equal to the one before, and share of different words, by document."""
    n = np.diff(offsets)
    docs = np.repeat(np.arange(len(n)), n)
    echo = np.zeros(len(codes), bool)
    echo[1:] = (codes[1:] == codes[:-1]) & (docs[1:] == docs[:-1])
    different = np.bincount(_present(docs, codes)[0], minlength=len(n))
    return np.stack([sums(echo, offsets), different], 1) / np.maximum(n, 1)[:, None]


def _present(docs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's values once."""
    pairs = pa.array(docs.astype(np.int64) << 32 | values.astype(np.int64) + (1 << 31)).unique().to_numpy()
    return pairs >> 32, (pairs & 0xFFFFFFFF) - (1 << 31)


def meta_slots(batch: pa.RecordBatch) -> np.ndarray:
    """A slot for each document's source, language and order of length; null has its own."""
    out = []
    for name in METADATA[:2]:
        column = pc.cast(batch[name], pa.string()).dictionary_encode()
        slot = np.array([crc32(f"{name}:{v}".encode()) % 48 for v in [*column.dictionary.to_pylist(), None]])
        out.append(slot[pc.fill_null(column.indices, len(slot) - 1).to_numpy(zero_copy_only=False)])
    length = pc.fill_null(pc.cast(batch[METADATA[2]], pa.float64()), -1).to_numpy(zero_copy_only=False)
    out.append(np.clip(np.log2(np.maximum(length, 0) + 1).astype(np.int64), 0, 30) + (length < 0))
    return np.stack([out[0], 48 + out[1], 96 + np.minimum(out[2], META_SLOTS - 97)], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights, then the intercept, of a ridge-penalised logistic regression (accelerated gradient)."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)
    y, weight = y.astype(x.dtype), weight.astype(x.dtype)
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3].astype(x.dtype)
    v = np.random.default_rng(0).normal(size=x.shape[1]).astype(x.dtype)
    for _ in range(20):
        v = x.T @ (x @ v)
        size = np.linalg.norm(v)
        v /= max(size, 1e-12)
    rate = float(1 / (0.3 * weight.max(initial=1) * size + ridge))
    at = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        new = ahead - rate * (x.T @ (weight * (p - y)) + penalty * ahead)
        ahead = new + step / (step + 3) * (new - at)
        at = new
    return at


def choose_features(rows: DataFrame, count: int = WORD_FEATURES) -> np.ndarray:
    """The word features whose presence tells most about the label (``_good``), in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(lambda new: [word_features(w) for w in new])
        for part in text_slices(batches):
            codes, offsets, distinct = split_words(part["text"])
            ids, ends = words.spread(words.rows(distinct)[codes], offsets)
            docs, ids = _present(np.repeat(np.arange(len(part)), np.diff(ends)), ids)
            good = part["_good"].to_numpy()[docs]
            found, at = np.unique(ids, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(at, good)), pa.array(np.bincount(at, 1 - good))],
                ["feature", "good", "bad"])

    total = rows.agg(F.sum("_good"), F.sum(1 - F.col("_good"))).first()
    good, bad = (F.lit(float(n or 0) + 1) for n in total)
    ratio = F.log((F.col("good") + 0.5) / good) - F.log((F.col("bad") + 0.5) / bad)
    strength = F.abs(ratio) / F.sqrt(1 / (F.col("good") + 0.5) + 1 / (F.col("bad") + 0.5))
    found = (rows.select("_good", "text").mapInArrow(run, "feature long, good double, bad double")
             .groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
             .where("good + bad >= 5").orderBy(strength.desc(), "feature").limit(count).select("feature").toArrow())
    return np.sort(found["feature"].to_numpy())


def fit_views(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
              unlabelled_rows: int = UNLABELLED_ROWS) -> Views:
    """Co-train on at most ``labelled_rows`` and ``unlabelled_rows`` documents, chosen by a hash of doc_id.

    A null quality is no label; a null toxic counts as not toxic.  Without
    labelled documents of both kinds, every document gets probability 0.5.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"), *METADATA)
    marked = labels.where("quality is not null").select(
        F.col("doc_id").alias("_id"),
        ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("_good"))
    ids = documents.select(F.col("doc_id").alias("_id")).where("_id is not null")
    order = [F.xxhash64("_id"), F.col("_id")]
    known = marked.join(ids, "_id", "left_semi").orderBy(*order).limit(labelled_rows)
    unknown = ids.join(marked, "_id", "left_anti").orderBy(*order).limit(unlabelled_rows)
    sample = docs.join(F.broadcast(known.unionByName(unknown.withColumn("_good", F.lit(None).cast("double")))),
                       F.col("doc_id") == F.col("_id"))
    views = Views(choose_features(docs.join(F.broadcast(known), F.col("doc_id") == F.col("_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            docs, slots, dense = views.text_view(part["text"])
            order = np.argsort(docs, kind="stable")
            ends = np.searchsorted(docs[order], np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["_good"], pa.ListArray.from_arrays(ends, pa.array(slots[order], pa.int32())),
                 pa.array(dense.tolist(), pa.list_(pa.float64())), pa.array(meta_slots(part).tolist(), pa.list_(pa.int32()))],
                ["doc_id", "good", "slots", "dense", "meta"])

    rows = sample.mapInArrow(run, "doc_id long, good double, slots array<int>, dense array<double>, meta array<int>")
    table = rows.toArrow().sort_by("doc_id").combine_chunks()
    y = table["good"].to_numpy()
    if len(set(y[~np.isnan(y)])) < 2:
        return views
    text = np.zeros((len(y), len(views.features) + 2), np.float32)
    slots = table["slots"].combine_chunks()
    text[np.repeat(np.arange(len(y)), np.diff(slots.offsets.to_numpy())), slots.flatten().to_numpy()] = 1
    text[:, -2:] = table["dense"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    meta = np.zeros((len(y), META_SLOTS), np.float32)
    meta[np.repeat(np.arange(len(y)), 3), table["meta"].combine_chunks().flatten().to_numpy()] = 1
    co_train(views, text, meta, y)
    return views


def co_train(views: Views, text: np.ndarray, meta: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> None:
    """Fit both views; ``y`` is 0, 1 or, where unlabelled, NaN.  Every fifth label is held out to calibrate."""
    known = np.flatnonzero(~np.isnan(y))
    held = known[::5] if len(known) >= 50 else known
    given = np.setdiff1d(known, held) if len(known) >= 50 else known
    open_ = np.flatnonzero(np.isnan(y))
    taught = {"text": (open_[:0], y[:0]), "meta": (open_[:0], y[:0])}
    view = {"text": text, "meta": meta}
    for _ in range(rounds):
        sure = {}
        for name, x in view.items():
            rows, guess = taught[name]
            rows, labels = np.concatenate([given, rows]), np.concatenate([y[given], guess])
            weight = np.concatenate([np.ones(len(given)), np.full(len(guess), 0.3)])
            fitted = fit_logistic(x[rows], labels, weight)
            setattr(views, name, fitted)
            p = 1 / (1 + np.exp(-np.clip(x[open_] @ fitted[:-1] + fitted[-1], -50, 50)))
            clear = np.maximum(p, 1 - p) >= SURE
            sure[name] = open_[clear], (p[clear] > 0.5).astype(float)
        taught = {"text": sure["meta"], "meta": sure["text"]}
    logits = np.stack([view[n][held] @ getattr(views, n)[:-1] + getattr(views, n)[-1] for n in view], 1)
    views.mix = fit_logistic(logits, y[held], np.ones(len(held)), ridge=0.01, steps=2000)


def classify(documents: DataFrame, views: Views) -> DataFrame:
    """Probabilities by text, by metadata and by both for every document, and whether it is kept.

    Null and empty texts are judged as texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, meta, both = views.scores(part)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (text, meta, both, both >= 0.5))],
                                             ["doc_id", "text_score", "meta_score", "score", "kept"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *METADATA)
    return docs.mapInArrow(run, "doc_id long, text_score double, meta_score double, score double, kept boolean")


def keep_fit(documents: DataFrame, views: Views) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(views.scores(part)[2] >= 0.5))

    return documents.mapInArrow(run, documents.schema)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all landed documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return classify(documents, fit_views(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
