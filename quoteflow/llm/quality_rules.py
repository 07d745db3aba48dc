"""Quality rules for documents: plain limits first, then boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and flattened
into node arrays, so that a batch is scored with a few array operations a
tree.  Shares of symbols, copied lines and repeated words may only ever lower a
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.words import running_total, split_words, sums, text_slices

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LABELLED_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, with 1 or -1 where the score may only rise or fall.
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbol_share": -1, "dup_line_share": -1,
            "repeat_share": -1, "echo_share": -1, "distinct_share": 1}


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and features of each text; a null text has no words."""
    codes, offsets, words = split_words(texts)
    n = np.diff(offsets)
    docs = np.repeat(np.arange(len(n)), n)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    symbols = pc.count_substring_regex(words, SYMBOLS).to_numpy().astype(np.int64)
    out = {"n_words": n, "word_chars": sums(lengths[codes], offsets), "n_symbols": sums(symbols[codes], offsets),
           "n_repeat_words": sums(_in_repeated_window(codes, docs), offsets)}
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    encoded = lines.flatten().dictionary_encode()
    worded = pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "").to_numpy(zero_copy_only=False)
    at = encoded.indices.to_numpy()
    where = np.repeat(np.arange(len(n)), np.diff(lines.offsets.to_numpy()))[worded[at]]
    n_lines = np.bincount(where, minlength=len(n))
    out["n_dup_lines"] = n_lines - _distinct(where, at[worded[at]], len(n))
    some = np.maximum(n, 1)
    echo = np.zeros(len(codes), bool)
    echo[1:] = (codes[1:] == codes[:-1]) & (docs[1:] == docs[:-1])
    out |= {"log_words": np.log1p(n), "chars_per_word": out["word_chars"] / some,
            "symbol_share": out["n_symbols"] / some, "dup_line_share": out["n_dup_lines"] / np.maximum(n_lines, 1),
            "repeat_share": out["n_repeat_words"] / some, "echo_share": sums(echo, offsets) / some,
            "distinct_share": _distinct(docs, codes, len(n)) / some}
    return out


def _distinct(docs: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Distinct codes of each document."""
    pairs = pa.array(docs.astype(np.int64) << 32 | codes).unique().to_numpy()
    return np.bincount(pairs >> 32, minlength=n)


def _in_repeated_window(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which words lie in a window of words that its document has more than once."""
    last = len(codes) - WINDOW_WORDS + 1
    if last <= 0:
        return np.zeros(len(codes), bool)
    mixed = _mix(codes.astype(np.uint64) + np.uint64(1))
    window = _mix(docs[:last].astype(np.uint64))
    for k in range(WINDOW_WORDS):
        window = window * np.uint64(0x9E3779B97F4A7C15) + mixed[k:last + k]
    whole = docs[:last] == docs[WINDOW_WORDS - 1:]
    ids = pa.array(_mix(window)).dictionary_encode().indices.to_numpy()
    again = np.flatnonzero(whole & (np.bincount(ids, weights=whole)[ids] > 1))
    covered = np.zeros(len(codes) + 1, np.int64)
    covered[again] += 1
    covered[again + WINDOW_WORDS] -= 1
    return np.cumsum(covered[:-1]) > 0


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@dataclass
class Trees:
    """Boosted trees of equal depth as arrays: node k of a tree has children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds for each row of features."""
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 32, ridge: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels by gradient boosting over binned features.

    A feature with sign 1 or -1 may only raise or lower the score: a split
    against its sign is refused, and the middle of an allowed split bounds
    everything below it.
    """
    inner, leaves = (1 << depth) - 1, 1 << depth
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    rate_of = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, leaves)), float(np.log(rate_of / (1 - rate_of))))
    score = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            own = np.flatnonzero(node == k)
            low, high = bounds[k]
            best = (1e-6, 0, None, 0.0)
            for f, sign in enumerate(signs):
                if not len(own) or not len(cuts[f]):
                    continue
                g = np.cumsum(np.bincount(binned[own, f], gradient[own], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[own, f], weight[own], len(cuts[f]) + 1))
                left = np.clip(g[:-1] / (h[:-1] + ridge), low, high)
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge), low, high)
                both = np.clip(g[-1] / (h[-1] + ridge), low, high)

                def worth(value, g, h):
                    return 2 * g * value - (h + ridge) * value * value

                gain = (worth(left, g[:-1], h[:-1]) + worth(right, g[-1] - g[:-1], h[-1] - h[:-1])
                        - worth(both, g[-1], h[-1]))
                gain[(sign * (right - left) < 0) | (np.minimum(h[:-1], h[-1] - h[:-1]) < 1e-3)] = 0
                if gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], f, cut, (left[cut] + right[cut]) / 2)
            _, f, cut, middle = best
            left_bound = right_bound = (low, high)
            if cut is not None:
                model.feature[t, k], model.threshold[t, k] = f, cuts[f][cut]
                if signs[f] > 0:
                    left_bound, right_bound = (low, middle), (middle, high)
                elif signs[f] < 0:
                    left_bound, right_bound = (middle, high), (low, middle)
            bounds[2 * k + 1], bounds[2 * k + 2] = left_bound, right_bound
            node[own] = 2 * k + 1 + (x[own, f] > model.threshold[t, k])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        limits = np.array([bounds[inner + i] for i in range(leaves)])
        model.value[t] = rate * np.clip(g / (h + ridge), limits[:, 0], limits[:, 1])
        score += model.value[t][leaf]
    return model


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([found[f].astype(np.float64) for f in FEATURES], 1)


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> Trees:
    """Fit the trees on at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    Rows without label or doc_id are left out.  With no labelled documents, every score is 0.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = features(statistics(part["text"]))
            yield pa.RecordBatch.from_arrays([part["_quality"], *map(pa.array, x.T)], ["quality", *FEATURES])

    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_quality", "text")
            .mapInArrow(run, ", ".join(f"{c} double" for c in ["quality", *FEATURES])).toArrow())
    if not rows.num_rows:
        none = np.zeros((1, 1))
        return Trees(none.astype(np.int64), none, np.zeros((1, 2)), 0.0)
    x = np.stack([rows[f].to_numpy() for f in FEATURES], 1)
    order = np.lexsort(x.T)
    return fit_trees(x[order], rows["quality"].to_numpy()[order], list(FEATURES.values()))


def verdicts(texts: pa.Array, trees: Trees) -> dict[str, np.ndarray]:
    """Counts of each text, whether it fails the plain limits, and whether it is kept."""
    found = statistics(texts)
    failed = (found["n_words"] < MIN_WORDS) | (
        100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
    return {c: found[c] for c in COUNTS} | {"base_failed": failed,
                                            "kept": ~failed & (trees.score(features(found)) >= 0)}


def judge(documents: DataFrame, trees: Trees) -> DataFrame:
    """Counts and verdict for every document; null and empty texts fail the plain limits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = verdicts(part["text"], trees)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", base_failed boolean, kept boolean")


def keep_good(documents: DataFrame, trees: Trees) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(verdicts(part["text"], trees)["kept"]))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all landed documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(documents, fit_rules(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
