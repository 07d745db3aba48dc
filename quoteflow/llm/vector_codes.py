"""Vectors as short codes: each part of a vector is named by its nearest codebook entry.

Codebooks are fitted on all vectors in a few rounds: every task adds up the
parts nearest to each entry, Spark adds up the tasks, and only the codebooks
themselves (256 times the vector's length) reach the driver.  All arithmetic is
in whole numbers, so the result does not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.lookups import add_by_key
from quoteflow.session import stage

PARTS = 4
ENTRIES = 256
SCALE = 1024
ROUNDS = 4
SIDE_BY_SIDE = 2048  # parts searched together, neighbours by sum
STEP = 32            # entries looked at before the bound is checked again


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance to it; ties go to the lower index.

    Two points are at least as far apart as the gap between their component
    sums: gap squared over dimension never exceeds the squared distance.  So
    entries are sorted by sum and searched outwards from each part's own sum,
    until that bound exceeds the best distance found.
    """
    size = parts.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    total, own = entries[order].sum(1), parts.sum(1)
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    exact = np.float64 if 4 * size * largest ** 2 < 1 << 53 else np.int64  # float products are the faster ones
    sorted_entries, by_sum = entries[order].astype(exact), np.argsort(own, kind="stable")
    length = (sorted_entries ** 2).sum(1)
    index, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), SIDE_BY_SIDE):
        rows = by_sum[at:at + SIDE_BY_SIDE]
        x, s = parts[rows].astype(exact), own[rows]
        x_length = (x ** 2).sum(1)
        best = np.full(len(rows), np.iinfo(np.int64).max // size)
        found = np.full(len(rows), len(entries))

        def look(open_: np.ndarray, low: int, high: int) -> None:
            far = x_length[open_, None] - 2 * (x[open_] @ sorted_entries[low:high].T) + length[low:high]
            least = far.min(1)
            first = np.where(far == least[:, None], order[low:high], len(entries)).min(1)
            least = least.astype(np.int64)
            better = (least < best[open_]) | (least == best[open_]) & (first < found[open_])
            best[open_[better]], found[open_[better]] = least[better], first[better]

        low = high = int(np.searchsorted(total, s[len(s) // 2]))
        while True:
            reach = best * size
            up = (np.flatnonzero((s >= total[high]) | ((total[high] - s) ** 2 <= reach))
                  if high < len(total) else rows[:0])
            if len(up):
                look(up, high, high + STEP)
                high = min(high + STEP, len(total))
            reach = best * size
            down = (np.flatnonzero((s <= total[low - 1]) | ((s - total[low - 1]) ** 2 <= reach))
                    if low else rows[:0])
            if len(down):
                look(down, max(low - STEP, 0), low)
                low = max(low - STEP, 0)
            if not len(up) and not len(down):
                break
        index[rows], error[rows] = found, best
    return index, error


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, label, vector) with every component x as floor(1024 x).

    Vectors that are null or hold null or non-finite components are left out.
    Shorter ones are padded with zeros to the longest, and all to a multiple of
    four components.  Sizes beyond 2^30 over the length of a part (65,536 for
    vectors of 64) count as that, so that sums of squares stay exact.
    """
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    width = max(1, -(-(given.agg(F.max(F.size("x"))).first()[0] or 0) // PARTS)) * PARTS
    limit = float((1 << 30) // (width // PARTS))
    whole = F.transform("x", lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(limit)), F.lit(-limit))).cast("long"))
    return given.select("vec_id", "label", F.concat(
        whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("vector"))


def _parts(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Parts of all vectors by position: position, vector, component."""
    return column.flatten().to_numpy().reshape(len(column), PARTS, codebooks.shape[2]).swapaxes(0, 1)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused ones stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for own, parts, entries, n in zip(total, _parts(batch["vector"], codebooks), codebooks, count):
                index = nearest(parts, entries)[0]
                order = np.argsort(index, kind="stable")
                used, first = np.unique(index[order], return_index=True)
                own[used] += np.add.reduceat(parts[order], first, 0) if len(order) else 0
                n += np.bincount(index, minlength=len(n))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    sums = (vectors.select("vector").mapInArrow(run, "part long, entry long, n long, total array<long>")
            .select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
    part, entry, at, n, total = (sums[c].to_numpy() for c in sums.column_names)
    out = codebooks.copy()
    out[part, entry, at] = total // n
    return out


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each part position, started from the vectors with the smallest ids.

    Vectors with equal ids are taken in the order of their components.
    """
    first = (vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES)
             .toArrow()["vector"].combine_chunks())
    if not len(first):
        return np.zeros((PARTS, 0, 1), np.int64)
    codebooks = first.flatten().to_numpy().reshape(len(first), PARTS, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = refine(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Rows (vec_id, label, code, error): entry numbers in hex and the squared distances summed over parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(parts, entries) for parts, entries in zip(_parts(batch["vector"], codebooks), codebooks)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])

    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order: by part, entry and place within the part."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Code and error of every usable vector, with the error of its label's vectors together.

    Takes columns vec_id, embedding and label.  Repeated rows stay as many;
    vectors with a null label count as one group; no usable vectors give no rows.
    """
    whole = stage(scaled_vectors(vectors))
    codebooks = fit_codebooks(whole)
    coded = stage(encode(whole, codebooks))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return add_by_key(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(checksum(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all landed embeddings."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
