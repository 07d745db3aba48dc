"""Token ids of documents in ORC files, in ascending document order.

ORC suits this: integer run-length encoding for the ids, stripes that tasks
read in parallel, and row indexes and Bloom filters on ``doc_id`` by which a
lookup skips stripes.  The folder ``ids`` has a row per document with its
place within its range of documents; ``ranges`` has the ids before each range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tokens import WORD_TOKENIZER, encoded_slices, tokenizer_file
from quoteflow.session import scratch_path

END_ID = 2
ROWS = "doc_id long, range int, place long, n_tokens long, ids array<int>"


def write_token_ids(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                    stripe_bytes: int = 16 << 20) -> None:
    """Encode every document, end it with ``end_id`` and write all to ``path``.

    Rows lie in ascending ``doc_id`` order, nulls first, equal ids by text.  A
    null or empty text is the end id alone.  No documents: no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place = TaskContext.get().partitionId(), 0
        for part, ids, offsets in encoded_slices(batches, tokenizer_path, end_id):
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.full(n, number, np.int32)), pa.array(place + offsets[:-1]),
                 pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))],
                ["doc_id", "range", "place", "n_tokens", "ids"])
            place += int(offsets[-1])

    rows = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, ROWS))
    (rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_bytes)
     .option("orc.compress", "zstd").orc(f"{path}/ids"))
    spark = documents.sparkSession
    held = spark.read.schema(ROWS).orc(f"{path}/ids").groupBy("range").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    held.select("range", F.coalesce(before, F.lit(0)).alias("first")).write.orc(f"{path}/ranges")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    ranges = spark.read.schema("range int, first long").orc(f"{path}/ranges")
    return (spark.read.schema(ROWS).orc(f"{path}/ids").join(ranges, "range")
            .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids"))


def checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` with the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            offsets = ids.offsets.to_pylist()
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all landed documents as token files and report each document as read back."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_file(WORD_TOKENIZER))
    return checksums(read_token_ids(spark, path))
