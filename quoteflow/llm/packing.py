"""Packing token sequences into as few fixed-length training sequences as possible.

Documents are dealt into groups, each packed by best-fit decreasing in one
task.  Dual feasible functions give a lower bound on the sequences that a
group needs, which certifies it or shows a gap.  Groups with gaps exchange the
documents of their unfilled sequences and pack those again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tokens import WORD_TOKENIZER, encoded_slices, tokenizer_file
from quoteflow.llm.words import running_total
from quoteflow.session import stage

SEQUENCE_TOKENS = 2048
GROUP_ROWS = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids, ended by id 0, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and the checksum of the piece's ids.
    Only documents longer than ``capacity`` are cut.  An empty or null text is
    one piece that holds the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded_slices(batches, tokenizer_path, end_id=0):
            lengths = np.diff(offsets)
            n = -(-lengths // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - running_total(n)[row]
            start = piece * capacity
            length = np.minimum(lengths[row] - start, capacity)
            data = memoryview(ids).cast("B")
            first = offsets[row] + start
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for each length: longest first, into the fullest bin with room."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms is set while a bin with room r exists
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, made = capacity, made, made + 1
        bins[row], places[row] = own, capacity - room
        if room := room - length:
            by_room[room].append(own)
            rooms |= 1 << room
    return bins, places


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for ``lengths``, the best of two families of dual feasible functions.

    One rounds lengths above ``capacity - e`` up to the capacity and those
    below ``e`` down to nothing; the other rounds to multiples of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    n, total = running_total(count), running_total(count * sizes)
    e = np.arange(capacity // 2 + 1)
    best = int((-(-((n[-1] - n[capacity - e + 1]) * capacity + total[capacity - e + 1] - total[e]) // capacity)).max())
    for k in range(1, 21):
        whole, rest = np.divmod((k + 1) * sizes, capacity)
        up, same = int((count * whole)[rest > 0].sum()), int((count * whole)[rest == 0].sum())
        best = max(best, -(-(up * (k + 1) + same * k) // (k * (k + 1))))
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS,
         rounds: int = 4) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` must lie between 1 and ``capacity``; other columns ride along.
    Offsets of a sequence follow each other without gaps from 0.  An exchange
    is kept only if it saves sequences.  Equal rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    own = pieces.drop("sequence_id", "offset")
    rows = stage(own.withColumn("_deal", F.xxhash64(F.monotonically_increasing_id())))
    schema = rows.select(*own.columns, "_deal", F.lit(0).cast("long").alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), F.lit(True).alias("_loose")).schema

    def packed(loose: DataFrame, n: int, first: int, turn: int) -> tuple[DataFrame, int]:
        groups = max(1, ceil(n / group_rows))

        def run(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            bins, places = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(bins, weights=lengths).astype(np.int64)
            gap = len(filled) > fewest_bins(lengths, capacity)
            given = filled < capacity if gap else np.arange(len(filled)) == filled.argmin()
            return pa.table([*table.drop_columns(["_group"]).columns, pa.array(bins + (key[0].as_py() << 32)),
                             pa.array(places), pa.array(given[bins])], schema.names)

        group = F.pmod(F.xxhash64("_deal", F.lit(turn)), F.lit(groups)) + first
        return stage(loose.withColumn("_group", group).groupBy("_group").applyInArrow(run, schema)), groups

    n = rows.count()
    result, groups = packed(rows, n, 0, 0)
    used = groups
    loose = result.where("_loose")
    settled = result.where("not _loose")
    for turn in range(1, rounds if groups > 1 else 0):
        n, bins = loose.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        again, groups = packed(loose.select(*rows.columns), n, used, turn)
        used += groups
        if again.where("offset = 0").count() >= bins:
            break
        settled = settled.unionByName(again.where("not _loose"))
        loose = again.where("_loose")
        if groups == 1:
            break
    return settled.unionByName(loose).drop("_deal", "_loose")


def pack_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, cut and pack all rows of a documents table."""
    return pack(token_pieces(documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens that hold every landed document."""
    return pack_table(spark.read.parquet(f"{tables_dir}/documents.parquet"))
