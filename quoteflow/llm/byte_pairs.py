"""Byte-level BPE of whole texts, in time that grows gently with a pre-token's length.

Pending merges wait in a bucket for each rank, and a two-level bitmap over the
ranks finds the lowest bucket in use with two find-first-set steps.  Parts of
a pre-token form a linked list; a merge that its neighbours have overtaken is
recognised when its turn comes and skipped.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tokens import MARK_AFTER_LETTER, tokenizer_file
from quoteflow.llm.words import WordIds, running_total, spread, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
#: Texts in which white space is more than single spaces and line ends between words.
UNEVEN_SPACE = rf"\A[{SPACE}]|[{SPACE}]\z|[{SPACE}][{SPACE}]|[{SPACE.translate({10: None, 32: None})}]"


class BytePairs:
    """Encoder and decoder for a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks, self.find = ranks, regex.compile(pattern).findall
        bytes_of = {rank: part for part, rank in ranks.items()}
        self.bytes_of = pa.array(map(bytes_of.get, range(max(bytes_of) + 1)), pa.large_binary())
        self.words = WordIds(lambda words: [self.encode(w) for w in words], max_chars=12_000_000)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, each match of the split pattern merged on its own."""
        out: list[int] = []
        for piece in self.find(text):
            data = piece.encode()
            rank = self.ranks.get(data)
            out.extend(self.merge(data)) if rank is None else out.append(rank)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return self.decode_all(np.array(ids, np.int32), np.array([0, len(ids)]))[0].as_py()

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Bytes of each text, from the ids of all and each text's offsets into them."""
        return joined(self.bytes_of, ids, offsets, b"")

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours of lowest rank first, leftmost among equals, until none is left."""
        find, n = self.ranks.get, len(data)
        ends = list(range(1, n + 1))  # end of the part that starts at a position
        before = list(range(-1, n - 1))
        due = [-1] * n  # rank at which a part merges with the next
        buckets: dict[int, list[int]] = {}
        low: dict[int, int] = {}  # for each block of 256 ranks, which have a bucket
        high = 0  # which blocks have any
        changed: Iterable[int] = range(n - 1)
        while True:
            for start in changed:
                middle = ends[start]
                rank = find(data[start:ends[middle]]) if middle < n else None
                if rank is None:
                    due[start] = -1
                    continue
                due[start] = rank
                if rank in buckets:
                    heappush(buckets[rank], start)
                    continue
                buckets[rank] = [start]
                block = rank >> 8
                low[block] = low.get(block, 0) | 1 << (rank & 255)
                high |= 1 << block
            while high:
                block = (high & -high).bit_length() - 1
                bits = low[block]
                rank = block << 8 | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                start = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    low[block] = bits = bits & bits - 1
                    if not bits:
                        high &= high - 1
                if due[start] == rank:
                    break
            else:
                break
            middle = ends[start]
            due[middle] = -1
            ends[start] = end = ends[middle]
            if end < n:
                before[end] = start
            changed = (start, before[start]) if start else (start,)
        out, start = [], 0
        while start < n:
            out.append(self.ranks[data[start:ends[start]]])
            start = ends[start]
        return out

    def encode_parts(self, parts: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, each distinct one encoded once, and ``offsets`` counted in ids."""
        distinct = parts.dictionary_encode()
        rows = self.words.rows(distinct.dictionary)
        return self.words.spread(rows[distinct.indices.to_numpy()], offsets)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's offsets into them; null counts as empty.

        A word and the space before it encode alike wherever they stand, and so
        do its letters and the marks after them, so each distinct one is encoded
        once.  Where white space is uneven, the split pattern finds the parts.
        """
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACE)
        parts = pc.split_pattern(pc.replace_substring(pc.if_else(uneven, "", texts), "\n", " \n "), " ")
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        offsets = parts.offsets.to_numpy().astype(np.int64)
        line_end = pc.index(encoded.dictionary, "\n").as_py()
        spaced = codes != line_end
        spaced[1:] &= codes[:-1] != line_end
        spaced[offsets[:-1]] = False
        keys = 2 * codes + spaced
        used = np.flatnonzero(np.bincount(keys, minlength=2 * len(encoded.dictionary)))
        words = encoded.dictionary.take(pa.array(used >> 1))
        words = pc.if_else(pa.array(used % 2 == 1), pc.utf8_replace_slice(words, 0, 0, " "), words)
        cut = pc.split_pattern(pc.replace_substring_regex(words, MARK_AFTER_LETTER, "\\1\t\\2"), "\t")
        where = np.zeros(2 * len(encoded.dictionary), np.int64)
        where[used] = np.arange(len(used))
        ids, ends = spread(*self.encode_parts(cut.flatten(), cut.offsets.to_numpy()), where[keys], offsets)
        if not pc.any(uneven).as_py():
            return ids, ends
        found = [pa.array(self.find(t), pa.string()) for t in texts.filter(uneven).to_pylist()]
        own, own_ends = self.encode_parts(pa.concat_arrays(found), running_total(np.array([len(f) for f in found])))
        rows = np.split(ids, ends[1:-1])
        for i, row in zip(np.flatnonzero(uneven), np.split(own, own_ends[1:-1])):
            rows[i] = row
        return np.concatenate(rows), running_total(np.array([len(r) for r in rows]))


def joined(values: pa.Array, ids: np.ndarray, offsets: np.ndarray, between: bytes) -> pa.Array:
    """For each text, the values at its ids, joined."""
    chosen = pa.LargeListArray.from_arrays(offsets, values.take(pa.array(ids)))
    return pc.binary_join(chosen, pa.scalar(between, values.type))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a file with a base64 string and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(part): int(rank) for part, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def digests(values: pa.Array) -> pa.Array:
    return pa.array([sha256(v.as_buffer()).hexdigest() for v in values], pa.string())


def round_trip(documents: DataFrame, rank_path: str) -> DataFrame:
    """Encode each text, decode the ids, and return digests of both with the number of ids.

    Null and empty texts have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(rank_path)
        decimals = pa.array([b"%d" % rank for rank in range(len(coder.bytes_of))], pa.large_binary())
        for part in text_slices(batches):
            ids, offsets = coder.encode_all(part["text"])
            told, decoded = joined(decimals, ids, offsets, b" "), coder.decode_all(ids, offsets)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets)), digests(told), digests(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of all landed documents, checked by decoding."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file(RANK_FILE))
