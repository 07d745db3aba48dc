"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by covering locality-sensitive hashing: every bit
gets a random vector over GF(2), and each nonzero vector of that space gives a
mask of the bits whose product with it is 1.  Some mask leaves out any given
``distance`` bits, so two fingerprints that differ only there agree under it:
no pair within the distance is missed.  Crowded buckets are dealt out again
with fresh masks, which frees fewer bits each time and loses no pair either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.words import text_slices
from quoteflow.session import stage

SHINGLE_WORDS = 3
DISTANCE = 3
CROWDED = 50_000
SEED = 42


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """64-bit SimHash of each text's word shingles: doc_id, row_key, fingerprint (long).

    A-Z are lower-cased and words lie between ASCII white space.  A bit is set
    if more than half of the shingles' hashes have it.  A text with fewer words
    is one shingle; null and empty texts have fingerprint 0.  ``row_key`` is
    ``row_key(documents)``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        lane = np.arange(8) * 256
        for part in text_slices(batches):
            out = np.zeros(len(part), np.uint64)
            texts = pc.cast(pc.ascii_lower(part["text"]), pa.binary()).to_pylist()
            for row, text in enumerate(texts):
                words = (text or b"").split()
                if not words:
                    continue
                line = b" ".join(words)
                starts = np.zeros(len(words) + 1, np.int64)
                np.cumsum([len(w) + 1 for w in words], out=starts[1:])
                n = max(1, len(words) - shingle_words + 1)
                ends = starts[-n:] - 1
                hashes = np.array([xxh64_intdigest(line[a:b], SEED)
                                   for a, b in zip(starts[:n].tolist(), ends.tolist())], np.uint64)
                seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + lane).ravel(), minlength=2048)
                ones = seen.reshape(8, 256) @ bits
                out[row] = np.packbits(2 * ones.ravel() > n, bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["row_key"], pa.array(out.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    docs = documents.select(F.col("doc_id").cast("long"), row_key(documents).alias("row_key"),
                            F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


def row_key(documents: DataFrame) -> Column:
    """Tells rows apart by doc_id and text, as a doc_id may be null or repeated."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"].cast("string"))


def covering_masks(distance: int, turn: int) -> list[int]:
    """Masks over 64 bits, of which one at least leaves out any given ``distance`` bits."""
    vectors = np.random.default_rng(turn).integers(0, 1 << (distance + 1), 64)
    masks = []
    for v in range(1, 1 << (distance + 1)):
        kept = np.bitwise_count(vectors & v) % 2 == 1
        masks.append(int(np.packbits(kept, bitorder="little").view(np.int64)[0]))
    return masks


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits into one component.

    ``distinct`` has each fingerprint once.  The links are pairs within the
    distance; of a bucket's pairs as many are returned as join its members.
    A bucket with over ``crowded`` fingerprints is dealt out anew.
    """
    buckets = distinct.select(F.lit(0).cast("long").alias("bucket"), "fingerprint")
    links = None
    for turn in range(64):
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(distance, turn)])
        dealt = buckets.select(
            "fingerprint", F.posexplode(masks).alias("mask", "kept"), "bucket").select(
            F.xxhash64("bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("kept"))).alias("bucket"),
            "fingerprint")
        found = stage(dealt.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
                      .mapInArrow(_bucket_links(distance, crowded), "a long, b long, bucket long").distinct())
        own = found.where("bucket is null").select("a", "b")
        links = own if links is None else links.union(own)
        buckets = found.where("bucket is not null").select("bucket", F.col("a").alias("fingerprint"))
        if buckets.isEmpty():
            return links
    raise RuntimeError("buckets of distinct fingerprints did not shrink")


def _bucket_links(distance: int, crowded: int):
    """Reads rows sorted by bucket; returns links, and the rows of crowded buckets with their bucket."""
    def table(a: np.ndarray, b: np.ndarray | None, bucket: np.ndarray | None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), none if b is None else pa.array(b.view(np.int64)),
                                           none if bucket is None else pa.array(bucket)], ["a", "b", "bucket"])

    def settle(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links within whole buckets."""
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.diff(edges)
        many = np.repeat(sizes > crowded, sizes)
        if many.any():
            yield table(prints[many], None, keys[many])
        pairs = edges[:-1][sizes == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
        a, b = [prints[pairs][near]], [prints[pairs + 1][near]]
        for k in np.flatnonzero((sizes > 2) & (sizes <= crowded)):
            rest = prints[edges[k]:edges[k + 1]]
            queue: list[int] = []
            while len(rest):
                if not queue:
                    queue, rest = [rest[0]], rest[1:]
                at = queue.pop()
                near = np.bitwise_count(rest ^ at) <= distance
                if near.any():
                    reached = rest[near]
                    a.append(np.full(len(reached), at))
                    b.append(reached)
                    queue.extend(reached)
                    rest = rest[~near]
        yield table(np.concatenate(a), np.concatenate(b), None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        crowd = None  # the bucket whose rows go straight on
        for batch in batches:
            keys = np.concatenate([keys, batch["bucket"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            if crowd is not None:
                own = np.searchsorted(keys, crowd, "right")
                yield table(prints[:own], None, keys[:own])
                keys, prints = keys[own:], prints[own:]
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1], "left")
            crowd = None
            if last:
                yield from settle(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
            if len(keys) > crowded:
                crowd = keys[0]
                yield table(prints, None, keys)
                keys, prints = keys[:0], prints[:0]
        if len(keys):
            yield from settle(keys, prints)

    return run


def _grouped(documents: DataFrame, distance: int, shingle_words: int) -> DataFrame:
    """Fingerprints with ``component``, the least fingerprint of the group, and its smallest doc_id."""
    rows = stage(fingerprints(documents, shingle_words))
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    parts = connected_components(close_fingerprints(groups.select("fingerprint"), distance))
    named = groups.join(parts, groups.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(least, "component").drop("least"), "fingerprint")


def near_duplicates(documents: DataFrame, distance: int = DISTANCE,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near-duplicates of each document: doc_id, fingerprint, component_id.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to, itself included.
    Repeated rows stay repeated; a null doc_id counts only where its group has
    no other.
    """
    return _grouped(documents, distance, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, distance: int = DISTANCE,
                            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, nulls last.

    Of equal rows one stays.  Different texts under one doc_id are told apart.
    """
    rows = stage(_grouped(documents, distance, shingle_words).groupBy("component", "row_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    # Staged, so that the join can split a large group: it need not share the aggregate's partitions.
    first = stage(rows.groupBy("component").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("_first")))
    gone = rows.join(first, "component").where("row_key <> _first").select(F.col("row_key").alias("_gone"))
    keyed = documents.withColumn("_simhash_row", row_key(documents))
    kept = keyed.join(gone, F.col("_simhash_row") == F.col("_gone"), "left_anti")
    again = rows.where("copies > 1").select(F.col("row_key").alias("_again"))
    if again.isEmpty():
        return kept.drop("_simhash_row")
    repeated = F.col("_simhash_row") == F.col("_again")
    once = kept.join(again, repeated, "left_semi").dropDuplicates(["_simhash_row"])
    return kept.join(again, repeated, "left_anti").unionByName(once).drop("_simhash_row")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all landed documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
