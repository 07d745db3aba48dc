"""Lines that recur across documents, found by parsing every line into a template.

As log parsers do, a tree of fixed depth sorts lines by their number of words
and their leading words, where any word with a digit counts as a variable.
Within a leaf, a template fixes most of eight equal segments and leaves the
others open.  A line belongs to the template that most lines share with it, so
all lines of a template agree in the same segments.  Of a template that enough
documents share, only the first document keeps its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.lookups import add_by_key
from quoteflow.llm.words import running_total, split_words, text_slices
from quoteflow.session import stage

MIN_WORDS = 5
MIN_DOCUMENTS = 3
LONG_WORDS = 16
LEADING_WORDS = 3
SEGMENTS = 8
SAME_SEGMENTS = 0.75
CROWDED = 2048
LEFT_OUT = np.array(list(combinations(range(SEGMENTS), 2)))
FACTORS = np.random.default_rng(0).integers(1 << 63, size=SEGMENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = [f"s{i}" for i in range(SEGMENTS // 2)]


def parse_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Leaf of the tree, length and segment sketch for each line of at least ``min_words`` words.

    ``documents`` has columns key, id and text; returns key, id, line (from 0),
    leaf, whether the line is long, and the sketch, two segments to a column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for part in text_slices(batches):
            lines = pc.split_pattern(pc.fill_null(part["text"], ""), "\n")
            per_text = np.diff(lines.offsets.to_numpy())
            row = np.repeat(np.arange(len(part)), per_text)
            number = np.arange(len(row)) - running_total(per_text)[row]
            codes, offsets, words = split_words(lines.flatten())
            hashes = np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
            hashes[pc.match_substring_regex(words, "[0-9]").to_numpy(zero_copy_only=False)] = 1
            n = np.diff(offsets)
            place = (np.arange(len(codes)) - np.repeat(offsets[:-1], n)).astype(np.uint64)
            mixed = (hashes[codes] + place) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * np.uint64(0xBF58476D1CE4E5B9))])
            long = np.flatnonzero(n >= min_words)
            first, n = offsets[long], n[long]
            cuts = [total[first + n * k // SEGMENTS] for k in range(SEGMENTS + 1)]
            halves = [(b - a) >> np.uint64(32) for a, b in zip(cuts, cuts[1:])]
            leaf = total[first + LEADING_WORDS] - total[first] + n.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
            sketch = [(a << np.uint64(32) | b).view(np.int64) for a, b in zip(halves[::2], halves[1::2])]
            yield pa.RecordBatch.from_arrays(
                [*(part[c].take(pa.array(row[long])) for c in ("key", "id")), pa.array(number[long], pa.int32()),
                 pa.array(leaf.view(np.int64)), pa.array(n >= LONG_WORDS), *map(pa.array, sketch)],
                ["key", "id", "line", "leaf", "long", *SKETCH])

    return documents.select("key", "id", "text").mapInArrow(
        run, "key long, id long, line int, leaf long, long boolean, " + ", ".join(f"{s} long" for s in SKETCH))


def agreement_keys(leaf: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the templates that each line fits, a row for each line, and which of them count.

    Each key leaves out two segments.  Short lines have empty segments; of the
    others, only as many may be left out as may differ.
    """
    used = segments != 0
    n = used.sum(1)
    may_differ = n - np.ceil(SAME_SEGMENTS * n)
    parts = segments * FACTORS
    keys = (leaf.view(np.uint64) + parts.sum(1))[:, None] - parts[:, LEFT_OUT].sum(2)
    keys = (keys ^ keys >> np.uint64(31)) * FACTORS[0] + np.arange(len(LEFT_OUT), dtype=np.uint64)
    return keys.view(np.int64), used[:, LEFT_OUT].sum(2) <= may_differ[:, None]


def _most_shared(keys: np.ndarray, valid: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Of each row's keys, the one that most lines have; ``lines`` counts those of each row."""
    row, key = np.nonzero(valid)[0], keys[valid]
    at = np.unique(key, return_inverse=True)[1]
    order = np.lexsort((key, np.bincount(at, lines[row])[at], row))
    return key[order][np.r_[row[order][1:] != row[order][:-1], True]]


def find_templates(lines: DataFrame) -> DataFrame:
    """Template of every different line whose template more than one document has.

    ``lines`` is what ``parse_lines`` returns.  Returns leaf, sketch and
    template.  A leaf with very many different lines is not held by a task: its
    lines are counted by template in Spark, with the same result.
    """
    different = lines.groupBy("leaf", *SKETCH).agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                                   F.count("*").alias("lines"))
    names = ["leaf", *SKETCH]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        crowded: list[int] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            leaf = table["leaf"].to_numpy()
            last = int(np.searchsorted(leaf, leaf[-1], "left"))
            if table.num_rows - last > CROWDED:
                last = table.num_rows
                crowded = [*crowded[-1:], int(leaf[-1])]
            if last:
                yield settle(table.slice(0, last), crowded)
            held = table.slice(last).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held), crowded)

    def settle(table: pa.Table, crowded: list[int]) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in table.column_names}
        segments = np.stack([columns[s] for s in SKETCH], 1).view(np.uint32).astype(np.uint64)
        open_ = np.isin(columns["leaf"], crowded)
        same = columns["leaf"][1:] == columns["leaf"][:-1]
        several = np.flatnonzero(np.r_[False, same] | np.r_[same, False] | open_)
        keys, valid = agreement_keys(columns["leaf"][several], segments[several])
        template = (segments * FACTORS[::-1]).sum(1).view(np.int64) ^ columns["leaf"]
        if len(several):
            template[several] = _most_shared(keys, valid, columns["lines"][several])
        place = np.unique(template, return_inverse=True)[1]
        low, high = columns["low"].copy(), columns["high"].copy()
        np.minimum.at(low, place, columns["low"])
        np.maximum.at(high, place, columns["high"])
        told = (low < high)[place] | open_
        shown = open_[several]
        ends = np.zeros(len(template) + 1, np.int32)
        ends[several[shown] + 1] = valid[shown].sum(1)
        fits = pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), pa.array(keys[shown][valid[shown]]))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c][told]) for c in [*names, "lines"]] + [pa.array(template[told]), fits.filter(pa.array(told))],
            [*names, "lines", "template", "keys"])

    found = stage(different.repartition("leaf").sortWithinPartitions(*names).mapInArrow(
        run, ", ".join(f"{c} long" for c in [*names, "lines", "template"]) + ", keys array<long>"))
    settled = found.where(F.size("keys") == 0).select(*names, "template")
    fits = found.where(F.size("keys") > 0).select(*names, "lines", F.explode("keys").alias("template"))
    if fits.isEmpty():
        return settled
    shared = stage(fits.groupBy("template").agg(F.sum("lines").alias("all")))
    chosen = fits.join(shared, "template").groupBy(*names).agg(F.max_by("template", F.struct("all", "template")).alias("template"))
    return settled.union(chosen)


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                         min_words: int = MIN_WORDS) -> DataFrame:
    """Take lines out of all but the first of the documents that share their template.

    A template counts if at least ``min_documents`` documents have it, or two
    where its lines are too long to agree by chance (``LONG_WORDS``).  The first
    document has the smallest doc_id (nulls first), and of equal ids the smallest
    hash of its text.  Lines of fewer than ``min_words`` words stay.  Adds
    ``dropped_lines``, the numbers of the lines taken out (from 0), null where
    there are none; null texts stay null.  Equal rows count as one document, and
    every row is returned.
    """
    text = F.col("text").cast("string")
    key = F.xxhash64("doc_id", text)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    lines = stage(parse_lines(documents.select(key.alias("key"), place.alias("id"), text.alias("text")), min_words))
    found = stage(lines.join(find_templates(lines), ["leaf", *SKETCH]).select("template", "key", "id", "line", "long"))
    enough = F.when(F.col("long"), F.least(F.lit(2), F.lit(min_documents))).otherwise(min_documents)
    shared = (found.select("template", "long", "id", "key").distinct().groupBy("template", "long")
              .agg(F.count("*").alias("n"), F.min(F.struct("id", "key")).alias("first"))
              .where(F.col("n") >= enough).select("template", "first"))
    gone = add_by_key(found, shared, "template").where(F.struct("id", "key") > F.col("first")).groupBy(
        F.col("key").alias("_key")).agg(F.array_sort(F.collect_set("line")).alias("dropped_lines"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("dropped_lines", i)), "\n")
    rows = documents.drop("dropped_lines").withColumn("_own", key)
    return (rows.join(gone, F.col("_own") == F.col("_key"), "left")
            .withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept))
            .drop("_own", "_key"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed documents without the lines that others had before them."""
    return drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
