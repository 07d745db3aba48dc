"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Documents are the leaves of one tree per language, in the order of their ids;
the languages' roots are the leaves of a last tree.  A node is labelled with the
interval of leaf ranks that it covers.  Levels are handled in buckets of
``BAND``: all nodes of a bucket under one ancestor form a group of bounded size,
joined with that ancestor by containment.  A node's sibling is what remains of
its parent's interval without its own.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.lookups import add_by_key
from quoteflow.operators.series import number_rows
from quoteflow.session import stage

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
BAND = 10
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PATH = "array<struct<before string, after string>>"
NODE = "tree long, size long, first long, last long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of column values, each as ``-`` if null, else as byte count, colon and text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path of siblings."""
    blank = F.lit("")
    return F.aggregate(path, digest, lambda own, step: F.sha2(
        F.concat(F.coalesce(step["before"], blank), own, F.coalesce(step["after"], blank)), 256))


def levels(first: np.ndarray, last: np.ndarray, digests: list[str], height: int) -> list[tuple]:
    """Nodes of ``height`` more levels over a row of nodes: interval ends and digests of each level.

    Two neighbours make a node; one left over makes a node of its own.
    """
    out = [(first, last, digests)]
    for _ in range(height):
        digests = [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        first, last = first[::2], last[np.minimum(np.arange(1, len(last) + 1, 2), len(last) - 1)]
        out.append((first, last, digests))
    return out


def siblings(level: tuple, above: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent of each node, and the node before or after it that fills its parent's interval, or -1."""
    first, last, _ = level
    parent = np.searchsorted(above[0], first, "right") - 1
    start, end = above[0][parent], above[1][parent]
    return (parent, np.where(start < first, np.searchsorted(first, start), -1),
            np.where(last < end, np.searchsorted(first, last), -1))


def _height(nodes: pa.Table, band: int) -> int:
    """Levels of this band that a tree of so many leaves has."""
    return min(max((nodes["size"][0].as_py() - 1).bit_length() - band * BAND, 0), BAND)


def _within(band: int) -> Column:
    """The bucket of nodes under one ancestor at the top of the band."""
    return F.shiftright("first", (band + 1) * BAND).alias("bucket")


def climb(leaves: DataFrame) -> list[DataFrame]:
    """Nodes at the foot of each band of levels, from the leaves (NODE columns first) to one root a tree."""
    def top(band: int):
        def run(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("first")
            first, last, digests = levels(nodes["first"].to_numpy(), nodes["last"].to_numpy(),
                                          nodes["digest"].to_pylist(), _height(nodes, band))[-1]
            return pa.table({"tree": nodes["tree"][:1], "size": nodes["size"][:1], "first": first, "last": last,
                             "digest": digests})
        return run

    largest = leaves.agg(F.max("size")).first()[0] or 1
    out = [leaves]
    for band in range(max(1, -(-(largest - 1).bit_length() // BAND))):
        nodes = out[-1].select("tree", "size", "first", "last", "digest")
        out.append(stage(nodes.groupBy("tree", _within(band)).applyInArrow(top(band), NODE)))
    return out


def descend(bands: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings from the bottom up, and the columns of their tree's root.

    ``roots`` has a row per tree with ``first`` 0 and the ``path`` beyond its root.
    """
    def attach(band: int, names: list[str]):
        def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
            if not nodes.num_rows:
                return nodes.schema.empty_table()
            nodes = nodes.sort_by("first")
            tree = levels(nodes["first"].to_numpy(), nodes["last"].to_numpy(), nodes["digest"].to_pylist(),
                          _height(nodes, band))
            digests, own, before, after = [], np.arange(nodes.num_rows), [], []
            for level, upper in zip(tree, tree[1:]):
                parent, left, right = siblings(level, upper)
                before.append(np.where(left[own] < 0, -1, left[own] + len(digests)))
                after.append(np.where(right[own] < 0, -1, right[own] + len(digests)))
                digests += level[2]
                own = parent[own]
            for step in above["path"][0].as_py():
                for side, digest in ((before, step["before"]), (after, step["after"])):
                    side.append(np.full(nodes.num_rows, len(digests) if digest else -1))
                    digests += [digest] if digest else []
            known = pa.array(digests, pa.string())
            sides = [known.take(pa.array(np.ravel(side, "F"), mask=np.ravel(side, "F") < 0)) if side else known[:0]
                     for side in (before, after)]
            ends = np.arange(nodes.num_rows + 1, dtype=np.int32) * len(before)
            path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, fields=list(STEP)))
            return pa.table([pa.repeat(above[n][0], nodes.num_rows) if n in told else path if n == "path" else nodes[n]
                             for n in names], names=names)
        return run

    told = [c for c in roots.columns if c not in ("tree", "first", "path")]
    above = roots
    for band in reversed(range(len(bands) - 1)):
        nodes = bands[band]
        schema = T.StructType([*nodes.schema.fields, *(roots.schema[c] for c in told), roots.schema["path"]])
        keys = ["tree", _within(band)]
        found = nodes.groupBy(*keys).cogroup(above.groupBy(*keys)).applyInArrow(attach(band, schema.names), schema)
        above = found if not band else stage(found.select("tree", "first", *told, "path"))
    return above


def manifest(documents: DataFrame, later: str | None = None) -> DataFrame:
    """Rows (doc_id, leaf, subroot, root, path, later) for all documents.

    ``leaf`` is the digest of a document's fields, ``subroot`` that of its
    language, ``root`` that of the dataset, and ``path`` holds the siblings
    that lead from leaf to root.  ``later`` names a struct column with the same
    fields as found at another time; its digest is returned, or null.

    Null ids come first, equal ids lie in the order of their digests, a null
    language is one of its own and comes first.  No documents: no rows.
    """
    now = row_digest(*[F.col(f"{later}.{f}") for f in FIELDS]) if later else F.lit(None).cast("string")
    rows = stage(documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                                  row_digest(*map(F.col, FIELDS)).alias("digest"), now.alias("later"),
                                  F.monotonically_increasing_id().alias("row")))
    placed = number_rows(rows, ["lang", "doc_id", "digest", "row"])
    languages = number_rows(placed.groupBy("lang").agg(F.min("position").alias("start"), F.count("*").alias("size")),
                            ["lang"], "tree")
    rank = F.col("position") - F.col("start")
    leaves = stage(add_by_key(placed, languages, "lang").select(
        "tree", "size", rank.alias("first"), (rank + 1).alias("last"), "digest", "doc_id", "later"))
    bands = climb(leaves)
    subroots = bands[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("first"),
                                F.col("tree").alias("last"), "digest")
    upper = climb(subroots.withColumn("size", F.lit(subroots.count()).cast("long")))
    nothing = F.array().cast(PATH).alias("path")
    root = upper[-1].select("tree", F.lit(0).cast("long").alias("first"), F.col("digest").alias("root"), nothing)
    above = descend(upper, root).select((F.col("first") + 1).alias("tree"), F.lit(0).cast("long").alias("first"),
                                        F.col("digest").alias("subroot"), "root", "path")
    return descend(bands, stage(above)).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "later")


def verified_documents(documents: DataFrame, later: str) -> DataFrame:
    """Whether each document, as found ``later``, still leads to the dataset's root.

    ``proof_sha256`` is the digest of all siblings on the way to the root, and
    ``folded_root`` what the later values lead to.
    """
    proof = F.array_join(F.transform("path", lambda s: F.coalesce(s["before"], s["after"], F.lit(""))), "")
    return manifest(documents, later).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.col("later"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
