"""Near-duplicate embeddings by comparing vectors within the shards they lie near.

Sampled vectors are the centres of shards.  Each vector is stored in the shard of
its nearest centre, and is compared with all vectors of several shards: the
nearest ones, and all whose centre is close enough for links to be common.
Where a shard lies so close together that a vector links with all of it, its
links are added up without comparing, so dense groups cost little.
Large shards are compared in blocks, so no task holds a whole one.  Only pairs
whose cosine in double precision reaches the threshold link.  An audit compares
a sample of vectors with all others; if links were missed, vectors visit more
shards, in the end all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.session import stage

THRESHOLD = 0.95
SHARD_ROWS = 1500
ASKED_ROWS = 6000
MOST_CENTRES = 20_000
AUDIT_ROWS = 256
OVERLAP = 6


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def centres(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` sampled vectors, so that dense regions get more of them."""
    return _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").toArrow()["vector"])


@dataclass
class Shards:
    """Centres, and the widest angle, the weight and the smallest id of the vectors in each shard.

    Centre k has two shards: 2k for vectors within half the angle of a link,
    which all link with each other, and 2k + 1 for the others.
    """

    middle: np.ndarray
    radius: np.ndarray
    weight: np.ndarray
    least: np.ndarray


def _home(sims: np.ndarray, threshold: float) -> np.ndarray:
    """The shard of each vector, by its cosine to every centre."""
    return (2 * sims.argmax(1) + (sims.max(1) < np.cos(np.arccos(threshold) / 2))).astype(np.int32)


def settle(vectors: DataFrame, middle: np.ndarray, threshold: float) -> Shards:
    """Assign every vector to its nearest centre and measure the shards; their number is bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sims = _matrix(part["vector"]) @ middle.T
                yield pa.RecordBatch.from_arrays([part["id"], part["weight"], pa.array(_home(sims, threshold)),
                                                  pa.array(sims.max(1))], ["id", "weight", "home", "sim"])

    found = (vectors.select("id", "weight", "vector").mapInArrow(run, "id long, weight long, home int, sim double")
             .groupBy("home").agg(F.min("sim").alias("sim"), F.sum("weight").alias("weight"), F.min("id").alias("id")).toArrow())
    home = found["home"].to_numpy()
    out = Shards(middle, np.zeros(2 * len(middle)), *np.zeros((2, 2 * len(middle)), np.int64))
    out.radius[home] = np.arccos(np.clip(found["sim"].to_numpy(), -1, 1))
    out.weight[home], out.least[home] = found["weight"].to_numpy(), found["id"].to_numpy()
    return out


def visit(vectors: DataFrame, shards: Shards, overlap: int, threshold: float) -> DataFrame:
    """Adds each vector's own shard, ``home``, and the ``shards`` it is compared with.

    It visits the shards whose centre lies within twice the angle of a link, and
    those of the ``overlap`` nearest other centres (``near``).  So a vector meets every vector
    that links with it and with the centre of its own shard.  Of a shard that
    lies wholly within the angle of a link, all vectors link: ``links`` is their
    weight, and ``joins`` leads to them.
    """
    n, wide = min(overlap, len(shards.middle)), _wide(threshold)
    # A margin far above rounding errors keeps pairs near the threshold for the exact comparison.
    room = np.arccos(threshold) - 1e-6 - shards.radius
    all_from = np.where((room >= 0) & (shards.weight > 0), np.cos(np.maximum(room, 0)), 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sims = _matrix(part["vector"]) @ shards.middle.T
                others = np.where(sims >= wide, -2, sims)
                near = (sims < wide) & (others >= np.partition(others, -n, 1)[:, -n, None])
                whole, visited = np.empty((2, len(part), len(all_from)), bool)
                for side in range(2):
                    whole[:, side::2] = sims >= all_from[side::2]
                    visited[:, side::2] = (sims >= wide) | near
                # Vectors with the same whole shards need the links between those shards only once.
                first = np.unique(np.packbits(whole, 1), axis=0, return_index=True)[1]
                joins = np.zeros_like(whole)
                joins[first] = whole[first]
                some = np.flatnonzero(whole.any(1))
                joins[some, np.where(whole[some], shards.least, np.iinfo(np.int64).max).argmin(1)] = True
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("id", "weight", "vector")), pa.array(_home(sims, threshold)),
                     _lists(visited & ~whole), _lists(near), pa.array(whole @ shards.weight),
                     _lists(joins, shards.least)],
                    ["id", "weight", "vector", "home", "shards", "near", "links", "joins"])

    return vectors.select("id", "weight", "vector").mapInArrow(
        run, "id long, weight long, vector array<double>, home int, shards array<int>, near array<int>, links long, joins array<long>")


def _wide(threshold: float) -> float:
    """Cosine of twice the angle of a link."""
    return 2 * threshold ** 2 - 1


def _lists(chosen: np.ndarray, values: np.ndarray | None = None) -> pa.ListArray:
    """For each row the columns chosen in it, or their ``values``."""
    columns = np.nonzero(chosen)[1]
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(chosen.sum(1))].astype(np.int32),
                                    pa.array(columns.astype(np.int32) if values is None else values[columns]))


def compare(table: pa.Table, middle: np.ndarray, threshold: float) -> pa.Table:
    """Links from one block of asking vectors to one block of a shard's own.

    Returns for each asking vector the weight of all it links with, itself
    included, and for both the smallest id that links within the blocks lead to.
    A vector of the shard is credited with those asking vectors whose own shard
    it does not visit, as it never meets them otherwise.
    """
    asked, own = table.filter(pc.invert(table["own"])), table.filter(table["own"])
    if not asked.num_rows or not own.num_rows:
        return pa.table({"id": asked["id"], "links": pa.array(np.zeros(asked.num_rows, np.int64)), "root": asked["id"]})
    x, y = _matrix(asked["vector"]), _matrix(own["vector"])
    linked = np.concatenate([x[at:at + 500] @ y.T >= threshold for at in range(0, len(x), 500)])
    homes, home = np.unique(asked["home"].to_numpy() // 2, return_inverse=True)
    visited = y @ middle[homes].T >= _wide(threshold)
    near = own["near"].combine_chunks()
    row, shard = np.repeat(np.arange(len(y)), np.diff(near.offsets.to_numpy())), near.flatten().to_numpy()
    at = np.minimum(np.searchsorted(homes, shard), len(homes) - 1)
    visited[row[homes[at] == shard], at[homes[at] == shard]] = True
    weight = asked["weight"].to_numpy()
    missed = np.zeros(len(y), np.int64)
    for h in np.flatnonzero(~visited.all(0)):
        missed += np.where(visited[:, h], 0, weight[home == h] @ linked[home == h])
    root, own_root = asked["id"].to_numpy(), own["id"].to_numpy()
    none = np.iinfo(np.int64).max
    while True:
        low = np.minimum(root, np.where(linked, own_root, none).min(1))
        own_low = np.minimum(own_root, np.where(linked, low[:, None], none).min(0))
        if (low == root).all() and (own_low == own_root).all():
            break
        root, own_root = low, own_low
    links = np.r_[linked @ own["weight"].to_numpy(), missed]
    return pa.table({"id": pa.concat_arrays([*asked["id"].chunks, *own["id"].chunks]), "links": links,
                     "root": np.r_[root, own_root]})


def find_links(visits: DataFrame, middle: np.ndarray, threshold: float, shard_rows: int = SHARD_ROWS,
               asked_rows: int = ASKED_ROWS) -> DataFrame:
    """For each vector, the weight of all that it links with and itself, and links that join its group: id, links, roots."""
    asked_of = visits.select("home", F.explode("shards").alias("shard")).groupBy("shard").agg(
        F.ceil(F.count("*") / asked_rows).cast("int").alias("asked_blocks"))
    own_of = visits.groupBy(F.col("home").alias("shard")).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("own_blocks"))
    sizes = F.broadcast(stage(asked_of.join(own_of, "shard")))
    rows = ["id", "weight", "vector", "home", "near"]

    def blocks(vectors: DataFrame, dealt: str, copied: str, own: bool) -> DataFrame:
        """Each vector in one block of its side, once for every block of the other side."""
        return vectors.join(sizes, "shard").select(
            "shard", F.pmod(F.xxhash64("id"), F.col(dealt)).cast("int").alias(dealt),
            F.explode(F.sequence(F.lit(0), F.col(copied) - 1)).alias(copied), F.lit(own).alias("own"), *rows)

    own = blocks(visits.select(F.col("home").alias("shard"), *rows), "own_blocks", "asked_blocks", True)
    asked = blocks(visits.select(F.explode("shards").alias("shard"), *rows), "asked_blocks", "own_blocks", False)
    compared = own.unionByName(asked).groupBy("shard", "own_blocks", "asked_blocks").applyInArrow(
        lambda table: compare(table, middle, threshold), "id long, links long, root long")
    whole = visits.select("id", "links", F.col("id").alias("root")).union(
        visits.select("id", F.lit(0).cast("long"), F.explode("joins")))
    return compared.union(whole).groupBy("id").agg(F.sum("links").alias("links"), F.collect_set("root").alias("roots"))


def audit(vectors: DataFrame, found: DataFrame, threshold: float, sample_rows: int = AUDIT_ROWS) -> float:
    """Share of links found, averaged over a sample of vectors that brute force compares with all.

    Copies of a vector itself do not count, as no search has to find them.
    """
    by_hash = [F.xxhash64("id"), F.col("id")]
    others = found.join(vectors.select("id", "weight"), "id").select("id", (F.col("links") - F.col("weight")).alias("links"))
    drawn = others.where("links > 0").orderBy(*by_hash).limit(sample_rows // 2).union(
        others.orderBy(*by_hash).limit(sample_rows // 2)).distinct()
    sample = vectors.join(F.broadcast(drawn), "id").select("weight", "links", "vector").toArrow()
    queries = _matrix(sample["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            total += (queries @ _matrix(batch["vector"]).T >= threshold) @ batch["weight"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["query", "n"])

    counted = vectors.select("weight", "vector").mapInArrow(run, "query long, n long")
    true = -sample["weight"].to_numpy()
    for query, n in counted.groupBy("query").agg(F.sum("n")).collect():
        true[query] += n
    linked = true > 0
    return float(np.minimum(sample["links"].to_numpy()[linked] / true[linked], 1).mean()) if linked.any() else 1.0


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS,
                 overlap: int = OVERLAP, least_recall: float = 0.99) -> DataFrame:
    """Links between vectors of cosine ``threshold`` or more: vec_id, n_links, component_id, kept.

    ``n_links`` counts other vectors linked directly, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks it.  Equal vectors
    are searched once.  Null or zero vectors and those with null or non-finite
    components link with nothing, nor do rows with a null vec_id; shorter vectors
    count as padded with zeros.  Repeated rows stay as many and link with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat(F.transform("vector", lambda v: v / F.col("norm")),
                      F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(width) - F.size("vector"))))
    fit = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("vec_id").isNotNull(), F.lit(False))
    normed = rows.withColumn("norm", norm)
    usable = stage(normed.where(fit).select("vec_id", padded.alias("vector")))
    classes = stage(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                    .select("id", "weight", "vector"))
    n = classes.count()
    alone = normed.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not n:
        return alone.withColumn("kept", F.lit(True))
    middle = centres(classes, min(ceil(n / shard_rows), MOST_CENTRES))
    shards = settle(classes, middle, threshold)
    while True:
        found = stage(find_links(stage(visit(classes, shards, overlap, threshold)), middle, threshold, shard_rows))
        # With all shards visited, every vector has met every other.
        if overlap >= len(middle) or audit(classes, found, threshold) >= least_recall:
            break
        overlap *= 2
    parts = connected_components(found.select(F.col("id").alias("a"), F.explode("roots").alias("b")))
    told = found.join(parts, found.id == parts.node, "left").select(
        "id", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    by_vector = classes.join(told, "id").select("vector", "n_links", "component_id")
    linked = usable.join(by_vector, "vector").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all landed embeddings."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
