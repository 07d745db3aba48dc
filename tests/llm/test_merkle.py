"""Merkle manifest against a tree built by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the digests before and after its own on each level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1] if i % 2 else "", nodes[i + 1] if i % 2 == 0 and i + 1 < len(nodes) else ""))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def expected(rows: list[dict]) -> list[tuple]:
    languages = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in languages:
        own = sorted((r["doc_id"] is not None, r["doc_id"] or 0, row_digest([r[f] for f in merkle.FIELDS]))
                     for r in rows if r["lang"] == lang)
        trees[lang] = own, *tree([leaf for *_, leaf in own])
    root, upper = tree([trees[lang][1] for lang in languages])
    out = []
    for lang, above in zip(languages, upper):
        own, subroot, paths = trees[lang]
        out += [(doc if known else None, leaf, subroot, root, digest(*(a + b for a, b in path + above)))
                for (known, doc, leaf), path in zip(own, paths)]
    return out


@pytest.fixture(scope="module")
def odd_documents(spark, documents):
    """Documents in languages of one to thousands of rows, with null and repeated ids and repeated rows."""
    more = spark.range(2600).select((F.col("id") * 3).alias("doc_id"), F.lit("t").alias("text"), F.lit("fr").alias("lang"),
                                    F.lit(None).cast("string").alias("source"), F.lit(1).cast("long").alias("n_chars"))
    few = spark.createDataFrame([(None, "x", "é", "s", 1), (None, "y", "é", "s", 1), (4, "z", "", "s", None),
                                 (4, "z", "é", "s", 1), (4, "z", "é", "s", 1), (9, None, "zz", None, 2)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    return documents.unionByName(more.unionByName(few), allowMissingColumns=True).repartition(5)


def test_manifest_equals_tree_built_by_hand(odd_documents):
    later = odd_documents.withColumn("later", F.struct(
        *[(F.col(f) + 1 if f == "n_chars" else F.col(f)).alias(f) for f in merkle.FIELDS]))
    found = merkle.verified_documents(later, "later").collect()
    rows = [r.asDict() for r in odd_documents.collect()]
    assert sorted(map(str, (tuple(r[:5]) for r in found))) == sorted(map(str, expected(rows)))
    lengths = {row_digest([r[f] for f in merkle.FIELDS]): r["n_chars"] for r in rows}
    assert all(r.verified == (lengths[r.leaf] is None) == (r.folded_root == r.root) for r in found)


def test_unchanged_rows_lead_to_the_root(documents):
    found = merkle.manifest(documents)
    assert found.where(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert found.where("later is not null").count() == 0


def test_lone_document_and_no_documents(documents, no_documents):
    lone = merkle.manifest(documents.where("doc_id = 3")).collect()
    assert [(r.leaf == r.subroot == r.root, r.path) for r in lone] == [(True, [])]
    assert merkle.manifest(no_documents).count() == 0
