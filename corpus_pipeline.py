"""From landed documents to training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before kept; stages are written as Parquet and read again in between.  All but
the last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import cotraining, line_templates, packing, quality_rules, simhash
from quoteflow.session import scratch_path


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def rule_out_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, _labels(spark, tables_dir)))


def classify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the two-view classifier finds poor or toxic."""
    return cotraining.keep_fit(docs, cotraining.fit_views(docs, _labels(spark, tables_dir)))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that earlier documents have; no document is dropped."""
    cleaned = line_templates.drop_recurring_lines(docs)
    changed = F.col("dropped_lines").isNotNull()
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", rule_out_junk),
    ("quality classifier", classify),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the landed documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
