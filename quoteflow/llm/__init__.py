"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames, most with a job at the end that
applies it to the landed tables ``(spark, tables_dir)``.  Nothing else in the
library imports this package.
"""
