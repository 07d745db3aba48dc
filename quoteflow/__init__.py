"""quoteflow: currency-quote ingestion and analytics on Spark.

The library turns landed vendor replies into stream messages, keeps a
last-write-wins tick table from the message log, and maintains a Parquet
lake of per-ticker moving averages, in batch and as Structured Streaming
jobs.  Every job is a DataFrame plan: Spark partitions, shuffles and
spills the work; nothing is collected to the driver.

Layout:

* ``sources``    -- reading the landed tables, the message log and the
                    consumer's delivery envelopes.
* ``functions``  -- column expressions: time parsing, hour keys, message
                    encoding and decoding.
* ``operators``  -- DataFrame -> DataFrame building blocks (normalize,
                    decode, upsert, moving averages, lake writes, reports).
* ``plans``      -- end-to-end batch jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- the continuous forms of those jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
