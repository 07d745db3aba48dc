"""End-to-end batch jobs.  Each public job takes ``(spark, tables_dir, ...)``."""
