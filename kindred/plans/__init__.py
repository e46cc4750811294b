"""Batch jobs. Each takes ``(spark, tables_dir)`` and returns its result DataFrame."""
