"""Whole jobs over a dataset folder; each takes ``(spark, table_dir)`` and returns a DataFrame."""
