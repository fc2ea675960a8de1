"""Batch jobs, each a function of ``(spark, base_dir, **params)`` returning a DataFrame."""
