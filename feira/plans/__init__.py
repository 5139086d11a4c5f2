"""Batch jobs. Each query takes ``(spark, source)`` and returns a DataFrame."""
