"""Predefined queries over a folder that stores each input table as ``<name>.parquet``.

Every query takes ``(spark, folder)`` and returns a DataFrame. Each ``*_sql`` module provides DuckDB reference
queries for the corresponding Spark module, and the tests compare their results.
"""
