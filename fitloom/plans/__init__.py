"""End-to-end jobs. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write tables, files or models accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A job module's companion ``*_sql`` module contains equivalent DuckDB queries, which the tests
use as a reference.
"""
