"""Batch jobs.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new subdirectory of the shared directory.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
