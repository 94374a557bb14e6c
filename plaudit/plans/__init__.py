"""Batch jobs and reports. Each is a function that takes a SparkSession and the input table directory.

Jobs that write files also take ``output_dir``, which defaults to a new directory under the cluster's shared directory.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
