"""Predefined queries that run the jobs against a directory of Parquet datasets.

Each query takes a SparkSession and that directory. Queries that write output use a fresh workspace
and return the data read back from it. The ``*_SQL`` constants are equivalent DuckDB queries, used
to verify the results independently.
"""
