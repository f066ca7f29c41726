"""Predefined queries over a data directory. Each takes a SparkSession and that directory, and returns a DataFrame.

`tables` describes the directory. Queries that run a job write its output to a new directory on shared storage.
Each module has a matching `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
