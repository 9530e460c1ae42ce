"""Named queries. Each takes a SparkSession and a data folder, and returns a DataFrame.

Modules ending in `_sql` hold equivalent DuckDB SQL, which the tests use as a reference.
"""
