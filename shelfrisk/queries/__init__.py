"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
output to a new directory under `spark.checkpoint.dir`. Where a query can be expressed in plain SQL,
a `<QUERY>_SQL` constant in DuckDB's dialect follows the function, and the tests compare their results.
"""
