"""Spark jobs, organized into one package per domain.

In addition to its own logic, each package has `queries`, with `(spark, data_dir)` functions that
run the jobs against a data directory; `commands`, with the CLI entry points; and `duckdb_sql`,
with independent reference queries that the tests compare results against.
"""
