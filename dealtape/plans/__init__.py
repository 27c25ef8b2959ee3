"""Predefined jobs that run on a directory of landed tables.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also
accept an `output` directory, which defaults to a temporary one kept for the application's lifetime.
The `.sql` files are DuckDB reference queries that the tests use to verify some of the results.
"""
