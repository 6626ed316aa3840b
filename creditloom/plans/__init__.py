"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new directory on shared storage.
Given the same `out_dir`, a job builds on the outputs that earlier jobs published there.

Each `<topic>_sql` module holds the DuckDB reference queries used to test that topic's jobs.
"""
