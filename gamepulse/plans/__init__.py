"""Runnable jobs: each reads the feeds under a folder, runs operators, returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the feed
tables as ``<name>.parquet``. Reference SQL constants beside a job state what
it returns in plain SQL over the same tables (registered as views under their
names); the test suite runs them in DuckDB and compares.
"""
