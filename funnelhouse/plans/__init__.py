"""Batch jobs. Each takes ``(spark, data_dir)``, plus ``out_dir`` if it writes tables, and returns a DataFrame.

Each package's ``expected_sql`` module defines equivalent DuckDB queries, which the tests compare with the job output.
"""
