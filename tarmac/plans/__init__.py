"""Whole jobs.  Each public job takes ``(spark, data_dir)``, where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.

SQL constants beside a job state what it returns in plain DuckDB SQL over the
same tables; the test suite runs both and compares them.
"""
