"""Reading delivered flight CSV files directly, with inferred column types.

This is the quick way in: a header line and types inferred from the values
(an extra pass over the files).  A column with any non-numeric text, such as
``NA``, is inferred as text, so downstream code must not assume numbers; the
cleaning step parses ``ArrDelay`` and ``Cancelled`` leniently for that
reason.  For production loads prefer ``tarmac.sources.csv_lines``, which
applies the declared schema and quarantines bad lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files under ``path``: header on, types inferred from the values."""
    return spark.read.options(header=True, inferSchema=True).csv(path)
