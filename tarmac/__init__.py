"""tarmac: flight punctuality analytics on Spark.

The library reads on-time flight records, drops cancelled flights and flights
without a usable arrival delay, flags severe delays (more than 60 minutes late)
and computes flight counts, mean delay and severe-delay rate by airport and
date, by airline and by weekday.  Results are upserted into keyed Parquet
tables and served back as report-ready DataFrames.

Layout:

* ``tarmac.functions`` - column expressions (measures, date parsing, labels).
* ``tarmac.operators`` - DataFrame -> DataFrame transformations.
* ``tarmac.sources`` - readers, the CSV line parser and the keyed KPI store.
* ``tarmac.plans`` - whole jobs taking ``(spark, data_dir)``.
* ``tarmac.streaming`` - Structured Streaming jobs over delivered files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
