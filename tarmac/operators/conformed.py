"""One table of flights from feeds that repeat, redeliver and misspell them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.sources.tables import bounded_broadcast

FLIGHT = ["flight_date", "carrier_code", "carrier_name", "flight_number", "tail_number",
          "origin_code", "dest_code", "crs_dep_time", "crs_arr_time", "distance", "dep_delay",
          "arr_delay", "cancelled", "diverted"]


def _airport_code(column: str) -> Column:
    return F.upper(F.trim(column))


def _delay(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def conform_flights(records: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every distinct flight among feed ``records``, with the ``reason`` if it is not valid
    (``bad_date``, ``unknown_carrier``, ``unknown_origin``, ``unknown_dest``; the first that
    holds), its ``date_text`` if it is not valid, and how many ``records`` it stands for.

    So each record is in exactly one row.  NULLs count as equal."""
    taken = records.select(
        F.col("Date").alias("date_text"),
        parse_flight_date("Date").alias("flight_date"),
        F.col("UniqueCarrier").alias("carrier_code"),
        F.col("FlightNum").alias("flight_number"),
        F.when(~F.col("TailNum").isin("", "UNKNOW"), F.col("TailNum")).alias("tail_number"),
        _airport_code("Origin").alias("origin_code"),
        _airport_code("Dest").alias("dest_code"),
        F.col("CRSDepTime").alias("crs_dep_time"),
        F.col("CRSArrTime").alias("crs_arr_time"),
        F.col("Distance").alias("distance"),
        _delay("DepDelay").alias("dep_delay"),
        _delay("ArrDelay").alias("arr_delay"),
        F.col("Cancelled").alias("cancelled"),
        F.col("Diverted").alias("diverted"))
    names = bounded_broadcast(carriers.select(
        "carrier_code", "carrier_name", F.lit(True).alias("has_carrier")).distinct())
    codes = bounded_broadcast(airports.select("airport_code").distinct())
    origins = codes.select(F.col("airport_code").alias("origin_code"), F.lit(True).alias("has_origin"))
    dests = codes.select(F.col("airport_code").alias("dest_code"), F.lit(True).alias("has_dest"))
    reason = F.when(F.col("flight_date").isNull(), "bad_date") \
        .when(F.col("has_carrier").isNull(), "unknown_carrier") \
        .when(F.col("has_origin").isNull(), "unknown_origin") \
        .when(F.col("has_dest").isNull(), "unknown_dest")
    checked = taken.join(names, "carrier_code", "left").join(origins, "origin_code", "left") \
        .join(dests, "dest_code", "left").withColumn("reason", reason) \
        .withColumn("date_text", F.when(F.col("reason").isNotNull(), F.col("date_text")))
    return checked.groupBy(*FLIGHT, "date_text", "reason").agg(F.count(F.lit(1)).alias("records"))


def write_conformed(conformed: DataFrame, path: str) -> None:
    """Write valid flights to ``outcome=flights`` and the others to ``outcome=quarantine``,
    each partitioned by ``flight_month``, in one pass.

    Rows are gathered by month first, so a month gets few files; adaptive execution splits
    a month that is too large for one task."""
    conformed.withColumn("outcome", F.when(F.col("reason").isNull(), "flights").otherwise("quarantine")) \
        .withColumn("flight_month", F.date_format("flight_date", "yyyy-MM")) \
        .hint("rebalance", "outcome", "flight_month") \
        .write.partitionBy("outcome", "flight_month").parquet(path)
