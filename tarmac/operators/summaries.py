"""Small summaries of arrival delays that add up to any period.

A summary is a KLL sketch: its size stays bounded however many flights it covers, and
merging those of several days gives the sketch of all their flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.operators.clean import clean_flights

#: Size of a sketch: ranks are off by about 0.25% of the flights, seldom by more than 0.4%.
SKETCH_SIZE = 1200


def daily_delay_summaries(flights: DataFrame) -> DataFrame:
    """``airport_code, flight_date, flights, delays`` of the clean flights with a real date;
    ``delays`` is the sketch of their arrival delays."""
    clean = clean_flights(flights.select("Origin", "Date", "ArrDelay", "Cancelled"))
    return clean.groupBy(F.col("Origin").alias("airport_code"), parse_flight_date("Date").alias("flight_date")) \
        .agg(F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("ArrDelay", SKETCH_SIZE).alias("delays")) \
        .where("flight_date IS NOT NULL")


def delay_quantiles(summaries: DataFrame, period: Column) -> DataFrame:
    """``airport_code, period, flights, p50, p90, p99`` from daily summaries alone.

    ``period`` names the period, or an array of periods, that a ``flight_date`` belongs to."""
    merged = summaries.select("airport_code", period.alias("period"), "flights", "delays") \
        .groupBy("airport_code", "period") \
        .agg(F.sum("flights").alias("flights"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("airport_code", "period", "flights", *(
        F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))))
