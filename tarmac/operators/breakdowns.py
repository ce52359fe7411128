"""Other per-group breakdowns of the flight feed.

All are single hash aggregations with map-side partial aggregation, so a hot
carrier or airport costs one partial row per map task, not one row per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.measures import round_measure

CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def delay_histogram(clean: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Clean flights per delay bin; a bin starts at ``bin * floor(delay / bin)``."""
    start = (F.floor(F.col("ArrDelay") / F.lit(bin_minutes)) * F.lit(bin_minutes)).cast("int")
    return clean.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("flights"))


def cancellation_rate_by_airline(flights: DataFrame) -> DataFrame:
    """Scheduled (non-NULL flag) and cancelled flights per carrier code and their ratio."""
    scheduled = flights.where(F.col("Cancelled").isNotNull())
    return scheduled.groupBy(F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("scheduled_flights"),
        F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled_flights"),
    ).withColumn(
        "cancel_rate", round_measure(F.col("cancelled_flights") / F.col("scheduled_flights"), 4)
    )


def delay_cause_breakdown(clean: DataFrame) -> DataFrame:
    """Minutes of delay per cause and carrier over clean flights with all five
    causes recorded, and the share due to late incoming aircraft."""
    with_causes = clean
    for c in CAUSE_COLUMNS:
        with_causes = with_causes.where(F.col(c).isNotNull())
    sums = with_causes.groupBy(F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights_with_cause"),
        F.sum("CarrierDelay").alias("carrier_minutes"),
        F.sum("WeatherDelay").alias("weather_minutes"),
        F.sum("NASDelay").alias("nas_minutes"),
        F.sum("SecurityDelay").alias("security_minutes"),
        F.sum("LateAircraftDelay").alias("late_aircraft_minutes"),
    )
    total = (F.col("carrier_minutes") + F.col("weather_minutes") + F.col("nas_minutes")
             + F.col("security_minutes") + F.col("late_aircraft_minutes"))
    share = F.when(total != 0, round_measure(F.col("late_aircraft_minutes") / total, 4))
    return sums.withColumn("late_aircraft_share", share)


def median_delay_by_airline(clean: DataFrame) -> DataFrame:
    """Exact median arrival delay per airline (mean of the two middle values for
    an even count).

    Spark's ``median`` keeps a value -> count map per group and merges partial
    maps, so its memory follows the number of distinct delays (whole minutes,
    a few thousand at most), not the number of flights.
    """
    return clean.groupBy(F.col("Airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.median("ArrDelay").cast("double").alias("median_delay"),
    )


def diversion_rate_by_airline(flights: DataFrame) -> DataFrame:
    """Flown (not cancelled) flights per carrier code, how many were diverted
    to another airport, and the share."""
    flown = flights.where((F.col("Cancelled") == 0) & F.col("Diverted").isNotNull())
    return flown.groupBy(F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flown_flights"),
        F.count(F.when(F.col("Diverted") == 1, 1)).alias("diverted_flights"),
    ).withColumn("diversion_rate",
                 round_measure(F.col("diverted_flights") / F.col("flown_flights"), 4))


def schedule_padding_by_route(clean: DataFrame) -> DataFrame:
    """How realistic the scheduled block time is, per directed route.

    Over clean flights with both elapsed times: the mean of actual minus
    scheduled elapsed minutes (negative = the schedule is padded), and how
    many flights left late but still arrived on time or early (the padding
    absorbed the departure delay)."""
    timed = clean.where(F.col("ActualElapsedTime").isNotNull() & ~F.isnan("ActualElapsedTime")
                        & F.col("CRSElapsedTime").isNotNull() & ~F.isnan("CRSElapsedTime"))
    return timed.groupBy(F.col("Origin").alias("origin_code"), F.col("Dest").alias("dest_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        round_measure(F.avg(F.col("ActualElapsedTime") - F.col("CRSElapsedTime")), 2)
        .alias("avg_block_overrun_minutes"),
        F.count(F.when((F.col("DepDelay") > 0) & (F.col("ArrDelay") <= 0), 1))
        .alias("late_departures_recovered"),
    )
