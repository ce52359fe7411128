"""Aircraft on the ground: how many stand at an airport at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.operators.connections import airport_code, known
from tarmac.operators.turnarounds import DAY, minute_of_day


def ground_stays(flights: DataFrame) -> DataFrame:
    """``airport_code, since, until``: from when to before when an aircraft stands somewhere.

    Times are minutes since 1970-01-01.  A stay lasts from a leg's arrival to the aircraft's next
    departure; it counts only if that leaves from the same airport, and later."""
    midnight = F.datediff(parse_flight_date("Date"), F.lit("1970-01-01").cast("date")).cast("long") * DAY
    leaves, arrives = (midnight + minute_of_day(F.col(name)) for name in ("CRSDepTime", "CRSArrTime"))
    arrives = arrives + F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    legs = flights.where(
        (F.col("Cancelled") == 0) & known("DepDelay") & known("ArrDelay")
        & F.col("TailNum").isNotNull() & ~F.col("TailNum").isin("", "UNKNOW")).select(
        "TailNum", airport_code("Origin").alias("origin"), airport_code("Dest").alias("dest"),
        (leaves + F.col("DepDelay")).cast("long").alias("leaves"),
        (arrives + F.col("ArrDelay")).cast("long").alias("arrives")).where("leaves IS NOT NULL").distinct()
    in_order = Window.partitionBy("TailNum").orderBy("leaves", "arrives", "origin", "dest")
    onward = F.lead(F.struct("origin", "leaves")).over(in_order)
    return legs.withColumn("onward", onward) \
        .where((F.col("onward.origin") == F.col("dest")) & (F.col("onward.leaves") > F.col("arrives"))) \
        .select(F.col("dest").alias("airport_code"), F.col("arrives").alias("since"),
                F.col("onward.leaves").alias("until"))


def peak_aircraft_on_ground(flights: DataFrame) -> DataFrame:
    """The most aircraft that stand at an airport at once on each day, and since which minute.

    Arrivals and departures are added up by minute first, so a running sum never covers more
    than one airport-day's 1440 minutes, at a hub too."""
    day = F.floor(F.col("since") / DAY)
    days = F.sequence(day, F.floor((F.col("until") - 1) / DAY))
    stays = ground_stays(flights).withColumn("day", F.explode(days))
    start = F.col("day") * DAY
    changes = F.array_compact(F.array(
        F.struct(F.greatest("since", start).alias("minute"), F.lit(1).alias("change")),
        F.when(F.col("until") < start + DAY, F.struct(F.col("until").alias("minute"), F.lit(-1).alias("change")))))
    by_minute = stays.select("airport_code", "day", F.inline(changes)) \
        .groupBy("airport_code", "day", "minute").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("airport_code", "day").orderBy("minute")
    peak = by_minute.withColumn("standing", F.sum("change").over(so_far)).groupBy("airport_code", "day") \
        .agg(F.max(F.struct("standing", (-F.col("minute")).alias("before"))).alias("peak"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return peak.select("airport_code", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
                       F.col("peak.standing").cast("int").alias("peak_aircraft"),
                       F.timestamp_add("MINUTE", -F.col("peak.before"), epoch).alias("peak_at"))
