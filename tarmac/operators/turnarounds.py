"""What happens to aircraft and passengers between flights: taxi times, delay passed on
by late aircraft, and missed connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.functions.measures import round_measure
from tarmac.operators.deliveries import dedupe_flight_rows
from tarmac.session import fresh_dir

DAY = 24 * 60
#: Minutes between a flight's scheduled arrival and a connecting departure.
CONNECTION = (30, 180)


def minute_of_day(hhmm: Column) -> Column:
    """Minutes since midnight of a time written as hhmm."""
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def _usable(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def taxi_and_block_times(flights: DataFrame, runway_times: DataFrame) -> DataFrame:
    """Mean scheduled and actual gate-to-gate and taxi minutes per origin and departure hour.

    Of a leg's runway records the one recorded last counts.  Flights without a
    record, or with a time missing, count in everything but that taxi mean.  The
    runway feed is reduced to one row per leg before the join.
    """
    leg = ["tail_number", "flight_date", "crs_dep_time"]
    runway = runway_times.groupBy(*leg).agg(
        F.max_by(F.struct("wheels_off", "wheels_on"), "movement_id").alias("runway"))
    flown = flights.where((F.col("Cancelled") == 0) & _usable("CRSElapsedTime")
                          & _usable("ActualElapsedTime")).select(
        F.col("Origin").alias("airport_code"),
        F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour"),
        "CRSElapsedTime", "ActualElapsedTime", "DepTime", "ArrTime",
        F.col("TailNum").alias("tail_number"), F.col("CRSDepTime").alias("crs_dep_time"),
        F.date_format(parse_flight_date("Date"), "yyyy-MM-dd").alias("flight_date"))

    def between(start: str, end: str) -> Column:
        return F.pmod(minute_of_day(F.col(end)) - minute_of_day(F.col(start)), F.lit(DAY))

    return flown.join(runway, leg, "left").groupBy("airport_code", "dep_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        round_measure(F.avg("CRSElapsedTime"), 2).alias("avg_scheduled_block"),
        round_measure(F.avg("ActualElapsedTime"), 2).alias("avg_actual_block"),
        round_measure(F.avg(between("DepTime", "runway.wheels_off")), 2).alias("avg_taxi_out"),
        round_measure(F.avg(between("runway.wheels_on", "ArrTime")), 2).alias("avg_taxi_in"))


def knock_on_delay(flights: DataFrame) -> DataFrame:
    """Minutes of late-aircraft delay by the airport where each run of delay began.

    A leg that inherits delay is traced back to the aircraft's nearest earlier leg of
    the day that inherits none.  Delay without such a leg is kept in a row with no
    airport, so the minutes add up to all inherited minutes.  The window holds one
    aircraft's distinct legs of one day.
    """
    inherited = F.when(_usable("LateAircraftDelay"), F.col("LateAircraftDelay")).otherwise(0.0)
    order = ["CRSDepTime", "FlightNum", "Origin", "Dest", "inherited"]
    legs = flights.where((F.col("Cancelled") == 0) & ~F.col("TailNum").isin("", "UNKNOW")) \
        .select("TailNum", parse_flight_date("Date").alias("day"), inherited.alias("inherited"),
                *order[:-1]) \
        .where(F.col("day").isNotNull()).distinct()
    so_far = Window.partitionBy("TailNum", "day").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    root = F.last(F.when(F.col("inherited") <= 0, F.struct(*order)), ignorenulls=True).over(so_far)
    per_root = legs.withColumn("root", root).where("inherited > 0") \
        .groupBy("TailNum", "day", "root").agg(
            F.count(F.lit(1)).alias("legs"), F.sum("inherited").alias("minutes"))
    return per_root.groupBy(F.col("root.Origin").alias("airport_code")).agg(
        F.count("root").alias("root_flights"), F.sum("legs").alias("knock_on_legs"),
        F.sum("minutes").alias("knock_on_minutes"))


def missed_connections(flights: DataFrame) -> DataFrame:
    """Same-carrier connections per airport, and how many of them delays broke.

    Departures and arrivals meet by carrier, airport and three-hour slot, so a hub's
    flights are spread over the slots of the year.
    """
    least, most = CONNECTION
    flown = dedupe_flight_rows(flights).where(
        (F.col("Cancelled") == 0) & _usable("ArrDelay") & _usable("DepDelay"))
    day = F.unix_date(parse_flight_date("Date")) * DAY
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    timed = flown.select(
        "UniqueCarrier", "Origin", "Dest", "ArrDelay", "DepDelay",
        (day + minute_of_day(F.col("CRSDepTime"))).alias("departs"),
        (day + minute_of_day(F.col("CRSArrTime")) + overnight).alias("arrives")) \
        .where(F.col("departs").isNotNull())
    # Both sides of the join read these few columns, so the whole records are compared once.
    path = fresh_dir(flights.sparkSession, "timed-flights")
    timed.write.parquet(path)
    timed = flights.sparkSession.read.schema(timed.schema).parquet(path)
    slot = F.floor(F.col("arrives") / most)
    arrivals = timed.select(
        "UniqueCarrier", F.col("Dest").alias("airport_code"), F.col("Origin").alias("came_from"),
        "arrives", (F.col("arrives") + F.col("ArrDelay")).alias("arrived"),
        F.explode(F.array(slot, slot + 1)).alias("slot"))
    departures = timed.select(
        "UniqueCarrier", F.col("Origin").alias("airport_code"), F.col("Dest").alias("goes_to"),
        "departs", (F.col("departs") + F.col("DepDelay")).alias("departed"),
        F.floor(F.col("departs") / most).alias("slot"))
    pairs = arrivals.join(departures, ["UniqueCarrier", "airport_code", "slot"]).where(
        (F.col("departs") - F.col("arrives")).between(least, most)
        & (F.col("goes_to") != F.col("came_from")))
    return pairs.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("departed") - F.col("arrived") < least).alias("missed_connections")) \
        .withColumn("missed_rate",
                    round_measure(F.col("missed_connections") / F.col("connections"), 4))
