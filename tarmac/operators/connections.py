"""How early a traveller can reach each airport, changing planes on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.operators.components import reliable_checkpoint
from tarmac.operators.turnarounds import DAY, minute_of_day

#: Minutes between an arrival and the next departure that a traveller can catch.
CHANGE_MINUTES = 30

#: Improved arrival times that are sent to every executor; each takes about 100 bytes.
MAX_BROADCAST_CHANGES = 500_000


def airport_code(name: str) -> Column:
    """An airport code of the feed without surrounding spaces and in upper case."""
    return F.upper(F.trim(name))


def known(name: str) -> Column:
    """Whether a number of the feed is there and not NaN."""
    return F.col(name).isNotNull() & ~F.isnan(name)


def timed_legs(flights: DataFrame) -> DataFrame:
    """``flight_date, flown, origin, dest, leaves, arrives`` of every flight with a real date.

    Times are minutes after midnight of the flight's date.  Each flight is there as
    scheduled and, unless it was cancelled or a delay is unknown, as ``flown``."""
    leaves, arrives = (minute_of_day(F.col(name)) for name in ("CRSDepTime", "CRSArrTime"))
    arrives = arrives + F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    flown = (F.col("Cancelled") == 0) & known("DepDelay") & known("ArrDelay")
    times = F.array_compact(F.array(
        F.struct(F.lit(False).alias("flown"), leaves.cast("double").alias("leaves"),
                 arrives.cast("double").alias("arrives")),
        F.when(flown, F.struct(F.lit(True).alias("flown"), (leaves + F.col("DepDelay")).alias("leaves"),
                               (arrives + F.col("ArrDelay")).alias("arrives")))))
    return flights.select(
        parse_flight_date("Date").alias("flight_date"), airport_code("Origin").alias("origin"),
        airport_code("Dest").alias("dest"), F.inline(times)).where("flight_date IS NOT NULL")


def earliest_arrivals(legs: DataFrame, hub: str) -> DataFrame:
    """``flight_date, flown, dest, arrives``: when each airport can first be reached from ``hub``.

    Every step takes the flights that leave the airports whose time has just improved, and
    keeps the earlier of old and new times.  So the number of steps follows the number of
    changes on the way.  The improved times are one row for each date and airport at most; up to
    ``MAX_BROADCAST_CHANGES`` of them are sent to the flights, which then need no shuffle and no
    sort, however many there are.  More are joined by a shuffle, where a busy airport's flights
    spread over its dates."""
    key = ["flight_date", "flown", "dest"]
    legs = reliable_checkpoint(legs.where(F.col("dest") != hub))

    def earliest(arrivals: DataFrame) -> DataFrame:
        return reliable_checkpoint(arrivals.groupBy(*key).agg(
            F.min("arrives").alias("arrives"), F.min("before").alias("before"))
            .withColumn("improved", F.expr("before IS NULL OR arrives < before")))

    new = [*key, "arrives", F.lit(None).cast("double").alias("before")]
    best = earliest(legs.where(F.col("origin") == hub).select(*new))
    onward = legs.where(F.col("origin") != hub)
    while count := best.where("improved").count():
        changes = best.where("improved").select(
            "flight_date", "flown", F.col("dest").alias("origin"), F.col("arrives").alias("there"))
        if count <= MAX_BROADCAST_CHANGES:
            changes = F.broadcast(changes)
        caught = onward.join(changes, ["flight_date", "flown", "origin"]) \
            .where(F.col("leaves") >= F.col("there") + CHANGE_MINUTES)
        best = earliest(best.select(*key, "arrives", F.col("arrives").alias("before"))
                        .union(caught.select(*new)))
    return best.select(*key, "arrives")


def earliest_arrivals_from_hub(flights: DataFrame) -> DataFrame:
    """Earliest arrival at each airport from the one with the most flights, by date.

    ``scheduled_arrival`` goes by the timetable, ``actual_arrival`` by flights as flown; a time
    that isn't reached is NULL.  Each date stands alone.  Without flights there are no rows."""
    hub = flights.groupBy(airport_code("Origin").alias("code")).count().where("code IS NOT NULL") \
        .orderBy(F.desc("count"), "code").first()
    best = earliest_arrivals(timed_legs(flights), hub["code"] if hub else "")
    arrival = F.timestamp_add("SECOND", F.round(F.col("arrives") * 60).cast("long"),
                              F.col("flight_date").cast("timestamp_ntz"))
    return best.groupBy("flight_date", F.col("dest").alias("airport_code")).agg(
        F.min(F.when(~F.col("flown"), arrival)).alias("scheduled_arrival"),
        F.min(F.when(F.col("flown"), arrival)).alias("actual_arrival"))
