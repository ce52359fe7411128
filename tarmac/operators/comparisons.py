"""Comparisons that put figures into perspective: carriers with their peers, months with the
month before, the flight feed with the runway feed, and causes of delay with chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import parse_flight_date
from tarmac.operators.clean import SEVERE_THRESHOLD_MINUTES, clean_flights
from tarmac.operators.turnarounds import DAY, minute_of_day

CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
TRAITS = ["carrier_code", "airport_code", "dep_hour", "main_cause"]


def airline_delays_against_peers(flights: DataFrame) -> DataFrame:
    """Each carrier's severe-delay rate beside that of other carriers at the same airports on
    the same days, weighted by where and when the carrier flew.

    Flights without peers are left out.  The window runs over one row for each
    carrier of an airport-day."""
    clean = clean_flights(flights.select("UniqueCarrier", "Origin", "Date", "ArrDelay", "Cancelled"))
    own = clean.groupBy(F.col("UniqueCarrier").alias("carrier_code"), "Origin", parse_flight_date("Date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("IS_SEVERE_DELAY").alias("late")).where("day IS NOT NULL")
    all_carriers = Window.partitionBy("Origin", "day")
    peers = own.select("carrier_code", "n", "late", (F.sum("n").over(all_carriers) - F.col("n")).alias("peer_n"),
                       (F.sum("late").over(all_carriers) - F.col("late")).alias("peer_late"))
    return peers.where("peer_n > 0").groupBy("carrier_code").agg(
        F.sum("n").alias("compared_flights"), (F.sum("late") / F.sum("n")).alias("delay_rate"),
        (F.sum(F.col("n") * F.col("peer_late") / F.col("peer_n")) / F.sum("n")).alias("peer_delay_rate"))


def monthly_feed_drift(flights: DataFrame) -> DataFrame:
    """How far each numeric column moved from one month to the next.

    ``drift`` is the greatest difference between the shares of values up to any number (the
    Kolmogorov-Smirnov distance), ``missing_share`` the part that is NULL or NaN.  Flights are
    counted by value first, so the window sorts a month's distinct values, not its flights."""
    numeric = [f.name for f in flights.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.DoubleType))]
    month = F.trunc(parse_flight_date("Date"), "month").alias("month")
    values = flights.select(month, *(F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in numeric)) \
        .where("month IS NOT NULL").unpivot("month", numeric, "column_name", "value") \
        .groupBy("month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    this, last = (F.struct(F.add_months("month", ahead).alias("month"), *(
        F.when(F.lit(own == ahead), F.col("n")).otherwise(0).alias(name)
        for own, name in ((0, "now"), (1, "before")))) for ahead in (0, 1))
    both = values.select("column_name", "value", F.inline(F.array(this, last))) \
        .groupBy("month", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    column = Window.partitionBy("month", "column_name")
    up_to = column.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(name: str) -> Column:
        there = F.when(F.col("value").isNotNull(), F.col(name))
        return F.sum(there).over(up_to) / F.nullif(F.sum(there).over(column), F.lit(0))

    return both.withColumn("apart", F.abs(share("now") - share("before"))).groupBy("month", "column_name").agg(
        F.sum("now").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0)).alias("missing"),
        F.max("apart").alias("drift")).where("rows > 0").select(
        F.date_format("month", "yyyy-MM").alias("flight_month"), "column_name",
        (F.col("missing") / F.col("rows")).alias("missing_share"), "drift")


def audit_against_runway(flights: DataFrame, runway_times: DataFrame) -> DataFrame:
    """``tail_number, flight_date, crs_dep_time, finding`` of the legs on which the feeds disagree.

    Of a leg's runway records the one recorded last counts.  Both feeds are reduced to
    distinct rows before they meet."""
    leg = ["tail_number", "flight_date", "crs_dep_time"]
    records = runway_times.groupBy(*leg).agg(
        F.max_by(F.struct("wheels_off", "wheels_on"), "movement_id").alias("record"))
    rows = flights.where(F.col("TailNum").isNotNull() & ~F.col("TailNum").isin("", "UNKNOW")).select(
        F.col("TailNum").alias("tail_number"), F.col("CRSDepTime").alias("crs_dep_time"),
        F.date_format(parse_flight_date("Date"), "yyyy-MM-dd").alias("flight_date"),
        F.struct("Cancelled", "DepTime", "ArrTime").alias("flight")).where("flight_date IS NOT NULL").distinct()

    def too_early(first: str, second: str) -> Column:
        gap = F.pmod(minute_of_day(F.col(second)) - minute_of_day(F.col(first)), F.lit(DAY))
        return F.coalesce(gap.between(1, DAY // 2 - 1), F.lit(False))

    flown = F.coalesce(F.col("flight.Cancelled") == 0, F.lit(False))
    conflict = flown & (too_early("record.wheels_off", "flight.DepTime")
                        | too_early("flight.ArrTime", "record.wheels_on"))
    legs = rows.join(records, leg, "full").groupBy(*leg).agg(
        F.bool_or(F.col("record").isNotNull()).alias("record"), F.bool_or(F.col("flight").isNotNull()).alias("flight"),
        F.bool_or(flown).alias("flown"), F.bool_or(conflict).alias("conflict"),
        F.bool_or(F.coalesce(F.col("flight.Cancelled") == 1, F.lit(False))).alias("cancelled"))
    finding = F.when(~F.col("record") & F.col("flown"), "no_record") \
        .when(F.col("record") & ~F.col("flight"), "no_flight") \
        .when(F.col("record") & ~F.col("flown") & F.col("cancelled"), "cancelled_but_moved") \
        .when(F.col("record") & F.col("conflict"), "time_conflict")
    return legs.select(*leg, finding.alias("finding")).where("finding IS NOT NULL")


def severe_traits(flights: DataFrame) -> DataFrame:
    """The four ``TRAITS`` of every severely late flight."""
    late = clean_flights(flights.select("UniqueCarrier", "Origin", "CRSDepTime", "ArrDelay", "Cancelled", *CAUSES)) \
        .where(F.col("ArrDelay") > SEVERE_THRESHOLD_MINUTES)
    minutes = [F.coalesce(F.nanvl(cause, F.lit(0.0)), F.lit(0.0)) for cause in CAUSES]
    most = F.greatest(*minutes)
    first = F.coalesce(*(F.when(value == most, name) for name, value in zip(CAUSES, minutes)))
    return late.select(F.col("UniqueCarrier").alias("carrier_code"), F.col("Origin").alias("airport_code"),
                       F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour"),
                       F.when(most > 0, first).alias("main_cause"))


def delay_patterns(flights: DataFrame, least_percent: int = 1) -> DataFrame:
    """Combinations of traits that at least ``least_percent`` per cent of severe delays show.

    ``lift`` compares a combination's share with the product of its traits' own shares: above 1,
    they come together more often than chance.  Equal flights are counted before they are
    added up for each of the 15 ways to combine traits."""
    counted = severe_traits(flights).groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    shown = counted.cube(*TRAITS).agg(F.sum("n").alias("flights"), *(
        F.grouping(trait).alias(f"open_{trait}") for trait in TRAITS))
    opened = [F.col(f"open_{trait}") for trait in TRAITS]
    # A flight without a main cause shows no pattern that names one.
    named = reduce(Column.__and__, (F.col(trait).isNotNull() | (gap == 1) for trait, gap in zip(TRAITS, opened)))
    total = F.max(F.when(sum(opened) == len(TRAITS), F.col("flights"))).over(Window.partitionBy())
    listed = shown.where(named).withColumn("total", total) \
        .where((F.col("flights") * 100 >= F.col("total") * least_percent) & (sum(opened) < len(TRAITS))) \
        .withColumn("support", F.col("flights") / F.col("total"))
    chance = F.lit(1.0)
    found = listed
    for trait in TRAITS:
        # At most 100 / least_percent values of a trait are that common.
        alone = listed.where((sum(opened) == len(TRAITS) - 1) & (F.col(f"open_{trait}") == 0)) \
            .select(F.col(trait).alias("value"), F.col("support").alias(f"alone_{trait}"))
        found = found.join(F.broadcast(alone), F.col(trait) == F.col("value"), "left").drop("value")
        chance = chance * F.coalesce(f"alone_{trait}", F.lit(1.0))
    return found.select(*TRAITS, "flights", "support", (F.col("support") / chance).alias("lift"))
