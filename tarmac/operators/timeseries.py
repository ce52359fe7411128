"""Daily and monthly views on parsed flight dates.

The feed is first reduced to one row per (airport, day) or (carrier, month)
by a hash aggregation with map-side partial sums; windows then run over
those daily or monthly rows.  A window partition holds one airport's days
(or one month's carriers), which is bounded by the calendar, not by traffic,
so a hub airport costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.functions.measures import round_measure


def airport_days(clean: DataFrame) -> DataFrame:
    """Per (Origin as read, parsed date): flights, severe delays and summed delay.
    Clean flights whose date text does not parse are left out."""
    dated = clean.select("Origin", "ArrDelay", "IS_SEVERE_DELAY",
                         parse_flight_date("Date").alias("flight_date"))
    return dated.where(F.col("flight_date").isNotNull()).groupBy(
        F.col("Origin").alias("airport_code"), "flight_date").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("IS_SEVERE_DELAY").cast("bigint").alias("delayed_flights"),
        F.sum("ArrDelay").alias("delay_minutes"),
    )


def airport_daily_trend(clean: DataFrame, days: int = 7) -> DataFrame:
    """Each airport-day with its severe-delay rate over the ``days`` calendar
    days ending that day (days without flights add nothing)."""
    daily = airport_days(clean).withColumn("_day", F.unix_date("flight_date"))
    trailing = Window.partitionBy("airport_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airport_code", "flight_date", "total_flights", "delayed_flights",
        round_measure(F.sum("delayed_flights").over(trailing)
                      / F.sum("total_flights").over(trailing), 4).alias("delay_rate_7d"),
    )


def airport_day_anomalies(clean: DataFrame, min_flights: int = 10, lookback_days: int = 28,
                          min_baseline_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Airport-days whose mean delay is ``threshold`` sample standard deviations
    or more away from the mean of the same airport's qualifying days in the
    previous ``lookback_days`` days (at least ``min_baseline_days`` of them)."""
    daily = airport_days(clean).where(F.col("total_flights") >= min_flights).select(
        "airport_code", "flight_date", "total_flights",
        (F.col("delay_minutes") / F.col("total_flights")).alias("avg_delay"),
        F.unix_date("flight_date").alias("_day"))
    before = Window.partitionBy("airport_code").orderBy("_day").rangeBetween(-lookback_days, -1)
    scored = daily.select(
        "airport_code", "flight_date", "total_flights", "avg_delay",
        F.count("avg_delay").over(before).alias("_n"),
        F.avg("avg_delay").over(before).alias("baseline_mean"),
        F.stddev_samp("avg_delay").over(before).alias("baseline_std"),
    ).where((F.col("_n") >= min_baseline_days) & (F.col("baseline_std") > 0))
    z = (F.col("avg_delay") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.select("airport_code", "flight_date", "total_flights", "avg_delay",
                         "baseline_mean", "baseline_std", z.alias("z_score")) \
        .where(F.abs(F.col("z_score")) >= threshold)


def top_delayed_airports_per_day(clean: DataFrame, k: int = 5, min_flights: int = 20) -> DataFrame:
    """Per day, the ``k`` airports with the highest severe-delay rate among those
    with at least ``min_flights`` flights (ties: more flights, then code)."""
    daily = airport_days(clean).where(F.col("total_flights") >= min_flights) \
        .withColumn("_rate", F.col("delayed_flights") / F.col("total_flights"))
    by_day = Window.partitionBy("flight_date").orderBy(
        F.desc("_rate"), F.desc("total_flights"), F.asc("airport_code"))
    ranked = daily.withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= k)
    return ranked.select("flight_date", F.col("rank").cast("int"), "airport_code",
                         "total_flights", round_measure("_rate", 4).alias("delay_rate"))


def worst_airport_days(clean: DataFrame, k: int = 20, min_flights: int = 20) -> DataFrame:
    """The ``k`` airport-days with the highest mean delay among those with at
    least ``min_flights`` flights.  Order + limit runs as a top-k in every task
    (``TakeOrderedAndProject``); only ``k`` rows are ranked at the end."""
    daily = airport_days(clean).where(F.col("total_flights") >= min_flights) \
        .withColumn("_mean", F.col("delay_minutes") / F.col("total_flights"))
    order = [F.desc("_mean"), F.desc("total_flights"), F.asc("airport_code"), F.asc("flight_date")]
    top = daily.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "airport_code", "flight_date",
                         "total_flights", round_measure("_mean", 2).alias("avg_delay_minutes"))


def carrier_months(clean: DataFrame) -> DataFrame:
    """Per (parsed month, carrier code): flights, severe delays, summed delay."""
    dated = clean.select("UniqueCarrier", "ArrDelay", "IS_SEVERE_DELAY",
                         parse_flight_date("Date").alias("_d")).where(F.col("_d").isNotNull())
    return dated.groupBy(F.trunc("_d", "month").alias("_month"),
                         F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("IS_SEVERE_DELAY").cast("bigint").alias("delayed_flights"),
        F.sum("ArrDelay").alias("delay_minutes"),
    )


def _previous_month_value(monthly: DataFrame, value: str) -> DataFrame:
    """Add ``_prev``: the carrier's ``value`` in the previous calendar month, or NULL."""
    by_carrier = Window.partitionBy("carrier_code").orderBy("_month")
    prev_month = F.lag("_month").over(by_carrier)
    prev_value = F.lag(value).over(by_carrier)
    return monthly.withColumn(
        "_prev", F.when(prev_month == F.add_months("_month", -1), prev_value))


def airline_kpi_month_over_month(clean: DataFrame) -> DataFrame:
    """Monthly carrier KPIs and the change in (rounded) severe-delay rate since
    the previous calendar month."""
    monthly = carrier_months(clean).select(
        "_month", "carrier_code", "total_flights",
        round_measure(F.col("delay_minutes") / F.col("total_flights"), 2).alias("avg_delay_minutes"),
        round_measure(F.col("delayed_flights") / F.col("total_flights"), 4).alias("delay_rate"))
    with_prev = _previous_month_value(monthly, "delay_rate")
    return with_prev.select(
        F.date_format("_month", "yyyy-MM").alias("flight_month"), "carrier_code",
        "total_flights", "avg_delay_minutes", "delay_rate",
        round_measure(F.col("delay_rate") - F.col("_prev"), 4).alias("rate_change"))


def airline_rank_by_month(clean: DataFrame) -> DataFrame:
    """Carriers ranked each month by unrounded severe-delay rate (ties share a
    rank) and the rank change since the previous calendar month."""
    monthly = carrier_months(clean).withColumn(
        "_rate", F.col("delayed_flights") / F.col("total_flights"))
    by_month = Window.partitionBy("_month").orderBy(F.desc("_rate"))
    ranked = monthly.withColumn("rank", F.rank().over(by_month).cast("int"))
    with_prev = _previous_month_value(ranked, "rank")
    return with_prev.select(
        F.date_format("_month", "yyyy-MM").alias("flight_month"), "carrier_code",
        round_measure("_rate", 4).alias("delay_rate"), "rank",
        (F.col("_prev") - F.col("rank")).cast("int").alias("rank_change"))


ON_TIME_MINUTES = 15


def on_time_performance_by_carrier_month(clean: DataFrame,
                                         on_time_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """The usual on-time measure per carrier code and month: the share of clean
    flights arriving less than ``on_time_minutes`` late (early ones included),
    on parsed dates; flights whose date does not parse are left out."""
    dated = clean.select("UniqueCarrier", "ArrDelay", parse_flight_date("Date").alias("_d")) \
        .where(F.col("_d").isNotNull())
    monthly = dated.groupBy(F.date_format("_d", "yyyy-MM").alias("flight_month"),
                            F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("ArrDelay") < on_time_minutes, 1)).alias("on_time_flights"))
    return monthly.withColumn(
        "on_time_rate", round_measure(F.col("on_time_flights") / F.col("flights"), 4))
