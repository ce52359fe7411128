"""Delay KPI aggregations.

Every grouping takes clean, flagged flights (see ``clean_flights``) and returns
its renamed keys followed by ``total_flights, delayed_flights,
avg_delay_minutes, delay_rate``.  A group without a clean flight has no row,
so the rate never divides by zero.  Keys are grouped as read: case, spaces,
Unicode form and date formats are not unified, and a NULL key forms its own
group.

Each grouping is a single hash aggregation: partial aggregation in every scan
task, one shuffle of (key, count, sum, sum) partials, final aggregation.  The
partial step absorbs hot keys (a hub airport, a dominant carrier) before the
shuffle, so no task receives more than one partial row per key per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.functions.measures import kpi_measures


def group_kpis(df: DataFrame, keys: dict[str, Column | str]) -> DataFrame:
    """The four measures per group; ``keys`` maps output name -> column."""
    cols = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in keys.items()]
    return df.groupBy(*cols).agg(*kpi_measures())


def delays_by_airport(df: DataFrame) -> DataFrame:
    """Measures per origin airport and flight date (the date text as read)."""
    return group_kpis(df, {"airport_code": "Origin", "flight_date": "Date"})


def delays_by_airline(df: DataFrame) -> DataFrame:
    """Measures per airline name as spelled in the feed."""
    return group_kpis(df, {"airline": "Airline"})


def delays_by_weekday(df: DataFrame) -> DataFrame:
    """Measures per weekday number (1 = Monday)."""
    return group_kpis(df, {"day_of_week": "DayOfWeek"})


def delays_by_route(df: DataFrame) -> DataFrame:
    """Measures per directed origin -> destination route."""
    return group_kpis(df, {"origin_code": "Origin", "dest_code": "Dest"})


def delays_by_airline_weekday(df: DataFrame) -> DataFrame:
    """Measures per airline and weekday."""
    return group_kpis(df, {"airline": "Airline", "day_of_week": "DayOfWeek"})


def delays_by_month_airline(df: DataFrame) -> DataFrame:
    """Measures per calendar month (``yyyy-mm`` of the parsed date) and carrier code.
    Flights whose date text does not parse are left out."""
    dated = df.withColumn("_date", parse_flight_date("Date")).where(F.col("_date").isNotNull())
    return group_kpis(
        dated,
        {"flight_month": F.date_format("_date", "yyyy-MM"), "carrier_code": "UniqueCarrier"},
    )


def departure_hour_delay_profile(df: DataFrame) -> DataFrame:
    """Measures per scheduled departure hour (``CRSDepTime`` is hhmm)."""
    return group_kpis(df, {"dep_hour": (F.col("CRSDepTime") / 100).cast("int")})


def route_kpis_by_distance_band(df: DataFrame) -> DataFrame:
    """Measures per distance band and carrier code: short routes are below 500 miles,
    medium ones below 1500."""
    band = F.when(F.col("Distance") < 500, "short").when(F.col("Distance") < 1500, "medium") \
        .otherwise("long")
    return group_kpis(df, {"distance_band": band, "carrier_code": "UniqueCarrier"})


def delay_kpi_rollup(df: DataFrame) -> DataFrame:
    """Measures at four levels in one pass: (airline, weekday), airline, weekday, all.

    Uses grouping sets, so the input is scanned and shuffled once for all four
    levels; ``level`` tells a rolled-up NULL key from a NULL value in the data.
    """
    grouped = (
        df.groupingSets(
            [["Airline", "DayOfWeek"], ["Airline"], ["DayOfWeek"], []],
            "Airline",
            "DayOfWeek",
        )
        .agg(F.grouping_id().alias("_gid"), *kpi_measures())
    )
    level = (
        F.when(F.col("_gid") == 0, "airline_weekday")
        .when(F.col("_gid") == 1, "airline")
        .when(F.col("_gid") == 2, "weekday")
        .otherwise("all")
    )
    return grouped.select(
        level.alias("level"),
        F.col("Airline").alias("airline"),
        F.col("DayOfWeek").alias("day_of_week"),
        "total_flights",
        "delayed_flights",
        "avg_delay_minutes",
        "delay_rate",
    )


def three_kpi_tables_in_one_pass(df: DataFrame) -> DataFrame:
    """The airport, airline and weekday groupings from one scan and one shuffle.

    Returns ``table_name`` and the union of the three key sets
    (``airport_code, flight_date, airline, day_of_week``; keys of other
    tables are NULL) followed by the four measures.  Split it with
    ``split_kpi_tables``.
    """
    grouped = df.groupingSets(
        [["Origin", "Date"], ["Airline"], ["DayOfWeek"]], "Origin", "Date", "Airline", "DayOfWeek"
    ).agg(F.grouping_id().alias("_gid"), *kpi_measures())
    # grouping_id bits, most significant first: Origin, Date, Airline, DayOfWeek.
    name = (
        F.when(F.col("_gid") == 0b0011, "delays_by_airport")
        .when(F.col("_gid") == 0b1101, "delays_by_airline")
        .when(F.col("_gid") == 0b1110, "delays_by_weekday")
    )
    return grouped.select(
        name.alias("table_name"),
        F.col("Origin").alias("airport_code"),
        F.col("Date").cast("string").alias("flight_date"),
        F.col("Airline").alias("airline"),
        F.col("DayOfWeek").cast("int").alias("day_of_week"),
        "total_flights",
        "delayed_flights",
        "avg_delay_minutes",
        "delay_rate",
    )


_TABLE_KEYS = {
    "delays_by_airport": ["airport_code", "flight_date"],
    "delays_by_airline": ["airline"],
    "delays_by_weekday": ["day_of_week"],
}


def split_kpi_tables(combined: DataFrame) -> dict[str, DataFrame]:
    """The three KPI DataFrames from ``three_kpi_tables_in_one_pass`` output."""
    measures = ["total_flights", "delayed_flights", "avg_delay_minutes", "delay_rate"]
    return {
        name: combined.where(F.col("table_name") == name).select(*keys, *measures)
        for name, keys in _TABLE_KEYS.items()
    }
