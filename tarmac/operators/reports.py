"""Dashboard reports over the stored KPI tables.

Each report is one lazy plan over a stored table: a projection, derived
columns and an explicit order.  Nothing is collected; an empty table gives an
empty result with the full schema.  Ties are broken by key in binary text
order so the order is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import FRENCH_DAY_NAMES, with_day_name, with_delay_pct

MEASURES = ["delay_rate", "avg_delay_minutes", "total_flights"]


def sort_by_delay_pct(df: DataFrame) -> DataFrame:
    """All airlines, highest severe-delay percentage first, ties by name."""
    return df.orderBy(F.desc("delay_pct"), F.asc("airline"))


def sort_by_avg_delay(df: DataFrame) -> DataFrame:
    """All airlines, highest (rounded) mean delay first, ties by name."""
    return df.orderBy(F.desc("avg_delay_minutes"), F.asc("airline"))


def sort_by_weekday(df: DataFrame) -> DataFrame:
    """Monday to Sunday by weekday number."""
    return df.orderBy(F.asc("day_of_week"))


def limit_airport_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` airport-date rows: airports ascending, dates descending as text.

    A preview, not a ranking.  Catalyst plans order + limit as a top-k
    (``TakeOrderedAndProject``): each task keeps ``n`` rows, so no full sort.
    """
    return df.orderBy(F.asc("airport_code"), F.desc("flight_date")).limit(n)


def airline_report(kpis: DataFrame, by: str | None = "delay_pct") -> DataFrame:
    """Stored airline KPIs plus ``delay_pct``, sorted by percentage or by mean delay."""
    report = with_delay_pct(kpis.select("airline", *MEASURES))
    if by == "delay_pct":
        return sort_by_delay_pct(report)
    if by == "avg_delay_minutes":
        return sort_by_avg_delay(report)
    if by is None:
        return report
    raise ValueError(f"unknown sort column {by!r}")


def weekday_report(kpis: DataFrame, names: list[str] = FRENCH_DAY_NAMES) -> DataFrame:
    """Stored weekday KPIs with a day name and ``delay_pct``, in week order.
    Days without flights are not filled in; unknown day numbers keep a NULL name."""
    report = with_delay_pct(with_day_name(kpis.select("day_of_week", *MEASURES), names))
    return sort_by_weekday(report.select("day_of_week", "day_name", *MEASURES, "delay_pct"))


def airport_report(kpis: DataFrame, n: int = 100) -> DataFrame:
    """A preview of at most ``n`` stored airport-date rows with ``delay_pct``."""
    picked = limit_airport_rows(kpis.select("airport_code", "flight_date", *MEASURES), n)
    return with_delay_pct(picked)
