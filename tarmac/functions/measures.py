"""The four delay measures every KPI table carries.

They are aggregate expressions over clean flights carrying the 0/1 column
``IS_SEVERE_DELAY``; count and sum are shared between measures, so Catalyst
computes each once and the aggregation runs partial-then-final (map-side
combine) whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERE_FLAG = "IS_SEVERE_DELAY"
DELAY = "ArrDelay"


def round_measure(col: Column | str, scale: int) -> Column:
    """Round half away from zero, as Spark's ``round`` does (not banker's rounding)."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def total_flights() -> Column:
    """Clean flights in the group, repeated records included."""
    return F.count(F.lit(1)).alias("total_flights")


def delayed_flights(flag: str = SEVERE_FLAG) -> Column:
    """Flights that arrived severely late (the flag is 1)."""
    return F.sum(F.col(flag)).cast("bigint").alias("delayed_flights")


def avg_delay_minutes(delay: str = DELAY) -> Column:
    """Mean arrival delay over all clean flights, early ones included, to 2 decimals."""
    return round_measure(F.avg(F.col(delay)), 2).alias("avg_delay_minutes")


def delay_rate(flag: str = SEVERE_FLAG) -> Column:
    """Severely late flights over all clean flights, to 4 decimals."""
    return round_measure(F.sum(F.col(flag)) / F.count(F.lit(1)), 4).alias("delay_rate")


def kpi_measures(delay: str = DELAY, flag: str = SEVERE_FLAG) -> list[Column]:
    """The four measures in table order."""
    return [total_flights(), delayed_flights(flag), avg_delay_minutes(delay), delay_rate(flag)]
