"""Column expressions shared by the operators."""

from tarmac.functions.measures import (
    avg_delay_minutes,
    delay_rate,
    delayed_flights,
    kpi_measures,
    round_measure,
    total_flights,
)
from tarmac.functions.dates import parse_flight_date
from tarmac.functions.labels import (
    FRENCH_DAY_NAMES,
    day_name,
    normalize_name,
    with_day_name,
    with_delay_pct,
)

__all__ = [
    "avg_delay_minutes",
    "delay_rate",
    "delayed_flights",
    "kpi_measures",
    "round_measure",
    "total_flights",
    "parse_flight_date",
    "FRENCH_DAY_NAMES",
    "day_name",
    "normalize_name",
    "with_day_name",
    "with_delay_pct",
]
