"""Flight date parsing.

The feed writes dates as ``dd-mm-yyyy`` and, in some files, ``yyyy-mm-dd``.
A text parses only when it has exactly one of these shapes and names a real
calendar day; anything else (surrounding spaces, 31-02-2024, other formats)
gives NULL rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
YEAR_FIRST = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_flight_date(col: Column | str = "Date") -> Column:
    """Calendar date of a feed date text, or NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.rlike(DAY_FIRST), F.try_to_date(c, "dd-MM-yyyy"))
        .when(c.rlike(YEAR_FIRST), F.try_to_date(c, "yyyy-MM-dd"))
    )


def is_day_first_date(col: Column | str = "Date") -> Column:
    """True when the text is a valid ``dd-mm-yyyy`` date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(DAY_FIRST) & F.try_to_date(c, "dd-MM-yyyy").isNotNull(),
                      F.lit(False))
