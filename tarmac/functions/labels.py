"""Report labels: percentages, French weekday names and carrier-name matching."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dashboard weekday labels, 1 = Monday ... 7 = Sunday.
FRENCH_DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]


def day_name(day: Column | str = "day_of_week", names: list[str] = FRENCH_DAY_NAMES) -> Column:
    """Label of a weekday number; any other value, NULL included, gives NULL."""
    d = F.col(day) if isinstance(day, str) else day
    lookup = F.create_map(*[x for i, n in enumerate(names, start=1) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(lookup, d)


def with_day_name(df: DataFrame, names: list[str] = FRENCH_DAY_NAMES) -> DataFrame:
    """Add ``day_name`` next to ``day_of_week``."""
    return df.withColumn("day_name", day_name("day_of_week", names))


def with_delay_pct(df: DataFrame) -> DataFrame:
    """Add ``delay_pct``: the stored (already rounded) rate times 100, not rounded again."""
    return df.withColumn("delay_pct", F.col("delay_rate") * F.lit(100.0))


_SPACES = re.compile(r"\s+")


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).strip()).casefold()


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Matching form of a name: Unicode NFC, trimmed, inner runs of white space as
    one space, case-folded.  Apply it to distinct names (after a grouping), not
    to every flight row: the distinct set is small and stays small.
    """
    return names.map(_normal_form)
