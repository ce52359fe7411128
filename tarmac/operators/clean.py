"""The shared cleaning step and the key renames of the KPI tables.

A clean flight is one that was not cancelled (``Cancelled = 0``; a NULL flag
drops the row) and has a usable arrival delay (not NULL, not NaN).  Every
clean flight gets ``IS_SEVERE_DELAY``: 1 when it arrived more than
``threshold`` minutes late, else 0.  Repeated records are kept and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEVERE_THRESHOLD_MINUTES = 60

KEY_RENAMES = {
    "Origin": "airport_code",
    "Date": "flight_date",
    "Airline": "airline",
    "DayOfWeek": "day_of_week",
}


def _as_double(df: DataFrame, name: str) -> Column:
    """The column as a double; text (from an inferred CSV) is parsed, bad text is NULL."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.NumericType):
        return col.cast("double")
    return F.expr(f"try_cast(`{name}` AS DOUBLE)")


def _not_cancelled(df: DataFrame, cancelled: str) -> Column:
    """``Cancelled = 0``; NULL (and unparseable text) is not true, so the row is
    dropped.  On a numeric column the comparison is left as it is, so the
    Parquet scan receives it as a pushed filter."""
    if isinstance(df.schema[cancelled].dataType, T.NumericType):
        return F.col(cancelled) == F.lit(0)
    return _as_double(df, cancelled) == F.lit(0.0)


def _usable_delay(df: DataFrame, delay: str) -> Column:
    if isinstance(df.schema[delay].dataType, T.NumericType):
        d = F.col(delay)
        return d.isNotNull() & ~F.isnan(d.cast("double"))
    d = _as_double(df, delay)
    return d.isNotNull() & ~F.isnan(d)


def drop_cancelled(df: DataFrame, cancelled: str = "Cancelled") -> DataFrame:
    """Keep flights flagged as not cancelled; a NULL flag is dropped too."""
    return df.where(_not_cancelled(df, cancelled))


def drop_unknown_delay(df: DataFrame, delay: str = "ArrDelay") -> DataFrame:
    """Keep flights with an arrival delay, zero and negative ones included; NULL,
    NaN and unparseable text are dropped."""
    return df.where(_usable_delay(df, delay))


def flag_severe_delay(df: DataFrame, threshold: float = SEVERE_THRESHOLD_MINUTES,
                      delay: str = "ArrDelay") -> DataFrame:
    """Add int ``IS_SEVERE_DELAY``: 1 when the delay is strictly above ``threshold``."""
    flag = F.when(_as_double(df, delay) > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("IS_SEVERE_DELAY", flag.cast("int"))


def clean_flights(df: DataFrame, threshold: float = SEVERE_THRESHOLD_MINUTES,
                  cancelled: str = "Cancelled", delay: str = "ArrDelay") -> DataFrame:
    """Drop cancelled and unknown-delay flights (one filter, pushed into the scan
    where the source allows) and flag severe delays.  All input columns are kept."""
    kept = df.where(_not_cancelled(df, cancelled) & _usable_delay(df, delay))
    return flag_severe_delay(kept, threshold, delay)


def rename_keys(df: DataFrame, mapping: dict[str, str] = KEY_RENAMES) -> DataFrame:
    """Rename the feed's key columns to the stored names (only those present)."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)
