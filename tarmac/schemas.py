"""Declared schemas of the flight feed and of the stored KPI tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of a delivered flight record, in feed order, with their types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("DayOfWeek", T.IntegerType()),
    ("Date", T.StringType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("CRSArrTime", T.IntegerType()),
    ("UniqueCarrier", T.StringType()),
    ("Airline", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ArrDelay", T.DoubleType()),
    ("DepDelay", T.DoubleType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.IntegerType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]

FLIGHT_RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# A delivered record as stored: the feed columns plus the delivery it came in.
FLIGHT_ROWS_SCHEMA = T.StructType(
    FLIGHT_RECORD_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

FLIGHT_COLUMNS = [n for n, _ in FLIGHT_FIELDS]

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType(), True),
        T.StructField("airport_name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("utc_offset_minutes", T.IntegerType(), True),
    ]
)

CARRIERS_SCHEMA = T.StructType(
    [
        T.StructField("carrier_code", T.StringType(), True),
        T.StructField("carrier_name", T.StringType(), True),
        T.StructField("fleet_class", T.StringType(), True),
    ]
)

FLIGHT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored KPI table: its columns in storage order and its primary key.

    ``partition_by`` lays rows out by that column (one directory per value);
    ``sort_desc`` orders rows within each partition, newest first.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: str | None = None
    sort_desc: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def measures(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]


def _kpi_schema(*keys: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, True) for n, t in keys]
        + [
            T.StructField("total_flights", T.IntegerType(), True),
            T.StructField("avg_delay_minutes", T.DoubleType(), True),
            T.StructField("delay_rate", T.DoubleType(), True),
        ]
    )


DELAYS_BY_AIRPORT = TableSpec(
    "delays_by_airport",
    _kpi_schema(("airport_code", T.StringType()), ("flight_date", T.StringType())),
    key=("airport_code", "flight_date"),
    partition_by="airport_code",
    sort_desc="flight_date",
)

DELAYS_BY_AIRLINE = TableSpec(
    "delays_by_airline",
    _kpi_schema(("airline", T.StringType())),
    key=("airline",),
)

DELAYS_BY_WEEKDAY = TableSpec(
    "delays_by_weekday",
    _kpi_schema(("day_of_week", T.IntegerType())),
    key=("day_of_week",),
)

#: Airport-day figures with their first publication and the sums that later load days add to.
AIRPORT_DAY_FIGURES = TableSpec(
    "airport_day_figures",
    T.StructType([
        T.StructField("airport_code", T.StringType()),
        T.StructField("flight_date", T.StringType()),
        T.StructField("first_run", T.DateType()),
        T.StructField("first_total_flights", T.LongType()),
        T.StructField("first_delay_rate", T.DoubleType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("delay_rate", T.DoubleType()),
        T.StructField("revisions", T.IntegerType()),
        T.StructField("flights", T.LongType()),
        T.StructField("severe", T.LongType()),
    ]),
    key=("airport_code", "flight_date"),
    partition_by="airport_code",
    sort_desc="flight_date",
)

KPI_TABLES = (DELAYS_BY_AIRPORT, DELAYS_BY_AIRLINE, DELAYS_BY_WEEKDAY)
