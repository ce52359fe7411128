"""Data-quality and delivery jobs over the flight feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import deliveries, kpis, quality
from tarmac.operators.clean import clean_flights
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, PARSED_DATE_EXPR, kpi_select
from tarmac.schemas import FLIGHT_ROWS_SCHEMA
from tarmac.sources.tables import read_airports, read_carriers, read_flight_rows


# --- profiles and rules ------------------------------------------------------------

def flight_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: rows, present, NaN and distinct values."""
    return quality.flight_input_profile(read_flight_rows(spark, data_dir))


def _profile_sql() -> str:
    parts = []
    for f in FLIGHT_ROWS_SCHEMA.fields:
        c = f'"{f.name}"'
        nan = (f"count(*) FILTER (WHERE isnan({c}))" if f.dataType.typeName() == "double"
               else "CAST(0 AS BIGINT)")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
                     f"{nan} AS nan_values, count(DISTINCT {c}) AS distinct_values FROM flight_rows")
    return "\nUNION ALL ".join(parts)


FLIGHT_INPUT_PROFILE_SQL = _profile_sql()


def flight_rows_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each rule of the flight feed."""
    return quality.flight_rows_quality_checks(
        read_flight_rows(spark, data_dir), read_airports(spark, data_dir),
        read_carriers(spark, data_dir))


FLIGHT_ROWS_QUALITY_CHECKS_SQL = f"""WITH f AS (
  SELECT *, {PARSED_DATE_EXPR} AS pd FROM flight_rows),
flags AS (
  SELECT
    count(*) FILTER (WHERE Cancelled IS NULL OR Cancelled NOT IN (0, 1)) AS cancelled_flag,
    count(*) FILTER (WHERE Cancelled = 0 AND (ArrDelay IS NULL OR isnan(ArrDelay))) AS delay_unusable,
    count(*) FILTER (WHERE DayOfWeek IS NULL OR DayOfWeek NOT BETWEEN 1 AND 7) AS weekday_range,
    count(*) FILTER (WHERE pd IS NOT NULL AND isodow(pd) IS DISTINCT FROM DayOfWeek) AS weekday_mismatch,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                     AND try_strptime(Date, '%d-%m-%Y') IS NOT NULL, false)) AS date_not_ddmmyyyy,
    count(*) FILTER (WHERE Origin IS NULL OR Origin NOT IN (SELECT airport_code FROM airports
                                                            WHERE airport_code IS NOT NULL)) AS origin_unknown,
    count(*) FILTER (WHERE Dest IS NULL OR Dest NOT IN (SELECT airport_code FROM airports
                                                        WHERE airport_code IS NOT NULL)) AS dest_unknown,
    count(*) FILTER (WHERE Airline IS DISTINCT FROM (SELECT carrier_name FROM carriers c
                                                     WHERE c.carrier_code = f.UniqueCarrier))
      AS airline_not_canonical
  FROM f),
rep AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row
        FROM (SELECT count(*) AS n FROM flight_rows GROUP BY ALL_COLUMNS_PLACEHOLDER))
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT * FROM flags, rep)
UNPIVOT (failing_rows FOR rule IN (cancelled_flag, delay_unusable, weekday_range, weekday_mismatch,
  date_not_ddmmyyyy, origin_unknown, dest_unknown, airline_not_canonical, repeated_row))""".replace(
    "ALL_COLUMNS_PLACEHOLDER", ", ".join(f'"{f.name}"' for f in FLIGHT_ROWS_SCHEMA.fields))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes used by flights that the airport table does not know."""
    return quality.unknown_airport_codes(read_flight_rows(spark, data_dir),
                                         read_airports(spark, data_dir))


UNKNOWN_AIRPORT_CODES_SQL = """SELECT code, CAST(sum(o) AS BIGINT) AS as_origin,
  CAST(sum(d) AS BIGINT) AS as_dest
FROM (SELECT Origin AS code, 1 AS o, 0 AS d FROM flight_rows
      UNION ALL SELECT Dest, 0, 1 FROM flight_rows)
WHERE code IS NOT NULL AND code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
GROUP BY code"""


# --- free-text keys ------------------------------------------------------------------

def normalize_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Date text of the feed with its calendar date."""
    return quality.normalize_flight_dates(read_flight_rows(spark, data_dir))


NORMALIZE_FLIGHT_DATES_SQL = f"""SELECT Date AS date_text, {PARSED_DATE_EXPR} AS flight_date,
  count(*) AS rows FROM flight_rows GROUP BY Date"""


def normalize_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Airline text of the feed with the carrier it names."""
    return quality.normalize_airline_names(read_flight_rows(spark, data_dir),
                                           read_carriers(spark, data_dir))


_NAME_KEY = "lower(regexp_replace(trim(nfc_normalize({0})), '\\s+', ' ', 'g'))"

NORMALIZE_AIRLINE_NAMES_SQL = f"""SELECT t.airline_text, c.carrier_code, c.carrier_name, t.rows
FROM (SELECT Airline AS airline_text, count(*) AS rows FROM flight_rows GROUP BY Airline) t
LEFT JOIN carriers c ON {_NAME_KEY.format('t.airline_text')} = {_NAME_KEY.format('c.carrier_name')}"""


def airline_kpis_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline KPIs with the feed's spelling variants merged onto carriers."""
    return quality.airline_kpis_normalized(
        clean_flights(read_flight_rows(spark, data_dir)), read_carriers(spark, data_dir))


AIRLINE_KPIS_NORMALIZED_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
mapped AS (SELECT clean.*, c.carrier_code, c.carrier_name FROM clean
  LEFT JOIN carriers c ON {_NAME_KEY.format('clean.Airline')} = {_NAME_KEY.format('c.carrier_name')})
""" + kpi_select("carrier_code, carrier_name", "carrier_code, carrier_name", source="mapped")


def airport_report_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-and-date KPIs with the airport's name and city."""
    by_airport = kpis.delays_by_airport(clean_flights(read_flight_rows(spark, data_dir)))
    named = quality.with_airport_names(by_airport, read_airports(spark, data_dir))
    return named.select("airport_code", "flight_date", "airport_name", "city", "total_flights",
                        "delayed_flights", "avg_delay_minutes", "delay_rate")


AIRPORT_REPORT_WITH_NAMES_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
k AS ({kpi_select("Origin AS airport_code, Date AS flight_date", "Origin, Date")})
SELECT k.airport_code, k.flight_date, a.airport_name, a.city, k.total_flights,
  k.delayed_flights, k.avg_delay_minutes, k.delay_rate
FROM k LEFT JOIN airports a ON a.airport_code = k.airport_code"""


# --- repeated records and deliveries -----------------------------------------------------

def dedupe_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct flight record, with its earliest load time."""
    return deliveries.dedupe_flight_rows(read_flight_rows(spark, data_dir))


DEDUPE_FLIGHT_ROWS_SQL = "SELECT {cols}, min(loaded_at) AS loaded_at FROM flight_rows GROUP BY {cols}".format(
    cols=", ".join(f'"{f.name}"' for f in FLIGHT_ROWS_SCHEMA.fields if f.name != "loaded_at"))


def delivery_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file load: rows, flight date range and days late."""
    return deliveries.delivery_lateness(read_flight_rows(spark, data_dir))


DELIVERY_LATENESS_REPORT_SQL = f"""SELECT source_file, loaded_at, count(*) AS rows,
  min(pd) AS first_flight_date, max(pd) AS last_flight_date,
  CAST(CAST(loaded_at AS DATE) - min(pd) AS INTEGER) AS lag_days
FROM (SELECT *, {PARSED_DATE_EXPR} AS pd FROM flight_rows)
GROUP BY source_file, loaded_at"""


def reprocess_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline KPIs counting each file once, through its latest delivery."""
    kept = deliveries.latest_delivery_rows(read_flight_rows(spark, data_dir))
    return kpis.delays_by_airline(clean_flights(kept))


REPROCESS_REDELIVERED_FILES_SQL = """WITH clean AS (
  SELECT f.*, CASE WHEN ArrDelay > 60 THEN 1 ELSE 0 END AS sev
  FROM flight_rows f
  WHERE Cancelled = 0 AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
    AND loaded_at = (SELECT max(loaded_at) FROM flight_rows g WHERE g.source_file = f.source_file))
""" + kpi_select("Airline AS airline", "Airline")

