"""Batch KPI jobs over the flight feed, computed before storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import breakdowns, kpis
from tarmac.operators.clean import clean_flights as clean_op
from tarmac.plans.sql_text import PARSED_DATE_EXPR, kpi_select, rounded_mean, with_clean
from tarmac.sources.tables import read_flight_rows


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_op(read_flight_rows(spark, data_dir))


# --- the cleaning step -----------------------------------------------------------

def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight record, all columns, plus ``IS_SEVERE_DELAY``."""
    return _clean(spark, data_dir)


CLEAN_FLIGHTS_SQL = """SELECT *, CAST(CASE WHEN ArrDelay > 60 THEN 1 ELSE 0 END AS INTEGER) AS IS_SEVERE_DELAY
FROM flight_rows
WHERE Cancelled = 0 AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)"""


# --- the three stored groupings ----------------------------------------------------

def delays_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per origin airport and flight date."""
    return kpis.delays_by_airport(_clean(spark, data_dir))


DELAYS_BY_AIRPORT_SQL = with_clean(
    kpi_select("Origin AS airport_code, Date AS flight_date", "Origin, Date"))


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per airline name as spelled in the feed."""
    return kpis.delays_by_airline(_clean(spark, data_dir))


DELAYS_BY_AIRLINE_SQL = with_clean(kpi_select("Airline AS airline", "Airline"))


def delays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per weekday number."""
    return kpis.delays_by_weekday(_clean(spark, data_dir))


DELAYS_BY_WEEKDAY_SQL = with_clean(kpi_select("DayOfWeek AS day_of_week", "DayOfWeek"))


# --- more groupings ------------------------------------------------------------

def delays_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per directed origin-destination route."""
    return kpis.delays_by_route(_clean(spark, data_dir))


DELAYS_BY_ROUTE_SQL = with_clean(
    kpi_select("Origin AS origin_code, Dest AS dest_code", "Origin, Dest"))


def route_kpis_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per carrier on short, medium and long routes."""
    return kpis.route_kpis_by_distance_band(_clean(spark, data_dir))


ROUTE_KPIS_BY_DISTANCE_BAND_SQL = with_clean(kpi_select(
    """CASE WHEN Distance < 500 THEN 'short' WHEN Distance < 1500 THEN 'medium' ELSE 'long' END
  AS distance_band, UniqueCarrier AS carrier_code""", "1, 2"))


def delays_by_airline_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per airline and weekday."""
    return kpis.delays_by_airline_weekday(_clean(spark, data_dir))


DELAYS_BY_AIRLINE_WEEKDAY_SQL = with_clean(
    kpi_select("Airline AS airline, DayOfWeek AS day_of_week", "Airline, DayOfWeek"))


def delays_by_month_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay KPIs per carrier code on parsed dates (both date formats)."""
    return kpis.delays_by_month_airline(_clean(spark, data_dir))


DELAYS_BY_MONTH_AIRLINE_SQL = with_clean(
    f""", dated AS (SELECT *, {PARSED_DATE_EXPR} AS d FROM clean)
""" + kpi_select("strftime(d, '%Y-%m') AS flight_month, UniqueCarrier AS carrier_code",
                 "1, 2", source="dated", where="WHERE d IS NOT NULL"))


def departure_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per scheduled departure hour."""
    return kpis.departure_hour_delay_profile(_clean(spark, data_dir))


DEPARTURE_HOUR_DELAY_PROFILE_SQL = with_clean(
    kpi_select("CAST(CRSDepTime // 100 AS INTEGER) AS dep_hour", "1"))


def delay_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per (airline, weekday), per airline, per weekday and overall."""
    return kpis.delay_kpi_rollup(_clean(spark, data_dir))


DELAY_KPI_ROLLUP_SQL = with_clean(
    " UNION ALL ".join([
        "(" + kpi_select("'airline_weekday' AS level, Airline AS airline, DayOfWeek AS day_of_week",
                         "Airline, DayOfWeek") + ")",
        "(" + kpi_select("'airline' AS level, Airline AS airline, CAST(NULL AS INTEGER) AS day_of_week",
                         "Airline") + ")",
        "(" + kpi_select("'weekday' AS level, CAST(NULL AS VARCHAR) AS airline, DayOfWeek AS day_of_week",
                         "DayOfWeek") + ")",
        "(" + kpi_select("'all' AS level, CAST(NULL AS VARCHAR) AS airline, CAST(NULL AS INTEGER) AS day_of_week",
                         "ALL") + ")",
    ]))


# --- breakdowns ------------------------------------------------------------------

def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights per 15-minute arrival-delay bin."""
    return breakdowns.delay_histogram(_clean(spark, data_dir))


DELAY_HISTOGRAM_SQL = with_clean(
    "SELECT CAST(15 * floor(ArrDelay / 15) AS INTEGER) AS bin_start, count(*) AS flights "
    "FROM clean GROUP BY 1")


def cancellation_rate_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and scheduled flights per carrier code."""
    return breakdowns.cancellation_rate_by_airline(read_flight_rows(spark, data_dir))


CANCELLATION_RATE_BY_AIRLINE_SQL = f"""SELECT UniqueCarrier AS carrier_code,
  count(*) AS scheduled_flights,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled_flights,
  {rounded_mean('count(*) FILTER (WHERE Cancelled = 1)', 'count(*)', 4)} AS cancel_rate
FROM flight_rows WHERE Cancelled IS NOT NULL GROUP BY 1"""


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per cause and carrier code, with the late-aircraft share."""
    return breakdowns.delay_cause_breakdown(_clean(spark, data_dir))


DELAY_CAUSE_BREAKDOWN_SQL = with_clean(f"""SELECT carrier_code, flights_with_cause,
  CAST(c AS DOUBLE) AS carrier_minutes, CAST(w AS DOUBLE) AS weather_minutes,
  CAST(n AS DOUBLE) AS nas_minutes, CAST(s AS DOUBLE) AS security_minutes,
  CAST(l AS DOUBLE) AS late_aircraft_minutes,
  CASE WHEN c + w + n + s + l <> 0 THEN {rounded_mean('l', '(c + w + n + s + l)', 4)} END
    AS late_aircraft_share
FROM (SELECT UniqueCarrier AS carrier_code, count(*) AS flights_with_cause,
        CAST(sum(CarrierDelay) AS BIGINT) AS c, CAST(sum(WeatherDelay) AS BIGINT) AS w,
        CAST(sum(NASDelay) AS BIGINT) AS n, CAST(sum(SecurityDelay) AS BIGINT) AS s,
        CAST(sum(LateAircraftDelay) AS BIGINT) AS l
      FROM clean
      WHERE CarrierDelay IS NOT NULL AND WeatherDelay IS NOT NULL AND NASDelay IS NOT NULL
        AND SecurityDelay IS NOT NULL AND LateAircraftDelay IS NOT NULL
      GROUP BY 1)""")


def median_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median arrival delay per airline."""
    return breakdowns.median_delay_by_airline(_clean(spark, data_dir))


MEDIAN_DELAY_BY_AIRLINE_SQL = with_clean(
    "SELECT Airline AS airline, count(*) AS flights, "
    "CAST(quantile_cont(ArrDelay, 0.5) AS DOUBLE) AS median_delay FROM clean GROUP BY 1")


def delays_by_dest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs per destination airport and flight date: where late arrivals land."""
    return kpis.group_kpis(_clean(spark, data_dir), {"airport_code": "Dest", "flight_date": "Date"})


DELAYS_BY_DEST_AIRPORT_SQL = with_clean(
    kpi_select("Dest AS airport_code, Date AS flight_date", "Dest, Date"))


def diversion_rate_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown flights, diversions and the diversion rate per carrier code."""
    return breakdowns.diversion_rate_by_airline(read_flight_rows(spark, data_dir))


DIVERSION_RATE_BY_AIRLINE_SQL = f"""SELECT UniqueCarrier AS carrier_code,
  count(*) AS flown_flights,
  count(*) FILTER (WHERE Diverted = 1) AS diverted_flights,
  {rounded_mean('count(*) FILTER (WHERE Diverted = 1)', 'count(*)', 4)} AS diversion_rate
FROM flight_rows WHERE Cancelled = 0 AND Diverted IS NOT NULL GROUP BY 1"""


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean block-time overrun per route and late departures the schedule absorbed."""
    return breakdowns.schedule_padding_by_route(_clean(spark, data_dir))


SCHEDULE_PADDING_BY_ROUTE_SQL = with_clean(f"""SELECT Origin AS origin_code, Dest AS dest_code,
  count(*) AS flights,
  {rounded_mean('CAST(sum(ActualElapsedTime - CRSElapsedTime) AS BIGINT)', 'count(*)', 2)}
    AS avg_block_overrun_minutes,
  count(*) FILTER (WHERE DepDelay > 0 AND ArrDelay <= 0) AS late_departures_recovered
FROM clean
WHERE ActualElapsedTime IS NOT NULL AND NOT isnan(ActualElapsedTime)
  AND CRSElapsedTime IS NOT NULL AND NOT isnan(CRSElapsedTime)
GROUP BY 1, 2""")


# --- consistency of the three groupings -------------------------------------------

def kpi_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups, flights and severe delays per grouping, and whether all agree.

    The three groupings come from one grouping-sets pass; the check is a small
    aggregation over its output (three rows).  Raises when they disagree.
    """
    clean = _clean(spark, data_dir).select("Origin", "Date", "Airline", "DayOfWeek",
                                           "ArrDelay", "IS_SEVERE_DELAY")
    totals = kpis.three_kpi_tables_in_one_pass(clean).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("total_flights").cast("bigint").alias("flights"),
        F.sum("delayed_flights").cast("bigint").alias("severe"),
    )
    everything = Window.partitionBy()
    checked = totals.withColumn(
        "consistent",
        (F.min("flights").over(everything) == F.max("flights").over(everything))
        & (F.min("severe").over(everything) == F.max("severe").over(everything)),
    )
    rows = checked.collect()  # one row per grouping
    if not all(r["consistent"] for r in rows):
        raise AssertionError("KPI groupings disagree on flights or severe delays")
    return spark.createDataFrame(rows, checked.schema)


KPI_TOTALS_CONSISTENCY_SQL = with_clean("""SELECT table_name, groups, flights, severe,
  (min(flights) OVER () = max(flights) OVER () AND min(severe) OVER () = max(severe) OVER ())
    AS consistent
FROM (
  SELECT 'delays_by_airport' AS table_name, count(*) AS groups,
         CAST(sum(n) AS BIGINT) AS flights, CAST(sum(d) AS BIGINT) AS severe
  FROM (SELECT count(*) AS n, sum(sev) AS d FROM clean GROUP BY Origin, Date)
  UNION ALL
  SELECT 'delays_by_airline', count(*), CAST(sum(n) AS BIGINT), CAST(sum(d) AS BIGINT)
  FROM (SELECT count(*) AS n, sum(sev) AS d FROM clean GROUP BY Airline)
  UNION ALL
  SELECT 'delays_by_weekday', count(*), CAST(sum(n) AS BIGINT), CAST(sum(d) AS BIGINT)
  FROM (SELECT count(*) AS n, sum(sev) AS d FROM clean GROUP BY DayOfWeek)
)""")
