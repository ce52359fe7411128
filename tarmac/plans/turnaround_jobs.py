"""Jobs on what happens between flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import turnarounds
from tarmac.plans.sql_text import PARSED_DATE_EXPR, rounded_mean
from tarmac.sources.tables import read_flight_rows, read_table


def taxi_and_block_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-bank congestion: taxi and block times per origin airport and hour."""
    return turnarounds.taxi_and_block_times(read_flight_rows(spark, data_dir),
                                            read_table(spark, data_dir, "runway_times"))


def _minute(hhmm: str) -> str:
    return f"({hhmm} // 100 * 60 + {hhmm} % 100)"


def _taxi_mean(start: str, end: str) -> str:
    minutes = f"(({_minute(end)} - {_minute(start)} + 1440) % 1440)"
    return rounded_mean(f"CAST(sum({minutes}) AS BIGINT)", f"nullif(count({minutes}), 0)", 2)


TAXI_AND_BLOCK_TIME_BY_AIRPORT_SQL = f"""WITH runway AS (
  SELECT * FROM runway_times
  QUALIFY row_number() OVER (PARTITION BY tail_number, flight_date, crs_dep_time
                             ORDER BY movement_id DESC) = 1),
flown AS (
  SELECT *, strftime({PARSED_DATE_EXPR}, '%Y-%m-%d') AS day FROM flight_rows
  WHERE Cancelled = 0 AND NOT isnan(CRSElapsedTime) AND NOT isnan(ActualElapsedTime))
SELECT Origin AS airport_code, CAST(CRSDepTime // 100 AS INTEGER) AS dep_hour, count(*) AS flights,
  {rounded_mean("CAST(sum(CRSElapsedTime) AS BIGINT)", "count(*)", 2)} AS avg_scheduled_block,
  {rounded_mean("CAST(sum(ActualElapsedTime) AS BIGINT)", "count(*)", 2)} AS avg_actual_block,
  {_taxi_mean("DepTime", "wheels_off")} AS avg_taxi_out,
  {_taxi_mean("wheels_on", "ArrTime")} AS avg_taxi_in
FROM flown LEFT JOIN runway ON tail_number = TailNum AND flight_date = day
  AND crs_dep_time = CRSDepTime
GROUP BY 1, 2"""


def knock_on_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-aircraft delay traced back to the airport where it began."""
    return turnarounds.knock_on_delay(read_flight_rows(spark, data_dir))


KNOCK_ON_DELAY_BY_AIRPORT_SQL = f"""WITH legs AS (
  SELECT DISTINCT TailNum, {PARSED_DATE_EXPR} AS day, CRSDepTime, FlightNum, Origin, Dest,
    CASE WHEN LateAircraftDelay IS NULL OR isnan(LateAircraftDelay) THEN 0
      ELSE LateAircraftDelay END AS inherited
  FROM flight_rows WHERE Cancelled = 0 AND TailNum NOT IN ('', 'UNKNOW')),
placed AS (
  SELECT *, row_number() OVER w AS place FROM legs WHERE day IS NOT NULL
  WINDOW w AS (PARTITION BY TailNum, day ORDER BY CRSDepTime, FlightNum, Origin, Dest, inherited)),
traced AS (
  SELECT *, max(CASE WHEN inherited <= 0 THEN place END)
    OVER (PARTITION BY TailNum, day ORDER BY place) AS root FROM placed)
SELECT r.Origin AS airport_code, count(DISTINCT (r.TailNum, r.day, r.place))
    FILTER (r.place IS NOT NULL) AS root_flights,
  count(*) AS knock_on_legs, sum(t.inherited) AS knock_on_minutes
FROM traced t LEFT JOIN placed r ON r.TailNum = t.TailNum AND r.day = t.day AND r.place = t.root
WHERE t.inherited > 0 GROUP BY 1"""


def missed_connections_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-carrier connections per airport and how many of them delays broke."""
    return turnarounds.missed_connections(read_flight_rows(spark, data_dir))


MISSED_CONNECTIONS_BY_AIRPORT_SQL = f"""WITH flown AS (
  SELECT DISTINCT * EXCLUDE (loaded_at) FROM flight_rows
  WHERE Cancelled = 0 AND NOT isnan(ArrDelay) AND NOT isnan(DepDelay)),
timed AS (
  SELECT *, date_diff('day', DATE '1970-01-01', {PARSED_DATE_EXPR}) * 1440 AS midnight FROM flown),
f AS (
  SELECT *, midnight + {_minute("CRSDepTime")} AS departs,
    midnight + {_minute("CRSArrTime")} + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END
      AS arrives FROM timed WHERE midnight IS NOT NULL)
SELECT a.Dest AS airport_code, count(*) AS connections,
  count(*) FILTER (b.departs + b.DepDelay - a.arrives - a.ArrDelay < 30) AS missed_connections,
  {rounded_mean("count(*) FILTER (b.departs + b.DepDelay - a.arrives - a.ArrDelay < 30)",
                "count(*)", 4)} AS missed_rate
FROM f a JOIN f b ON a.UniqueCarrier = b.UniqueCarrier AND b.Origin = a.Dest
  AND b.Dest <> a.Origin AND b.departs BETWEEN a.arrives + 30 AND a.arrives + 180
GROUP BY 1"""
