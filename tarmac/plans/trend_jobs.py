"""Daily, monthly and per-aircraft jobs on parsed flight dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import chains, timeseries
from tarmac.operators.clean import clean_flights
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, PARSED_DATE_EXPR, rounded_mean
from tarmac.sources.tables import read_flight_rows


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(read_flight_rows(spark, data_dir))


# Per airport and parsed day: n flights, d severe, s summed delay.
_AIRPORT_DAYS = f"""WITH {CLEAN_FLIGHTS_CTE},
days AS (SELECT Origin AS airport_code, {PARSED_DATE_EXPR} AS flight_date, count(*) AS n,
           CAST(sum(sev) AS BIGINT) AS d, CAST(sum(ArrDelay) AS BIGINT) AS s
         FROM clean WHERE {PARSED_DATE_EXPR} IS NOT NULL GROUP BY 1, 2)
"""

# Per parsed month and carrier code: n flights, d severe, s summed delay.
_CARRIER_MONTHS = f"""WITH {CLEAN_FLIGHTS_CTE},
months AS (SELECT date_trunc('month', {PARSED_DATE_EXPR}) AS m, UniqueCarrier AS carrier_code,
             count(*) AS n, CAST(sum(sev) AS BIGINT) AS d, CAST(sum(ArrDelay) AS BIGINT) AS s
           FROM clean WHERE {PARSED_DATE_EXPR} IS NOT NULL GROUP BY 1, 2)
"""


def airport_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport-day: flights, severe delays and the trailing 7-day severe rate."""
    return timeseries.airport_daily_trend(_clean(spark, data_dir))


AIRPORT_DAILY_TREND_SQL = _AIRPORT_DAYS + f"""SELECT airport_code, flight_date,
  n AS total_flights, d AS delayed_flights,
  {rounded_mean('d7', 'n7', 4)} AS delay_rate_7d
FROM (SELECT *, sum(d) OVER w AS d7, sum(n) OVER w AS n7 FROM days
      WINDOW w AS (PARTITION BY airport_code ORDER BY flight_date
                   RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))"""


def airport_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-days whose mean delay is 3+ standard deviations from the previous four weeks."""
    return timeseries.airport_day_anomalies(_clean(spark, data_dir))


AIRPORT_DAY_ANOMALIES_SQL = _AIRPORT_DAYS + """, q AS (
  SELECT airport_code, flight_date, n AS total_flights, CAST(s AS DOUBLE) / n AS avg_delay
  FROM days WHERE n >= 10),
b AS (SELECT *, count(avg_delay) OVER w AS bn, avg(avg_delay) OVER w AS baseline_mean,
        stddev_samp(avg_delay) OVER w AS baseline_std FROM q
      WINDOW w AS (PARTITION BY airport_code ORDER BY flight_date
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT airport_code, flight_date, total_flights, avg_delay, baseline_mean, baseline_std,
  (avg_delay - baseline_mean) / baseline_std AS z_score
FROM b WHERE bn >= 7 AND baseline_std > 0
  AND abs((avg_delay - baseline_mean) / baseline_std) >= 3"""


def top_delayed_airports_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five airports (20+ flights) with the highest severe-delay rate."""
    return timeseries.top_delayed_airports_per_day(_clean(spark, data_dir))


TOP_DELAYED_AIRPORTS_PER_DAY_SQL = _AIRPORT_DAYS + f"""SELECT flight_date, CAST(rk AS INTEGER) AS rank,
  airport_code, n AS total_flights, {rounded_mean('d', 'n', 4)} AS delay_rate
FROM (SELECT *, row_number() OVER (PARTITION BY flight_date
        ORDER BY CAST(d AS DOUBLE) / n DESC, n DESC, airport_code) AS rk
      FROM days WHERE n >= 20)
WHERE rk <= 5"""


def worst_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty airport-days (20+ flights) with the highest mean delay."""
    return timeseries.worst_airport_days(_clean(spark, data_dir))


WORST_AIRPORT_DAYS_SQL = _AIRPORT_DAYS + f"""SELECT CAST(rk AS INTEGER) AS rank, airport_code,
  flight_date, n AS total_flights, {rounded_mean('s', 'n', 2)} AS avg_delay_minutes
FROM (SELECT *, row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n DESC, n DESC, airport_code,
        flight_date) AS rk FROM days WHERE n >= 20)
WHERE rk <= 20"""


def airline_kpi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly carrier KPIs with the severe-rate change from the previous month."""
    return timeseries.airline_kpi_month_over_month(_clean(spark, data_dir))


AIRLINE_KPI_MONTH_OVER_MONTH_SQL = _CARRIER_MONTHS + f""", r AS (
  SELECT m, carrier_code, n AS total_flights, {rounded_mean('s', 'n', 2)} AS avg_delay_minutes,
    {rounded_mean('d', 'n', 4)} AS delay_rate FROM months)
SELECT strftime(cur.m, '%Y-%m') AS flight_month, cur.carrier_code, cur.total_flights,
  cur.avg_delay_minutes, cur.delay_rate,
  CAST(round(CAST(round((cur.delay_rate - prev.delay_rate) * 10000) AS BIGINT) / 10000.0, 4)
       AS DOUBLE) AS rate_change
FROM r cur LEFT JOIN r prev
  ON prev.carrier_code = cur.carrier_code AND prev.m = cur.m - INTERVAL 1 MONTH"""


def airline_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by severe-delay rate each month, with the rank change."""
    return timeseries.airline_rank_by_month(_clean(spark, data_dir))


AIRLINE_RANK_BY_MONTH_SQL = _CARRIER_MONTHS + f""", r AS (
  SELECT m, carrier_code, {rounded_mean('d', 'n', 4)} AS delay_rate,
    CAST(rank() OVER (PARTITION BY m ORDER BY CAST(d AS DOUBLE) / n DESC) AS INTEGER) AS rank
  FROM months)
SELECT strftime(cur.m, '%Y-%m') AS flight_month, cur.carrier_code, cur.delay_rate, cur.rank,
  CAST(prev.rank - cur.rank AS INTEGER) AS rank_change
FROM r cur LEFT JOIN r prev
  ON prev.carrier_code = cur.carrier_code AND prev.m = cur.m - INTERVAL 1 MONTH"""


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day: legs, late legs and the longest run of late legs."""
    return chains.late_aircraft_chains(read_flight_rows(spark, data_dir))


LATE_AIRCRAFT_CHAINS_SQL = """WITH legs AS (
  SELECT DISTINCT * EXCLUDE (loaded_at) FROM flight_rows
  WHERE Cancelled = 0 AND DepDelay IS NOT NULL AND NOT isnan(DepDelay)
    AND TailNum IS NOT NULL AND TailNum NOT IN ('', 'UNKNOW')),
labelled AS (
  SELECT TailNum, Date, CASE WHEN DepDelay >= 15 THEN 1 ELSE 0 END AS late,
    sum(CASE WHEN DepDelay >= 15 THEN 0 ELSE 1 END) OVER (PARTITION BY TailNum, Date
      ORDER BY CRSDepTime, DepTime, FlightNum, Origin, Dest, DepDelay
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM legs),
runs AS (SELECT TailNum, Date, run, count(*) AS legs, sum(late) AS late_legs
         FROM labelled GROUP BY ALL)
SELECT TailNum AS tail_number, Date AS flight_date, CAST(sum(legs) AS BIGINT) AS legs,
  CAST(sum(late_legs) AS BIGINT) AS delayed_legs, CAST(max(late_legs) AS INTEGER) AS longest_delayed_run
FROM runs GROUP BY ALL"""


def on_time_performance_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights arriving less than 15 minutes late, per carrier and month."""
    return timeseries.on_time_performance_by_carrier_month(_clean(spark, data_dir))


ON_TIME_PERFORMANCE_BY_CARRIER_MONTH_SQL = _CARRIER_MONTHS.replace(
    "count(*) AS n, CAST(sum(sev) AS BIGINT) AS d",
    "count(*) AS n, count(*) FILTER (WHERE ArrDelay < 15) AS d") + f"""SELECT strftime(m, '%Y-%m') AS flight_month,
  carrier_code, n AS flights, d AS on_time_flights, {rounded_mean('d', 'n', 4)} AS on_time_rate
FROM months"""
