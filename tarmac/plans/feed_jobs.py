"""Jobs that bring the feeds' deliveries together into lasting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.operators import conformed, restatements
from tarmac.plans.ingest_jobs import INGEST_FLIGHT_CSV_SQL, run_ingest
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, PARSED_DATE_EXPR, rounded_mean
from tarmac.schemas import AIRPORT_DAY_FIGURES, FLIGHT_COLUMNS
from tarmac.session import fresh_dir
from tarmac.sources import csv_lines
from tarmac.sources.store import KpiStore
from tarmac.sources.tables import read_airports, read_carriers, read_flight_rows


def run_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights of both feeds and the quarantined records, and return that table.

    Lines that are no flight records stay in the quarantine of the CSV ingest."""
    lines = csv_lines.accepted_records(run_ingest(spark, data_dir)).select(*FLIGHT_COLUMNS)
    records = read_flight_rows(spark, data_dir).select(*FLIGHT_COLUMNS).union(lines)
    flights = conformed.conform_flights(
        records, read_carriers(spark, data_dir), read_airports(spark, data_dir))
    path = fresh_dir(spark, "conformed")
    conformed.write_conformed(flights, path)
    schema = T.StructType(flights.schema.fields).add("outcome", "string").add("flight_month", "string")
    return spark.read.schema(schema).parquet(path)


def conformed_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight of both feeds once, with its real date and known carrier and airports."""
    return run_conform(spark, data_dir).where("outcome = 'flights'").select(*conformed.FLIGHT)


CONFORMED_FLIGHT_TABLE_SQL = f"""WITH records AS (
  SELECT {', '.join(FLIGHT_COLUMNS)} FROM flight_rows
  UNION ALL SELECT {', '.join(FLIGHT_COLUMNS)} FROM ({INGEST_FLIGHT_CSV_SQL}))
SELECT DISTINCT {PARSED_DATE_EXPR} AS flight_date, carrier_code, carrier_name,
  FlightNum AS flight_number,
  CASE WHEN TailNum NOT IN ('', 'UNKNOW') THEN TailNum END AS tail_number,
  upper(trim(Origin)) AS origin_code, upper(trim(Dest)) AS dest_code,
  CRSDepTime AS crs_dep_time, CRSArrTime AS crs_arr_time, Distance AS distance,
  CASE WHEN NOT isnan(DepDelay) THEN DepDelay END AS dep_delay,
  CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS arr_delay,
  Cancelled AS cancelled, Diverted AS diverted
FROM records JOIN carriers ON carrier_code = UniqueCarrier
WHERE {PARSED_DATE_EXPR} IS NOT NULL
  AND upper(trim(Origin)) IN (SELECT airport_code FROM airports)
  AND upper(trim(Dest)) IN (SELECT airport_code FROM airports)"""


def airport_day_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current airport-day figures from a keyed table that every load month's days update,
    beside those first published and the number of revisions in between."""
    store = KpiStore(spark, fresh_dir(spark, "airport-days"), tables=(AIRPORT_DAY_FIGURES,))
    store.create_kpi_tables()
    restatements.restate_airport_days(read_flight_rows(spark, data_dir), store)
    return store.read(AIRPORT_DAY_FIGURES.name).where("total_flights IS NOT NULL").drop("flights", "severe")


AIRPORT_DAY_RESTATEMENTS_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
runs AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS run FROM flight_rows),
loads AS (SELECT DISTINCT source_file, loaded_at FROM flight_rows),
counting AS (
  SELECT run, source_file, max(loaded_at) AS loaded_at
  FROM runs JOIN loads ON CAST(loaded_at AS DATE) <= run GROUP BY ALL),
per AS (
  SELECT Origin, Date, source_file, loaded_at, count(*) AS n, sum(sev) AS d FROM clean GROUP BY ALL),
stored AS (
  SELECT Origin, Date, run, CAST(sum(n) AS BIGINT) AS total,
    {rounded_mean("CAST(sum(d) AS BIGINT)", "CAST(sum(n) AS BIGINT)", 4)} AS rate
  FROM counting JOIN per USING (source_file, loaded_at) GROUP BY Origin, Date, run),
steps AS (
  SELECT k.Origin, k.Date, r.run, s.total, s.rate,
    s.total IS DISTINCT FROM lag(s.total) OVER w OR s.rate IS DISTINCT FROM lag(s.rate) OVER w
      AS changed
  FROM (SELECT DISTINCT Origin, Date FROM stored) k CROSS JOIN runs r
  LEFT JOIN stored s ON s.Origin = k.Origin AND s.Date = k.Date AND s.run = r.run
  WINDOW w AS (PARTITION BY k.Origin, k.Date ORDER BY r.run))
SELECT Origin AS airport_code, Date AS flight_date,
  min(run) FILTER (total IS NOT NULL) AS first_run,
  arg_min(total, run) AS first_total_flights, arg_min(rate, run) AS first_delay_rate,
  max(total) FILTER (run = (SELECT max(run) FROM runs)) AS total_flights,
  max(rate) FILTER (run = (SELECT max(run) FROM runs)) AS delay_rate,
  CAST(count(*) FILTER (changed) - 1 AS INTEGER) AS revisions
FROM steps GROUP BY Origin, Date
HAVING max(total) FILTER (run = (SELECT max(run) FROM runs)) IS NOT NULL"""
