"""Each building block of the publish job and the reports, run on its own over
the whole flight feed, so every step can be checked in isolation.

Cleaning steps and sorts return the rows they produce; the measures are
evaluated per airline; the store steps write into a new store and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import labels, measures
from tarmac.operators import clean, kpis, reports
from tarmac.plans.publish import publish_kpis as run_publish
from tarmac.plans.publish import stored_tables_as_rows
from tarmac.plans.store_jobs import RESTART_PUBLISH_AFTER_STOP_SQL
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, rounded_mean, with_clean
from tarmac.schemas import DELAYS_BY_AIRPORT
from tarmac.session import fresh_dir
from tarmac.sources import store as kpi_store
from tarmac.sources.tables import read_flight_rows


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_flights(read_flight_rows(spark, data_dir))


def _stored_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.delays_by_airline(_clean(spark, data_dir)).withColumn(
        "total_flights", F.col("total_flights").cast("int"))


# --- cleaning steps --------------------------------------------------------------------

def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records not cancelled (a NULL flag drops the record)."""
    return clean.drop_cancelled(read_flight_rows(spark, data_dir))


DROP_CANCELLED_SQL = "SELECT * FROM flight_rows WHERE Cancelled = 0"


def drop_unknown_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records with a usable arrival delay (not NULL, not NaN)."""
    return clean.drop_unknown_delay(read_flight_rows(spark, data_dir))


DROP_UNKNOWN_DELAY_SQL = "SELECT * FROM flight_rows WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)"


def flag_severe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight record with ``IS_SEVERE_DELAY`` (ArrDelay above 60; NULL gives 0)."""
    return clean.flag_severe_delay(read_flight_rows(spark, data_dir))


FLAG_SEVERE_DELAY_SQL = """SELECT *, CAST(CASE WHEN ArrDelay > 60 THEN 1 ELSE 0 END AS INTEGER)
  AS IS_SEVERE_DELAY FROM flight_rows"""


def rename_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with the key columns under their stored names."""
    return clean.rename_keys(_clean(spark, data_dir)).select(
        "airport_code", "flight_date", "airline", "day_of_week", "ArrDelay", "IS_SEVERE_DELAY")


RENAME_KEYS_SQL = with_clean("""SELECT Origin AS airport_code, "Date" AS flight_date,
  Airline AS airline, DayOfWeek AS day_of_week, ArrDelay, CAST(sev AS INTEGER) AS IS_SEVERE_DELAY
FROM clean""")


# --- measures, evaluated per airline -------------------------------------------------------

def _per_airline(spark: SparkSession, data_dir: str, column) -> DataFrame:
    return _clean(spark, data_dir).groupBy(F.col("Airline").alias("airline")).agg(column)


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights per airline."""
    return _per_airline(spark, data_dir, measures.total_flights())


TOTAL_FLIGHTS_SQL = with_clean("SELECT Airline AS airline, count(*) AS total_flights FROM clean GROUP BY 1")


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severely late clean flights per airline."""
    return _per_airline(spark, data_dir, measures.delayed_flights())


DELAYED_FLIGHTS_SQL = with_clean(
    "SELECT Airline AS airline, CAST(sum(sev) AS BIGINT) AS delayed_flights FROM clean GROUP BY 1")


def avg_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per airline, early flights included, to 2 decimals."""
    return _per_airline(spark, data_dir, measures.avg_delay_minutes())


AVG_DELAY_MINUTES_SQL = with_clean(
    f"SELECT Airline AS airline, {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} "
    "AS avg_delay_minutes FROM clean GROUP BY 1")


def delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of severely late clean flights per airline, to 4 decimals."""
    return _per_airline(spark, data_dir, measures.delay_rate())


DELAY_RATE_SQL = with_clean(
    f"SELECT Airline AS airline, {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} "
    "AS delay_rate FROM clean GROUP BY 1")


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per airline rounded half away from zero to 0, 1 and 2 decimals."""
    return _clean(spark, data_dir).groupBy(F.col("Airline").alias("airline")).agg(
        *[measures.round_measure(F.avg("ArrDelay"), k).alias(f"mean_{k}") for k in (0, 1, 2)])


ROUND_MEASURE_SQL = with_clean(
    "SELECT Airline AS airline, "
    + ", ".join(f"{rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', k)} AS mean_{k}"
                for k in (0, 1, 2))
    + " FROM clean GROUP BY 1")


# --- sorts, labels and the preview ---------------------------------------------------------

_STORED_AIRLINES_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
a AS (SELECT Airline AS airline, CAST(count(*) AS INTEGER) AS total_flights,
        {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
        {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
      FROM clean GROUP BY 1)
"""


def with_delay_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline KPIs with ``delay_pct``, the rounded rate times 100."""
    return labels.with_delay_pct(_stored_airlines(spark, data_dir))


WITH_DELAY_PCT_SQL = with_clean(f"""SELECT Airline AS airline,
  CAST(count(*) AS INTEGER) AS total_flights, CAST(sum(sev) AS BIGINT) AS delayed_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} * 100 AS delay_pct
FROM clean GROUP BY 1""")


def sort_by_delay_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines with ``delay_pct``, highest first, ties by name."""
    return reports.sort_by_delay_pct(labels.with_delay_pct(_stored_airlines(spark, data_dir)))


SORT_BY_DELAY_PCT_SQL = f"SELECT * FROM ({WITH_DELAY_PCT_SQL}) ORDER BY delay_pct DESC, airline"


def sort_by_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines with ``delay_pct``, highest mean delay first, ties by name."""
    return reports.sort_by_avg_delay(labels.with_delay_pct(_stored_airlines(spark, data_dir)))


SORT_BY_AVG_DELAY_SQL = (
    f"SELECT * FROM ({WITH_DELAY_PCT_SQL}) ORDER BY avg_delay_minutes DESC, airline")


def sort_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday KPIs from Monday to Sunday."""
    return reports.sort_by_weekday(kpis.delays_by_weekday(_clean(spark, data_dir)))


SORT_BY_WEEKDAY_SQL = with_clean(
    f"""SELECT DayOfWeek AS day_of_week, count(*) AS total_flights,
  CAST(sum(sev) AS BIGINT) AS delayed_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
FROM clean GROUP BY 1 ORDER BY 1""")


def with_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday KPIs with the French day name (NULL for any other number)."""
    return labels.with_day_name(kpis.delays_by_weekday(_clean(spark, data_dir))).select(
        "day_of_week", "day_name", "total_flights")


WITH_DAY_NAME_SQL = with_clean("""SELECT DayOfWeek AS day_of_week,
  ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][DayOfWeek] AS day_name,
  count(*) AS total_flights FROM clean GROUP BY 1""")


def limit_airport_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 airport-date KPI rows: airports ascending, dates descending as text."""
    return reports.limit_airport_rows(kpis.delays_by_airport(_clean(spark, data_dir)))


LIMIT_AIRPORT_ROWS_SQL = with_clean(
    f"""SELECT Origin AS airport_code, "Date" AS flight_date, count(*) AS total_flights,
  CAST(sum(sev) AS BIGINT) AS delayed_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
FROM clean GROUP BY 1, 2 ORDER BY airport_code, flight_date DESC LIMIT 100""")


# --- the store -------------------------------------------------------------------------------

def create_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store twice (the repeat changes nothing), write the airline
    KPIs, create it again, and return the rows that survived."""
    root = fresh_dir(spark, "create")
    store = kpi_store.create_kpi_tables(spark, root)
    kpi_store.create_kpi_tables(spark, root)
    store.upsert(_stored_airlines(spark, data_dir), "delays_by_airline")
    kpi_store.create_kpi_tables(spark, root)
    return store.read("delays_by_airline")


_STORED_AIRLINE_ROWS_SQL = _STORED_AIRLINES_SQL + "SELECT * FROM a"

CREATE_KPI_TABLES_SQL = _STORED_AIRLINE_ROWS_SQL


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-date KPIs bound to the stored columns and types (``delayed_flights`` dropped)."""
    return kpi_store.conform_to_table(kpis.delays_by_airport(_clean(spark, data_dir)),
                                      DELAYS_BY_AIRPORT)


CONFORM_TO_TABLE_SQL = with_clean(
    f"""SELECT Origin AS airport_code, "Date" AS flight_date, CAST(count(*) AS INTEGER) AS total_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
FROM clean GROUP BY 1, 2""")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping batches upserted in turn: the weekday KPIs of Monday to Thursday,
    then of Thursday to Sunday; the table ends with every day's figures."""
    store = kpi_store.create_kpi_tables(spark, fresh_dir(spark, "upsert"))
    weekdays = kpis.delays_by_weekday(_clean(spark, data_dir))
    kpi_store.upsert_by_key(weekdays.where("day_of_week <= 4"), store, "delays_by_weekday")
    kpi_store.upsert_by_key(weekdays.where("day_of_week >= 4"), store, "delays_by_weekday")
    return store.read("delays_by_weekday")


UPSERT_BY_KEY_SQL = with_clean(
    f"""SELECT DayOfWeek AS day_of_week, CAST(count(*) AS INTEGER) AS total_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
FROM clean GROUP BY 1""")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport-date KPIs written one folder per airport, dates descending,
    and read back with the declared schema."""
    store = kpi_store.create_kpi_tables(spark, fresh_dir(spark, "clustered"))
    rows = kpi_store.conform_to_table(kpis.delays_by_airport(_clean(spark, data_dir)),
                                      DELAYS_BY_AIRPORT)
    store.commit_staged(store.write_version(rows, DELAYS_BY_AIRPORT), "delays_by_airport")
    return store.read("delays_by_airport")


WRITE_CLUSTERED_SQL = CONFORM_TO_TABLE_SQL


def publish_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tables published into a new store, as rows of one result."""
    store = kpi_store.fresh_store(spark, fresh_dir(spark, "publish"))
    run_publish(spark, read_flight_rows(spark, data_dir), store, f"{store.root}/_runs/one")
    return stored_tables_as_rows(store)


PUBLISH_KPIS_SQL = RESTART_PUBLISH_AFTER_STOP_SQL


def scan_airline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored airline table's report columns after a publish."""
    store = kpi_store.fresh_store(spark, fresh_dir(spark, "scan"))
    run_publish(spark, read_flight_rows(spark, data_dir), store, f"{store.root}/_runs/one")
    return store.scan_airline_kpis()


SCAN_AIRLINE_KPIS_SQL = _STORED_AIRLINES_SQL + \
    "SELECT airline, delay_rate, avg_delay_minutes, total_flights FROM a"


def scan_weekday_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weekday table's report columns after a publish."""
    store = kpi_store.fresh_store(spark, fresh_dir(spark, "scan"))
    run_publish(spark, read_flight_rows(spark, data_dir), store, f"{store.root}/_runs/one")
    return store.scan_weekday_kpis()


SCAN_WEEKDAY_KPIS_SQL = with_clean(
    f"""SELECT DayOfWeek AS day_of_week,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  CAST(count(*) AS INTEGER) AS total_flights
FROM clean GROUP BY 1""")


def scan_airport_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored airport table's report columns after a publish."""
    store = kpi_store.fresh_store(spark, fresh_dir(spark, "scan"))
    run_publish(spark, read_flight_rows(spark, data_dir), store, f"{store.root}/_runs/one")
    return store.scan_airport_kpis()


SCAN_AIRPORT_KPIS_SQL = with_clean(
    f"""SELECT Origin AS airport_code, "Date" AS flight_date,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  CAST(count(*) AS INTEGER) AS total_flights
FROM clean GROUP BY 1, 2""")
