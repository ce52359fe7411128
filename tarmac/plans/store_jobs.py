"""Jobs that write the keyed KPI tables and the reports that read them back.

Every job here starts from a new, empty store in a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``), so its result is
that of a first publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.deliveries import (
    latest_kpis_per_key,
    per_delivery_kpis,
    version_history,
)
from tarmac.plans.publish import (
    JobStopped,
    publish_kpis,
    stored_table_summary,
    stored_tables_as_rows,
    withdraw_files,
)
from tarmac.functions.dates import YEAR_FIRST, parse_flight_date
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, PARSED_DATE_EXPR, rounded_mean, with_clean
from tarmac.session import fresh_dir
from tarmac.sources.store import KpiStore, fresh_store
from tarmac.sources.tables import read_flight_rows


def published_store(spark: SparkSession, data_dir: str) -> KpiStore:
    """A new store after the whole publish job."""
    store = fresh_store(spark, fresh_dir(spark, "publish"))
    publish_kpis(spark, read_flight_rows(spark, data_dir), store, f"{store.root}/_runs/first")
    return store


# --- the publish job -----------------------------------------------------------------

def publish_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three KPI tables into empty tables and summarize what is stored."""
    return stored_table_summary(published_store(spark, data_dir))


PUBLISH_DELAY_KPIS_SQL = with_clean("""SELECT 'delays_by_airport' AS table_name,
  count(*) AS rows_stored, CAST(sum(n) AS BIGINT) AS flights_stored
FROM (SELECT count(*) AS n FROM clean GROUP BY Origin, Date)
UNION ALL SELECT 'delays_by_airline', count(*), CAST(sum(n) AS BIGINT)
FROM (SELECT count(*) AS n FROM clean GROUP BY Airline)
UNION ALL SELECT 'delays_by_weekday', count(*), CAST(sum(n) AS BIGINT)
FROM (SELECT count(*) AS n FROM clean GROUP BY DayOfWeek)""")


def restart_publish_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the publish job in the middle of a table write, restart it with
    the same run folder, and return the stored tables as rows.

    The first attempt stops after the airline table's new version has been
    written but before it is committed; the restart skips the committed
    airport table, commits the airline version already written and redoes
    only the weekday table.
    """
    store = fresh_store(spark, fresh_dir(spark, "restart"))
    run_dir = f"{store.root}/_runs/interrupted"
    flights = read_flight_rows(spark, data_dir)

    def stop_mid_write(step: str) -> None:
        if step == "staged:delays_by_airline":
            raise JobStopped(step)

    try:
        publish_kpis(spark, flights, store, run_dir, on_step=stop_mid_write)
    except JobStopped:
        pass
    publish_kpis(spark, flights, store, run_dir)
    return stored_tables_as_rows(store)


_STORED_MEASURES = (
    "CAST(count(*) AS INTEGER) AS total_flights, "
    + rounded_mean("CAST(sum(ArrDelay) AS BIGINT)", "count(*)", 2) + " AS avg_delay_minutes, "
    + rounded_mean("CAST(sum(sev) AS BIGINT)", "count(*)", 4) + " AS delay_rate"
)

RESTART_PUBLISH_AFTER_STOP_SQL = with_clean(f"""SELECT 'delays_by_airport' AS table_name,
  Origin AS key_1, Date AS key_2, {_STORED_MEASURES} FROM clean GROUP BY Origin, Date
UNION ALL SELECT 'delays_by_airline', Airline, CAST(NULL AS VARCHAR), {_STORED_MEASURES}
FROM clean GROUP BY Airline
UNION ALL SELECT 'delays_by_weekday', CAST(DayOfWeek AS VARCHAR), CAST(NULL AS VARCHAR),
  {_STORED_MEASURES} FROM clean GROUP BY DayOfWeek""")


def withdraw_faulty_files(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Publish all files, withdraw the faulty ones and return the stored tables as rows.

    ``files`` lists them in column ``source_file``; without it, they are those that write dates
    with the year first."""
    flights = read_flight_rows(spark, data_dir)
    if files is None:
        files = flights.where(F.col("Date").rlike(YEAR_FIRST) & parse_flight_date("Date").isNotNull())
    store = published_store(spark, data_dir)
    withdraw_files(flights, store, files)
    return stored_tables_as_rows(store)


_WITHDRAWN = f"""source_file IN (SELECT source_file FROM flight_rows
  WHERE regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {PARSED_DATE_EXPR} IS NOT NULL)"""

WITHDRAW_FAULTY_FILES_SQL = RESTART_PUBLISH_AFTER_STOP_SQL.replace(
    "WHERE Cancelled = 0", f"WHERE NOT {_WITHDRAWN} AND Cancelled = 0")


# --- dashboard reports ---------------------------------------------------------------

def airline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored airline KPIs with a percentage, highest severe-delay share first."""
    store = published_store(spark, data_dir)
    return reports.airline_report(store.scan_airline_kpis())


def airline_report_by_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored airline KPIs with a percentage, highest mean delay first."""
    store = published_store(spark, data_dir)
    return reports.airline_report(store.scan_airline_kpis(), by="avg_delay_minutes")


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekday KPIs with French day names, Monday to Sunday."""
    store = published_store(spark, data_dir)
    return reports.weekday_report(store.scan_weekday_kpis())


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preview of at most 100 stored airport-date rows with a percentage."""
    store = published_store(spark, data_dir)
    return reports.airport_report(store.scan_airport_kpis())


def airport_stored_days(spark: SparkSession, data_dir: str,
                        airport_code: str | None = None) -> DataFrame:
    """All stored days of one airport, latest date text first.

    Without ``airport_code`` it is the airport with the most stored flights, ties to the
    smallest code."""
    store = published_store(spark, data_dir)
    if airport_code is None:
        busiest = store.read("delays_by_airport").groupBy("airport_code") \
            .agg(F.sum(F.col("total_flights").cast("bigint")).alias("n")) \
            .orderBy(F.desc("n"), "airport_code").first()
        airport_code = busiest["airport_code"] if busiest else ""
    return store.scan_airport_days(airport_code)


AIRPORT_STORED_DAYS_SQL = with_clean(f"""SELECT Origin AS airport_code, Date AS flight_date,
  CAST(count(*) AS INTEGER) AS total_flights,
  {rounded_mean("CAST(sum(ArrDelay) AS BIGINT)", "count(*)", 2)} AS avg_delay_minutes,
  {rounded_mean("CAST(sum(sev) AS BIGINT)", "count(*)", 4)} AS delay_rate
FROM clean WHERE Origin = (
  SELECT Origin FROM clean GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)
GROUP BY Origin, Date ORDER BY Date DESC""")

_REPORT_MEASURES = (
    rounded_mean("CAST(sum(sev) AS BIGINT)", "count(*)", 4) + " AS delay_rate, "
    + rounded_mean("CAST(sum(ArrDelay) AS BIGINT)", "count(*)", 2) + " AS avg_delay_minutes, "
    + "CAST(count(*) AS INTEGER) AS total_flights"
)

AIRLINE_REPORT_SQL = with_clean(f"""SELECT *, delay_rate * 100 AS delay_pct FROM (
  SELECT Airline AS airline, {_REPORT_MEASURES} FROM clean GROUP BY Airline)
ORDER BY delay_pct DESC, airline""")

AIRLINE_REPORT_BY_AVG_DELAY_SQL = with_clean(f"""SELECT *, delay_rate * 100 AS delay_pct FROM (
  SELECT Airline AS airline, {_REPORT_MEASURES} FROM clean GROUP BY Airline)
ORDER BY avg_delay_minutes DESC, airline""")

WEEKDAY_REPORT_SQL = with_clean(f"""SELECT day_of_week,
  ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][day_of_week] AS day_name,
  delay_rate, avg_delay_minutes, total_flights, delay_rate * 100 AS delay_pct
FROM (SELECT DayOfWeek AS day_of_week, {_REPORT_MEASURES} FROM clean GROUP BY DayOfWeek)
ORDER BY day_of_week""")

AIRPORT_REPORT_SQL = with_clean(f"""SELECT *, delay_rate * 100 AS delay_pct FROM (
  SELECT Origin AS airport_code, Date AS flight_date, {_REPORT_MEASURES}
  FROM clean GROUP BY Origin, Date)
ORDER BY airport_code, flight_date DESC LIMIT 100""")


# --- loading deliveries one after another ---------------------------------------------

def apply_deliveries(spark: SparkSession, flights: DataFrame, store: KpiStore, table: str,
                     keys: dict[str, str], chunk: str | None = None) -> None:
    """Upsert the deliveries of ``flights`` into ``table`` in load order.

    Per key, the last delivery (by load time, then file name) holding clean
    flights of that key wins, which is what upserting the deliveries one at a
    time leaves.  With ``chunk=None`` all deliveries are applied as one
    ordered batch (one aggregation, one upsert).  With ``chunk`` set to a
    ``date_trunc`` unit ("day", "hour", ...) the deliveries are applied one
    load period at a time, in order, as a daily loader would: each period is
    one upsert, rewriting only the keys (or airports) it touches.

    Per-delivery KPIs are computed once and kept in the store's work folder,
    so the flights are scanned once whatever the number of periods.
    """
    per = per_delivery_kpis(flights, keys)
    if chunk is None:
        store.upsert(latest_kpis_per_key(per, list(keys)), table)
        return
    staged = f"{store.root}/_work/per-delivery-{table}"
    per.withColumn("_period", F.date_trunc(chunk, "loaded_at")).write.mode("overwrite") \
        .partitionBy("_period").parquet(staged)
    per = spark.read.parquet(staged)
    periods = [r[0] for r in per.select("_period").distinct().orderBy("_period").collect()]
    for period in periods:
        batch = per.where(F.col("_period") == F.lit(period)).drop("_period")
        store.upsert(latest_kpis_per_key(batch, list(keys)), table)


def upsert_airline_kpis_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery in load order to an empty airline table and return it.

    Deliveries are upserted one load month after the other.  Within a month, the
    measures of the last delivery holding an airline's clean flights win, which is
    what upserting them one at a time leaves.
    """
    store = fresh_store(spark, fresh_dir(spark, "by-delivery"))
    apply_deliveries(spark, read_flight_rows(spark, data_dir), store, "delays_by_airline",
                     {"airline": "Airline"}, chunk="month")
    return store.read("delays_by_airline")


UPSERT_AIRLINE_KPIS_BY_DELIVERY_SQL = with_clean(f"""SELECT airline, total_flights,
  avg_delay_minutes, delay_rate FROM (
  SELECT Airline AS airline, {_STORED_MEASURES},
    row_number() OVER (PARTITION BY Airline ORDER BY loaded_at DESC, source_file DESC) AS rn
  FROM clean GROUP BY Airline, loaded_at, source_file)
WHERE rn = 1""")


def upsert_airport_days_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery in load order to an empty airport-and-date table.

    Deliveries are upserted one load month after the other, and each step writes
    only the airports that its deliveries touch.
    """
    store = fresh_store(spark, fresh_dir(spark, "by-delivery"))
    apply_deliveries(spark, read_flight_rows(spark, data_dir), store, "delays_by_airport",
                     {"airport_code": "Origin", "flight_date": "Date"}, chunk="month")
    return store.read("delays_by_airport")


UPSERT_AIRPORT_DAYS_BY_DELIVERY_SQL = with_clean(f"""SELECT airport_code, flight_date,
  total_flights, avg_delay_minutes, delay_rate FROM (
  SELECT Origin AS airport_code, Date AS flight_date, {_STORED_MEASURES},
    row_number() OVER (PARTITION BY Origin, Date ORDER BY loaded_at DESC, source_file DESC) AS rn
  FROM clean GROUP BY Origin, Date, loaded_at, source_file)
WHERE rn = 1""")


def airline_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each airline's stored KPIs as deliveries are upserted.

    The deliveries are applied to the airline table of a new store, and the
    history of versions is kept beside it, in the store folder, as its own
    table: a version starts at a delivery whose stored measures for the
    airline differ from the airline's current row, and closes when the next
    version starts.  Both come from one aggregation per (airline, delivery).
    """
    store = fresh_store(spark, fresh_dir(spark, "history"))
    flights = read_flight_rows(spark, data_dir)
    per = per_delivery_kpis(flights, {"airline": "Airline"}).select(
        "airline", "loaded_at", "source_file",
        F.col("total_flights").cast("int").alias("total_flights"),
        "avg_delay_minutes", "delay_rate")
    staged = f"{store.root}/_work/per-delivery-airline"
    per.write.parquet(staged)
    per = spark.read.parquet(staged)
    store.upsert(latest_kpis_per_key(per, ["airline"]), "delays_by_airline")
    history_dir = f"{store.root}/delays_by_airline_history"
    version_history(per, ["airline"], ["total_flights", "avg_delay_minutes", "delay_rate"]) \
        .write.parquet(history_dir)
    return spark.read.parquet(history_dir)


AIRLINE_KPI_HISTORY_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
per AS (SELECT Airline AS airline, loaded_at, source_file, {_STORED_MEASURES}
        FROM clean GROUP BY Airline, loaded_at, source_file),
marked AS (SELECT *, lag(total_flights) OVER w AS p1, lag(avg_delay_minutes) OVER w AS p2,
             lag(delay_rate) OVER w AS p3, row_number() OVER w AS rn
           FROM per WINDOW w AS (PARTITION BY airline ORDER BY loaded_at, source_file))
SELECT airline, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY airline ORDER BY loaded_at, source_file) AS valid_to,
  total_flights, avg_delay_minutes, delay_rate
FROM marked
WHERE rn = 1 OR total_flights IS DISTINCT FROM p1 OR avg_delay_minutes IS DISTINCT FROM p2
   OR delay_rate IS DISTINCT FROM p3"""
