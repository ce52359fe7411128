"""The publish job: flight records -> three keyed KPI tables.

Plan (one scan of the flights, one shuffle):

1. read the records with their declared types, keeping only the six columns
   the KPIs use (the Parquet scan reads nothing else and receives the
   cancellation / delay filter);
2. clean and flag, then aggregate all three groupings at once with grouping
   sets; the small grouped result is written to the run folder, which cuts
   the lineage so the input is never scanned again;
3. check every table's batch (keys, count range) before the first write;
4. upsert each table, recording in the run folder which writes completed.

Rerunning with the same run folder after a stop redoes only unfinished
writes: a table whose new version was already written is only committed, a
committed table is skipped.  No table is ever half-visible, as a version becomes
current only when committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.clean import clean_flights
from tarmac.operators.components import reliable_checkpoint
from tarmac.operators.deliveries import MAX_BROADCAST_FILES
from tarmac.operators.kpis import split_kpi_tables, three_kpi_tables_in_one_pass
from tarmac.schemas import KPI_TABLES
from tarmac.sources.store import (
    INT_MAX,
    KpiStore,
    StoreError,
    path_exists,
    read_marker,
    write_marker,
)
from tarmac.sources.tables import bounded_broadcast

KPI_INPUT_COLUMNS = ["Origin", "Date", "Airline", "DayOfWeek", "ArrDelay", "Cancelled"]

StepHook = Callable[[str], None]


class JobStopped(RuntimeError):
    """Raised by a step hook to stop a job part-way (used to test restarts)."""


def _no_hook(_: str) -> None:
    return None


def _null_key() -> dict:
    return {
        "delays_by_airport": F.col("airport_code").isNull() | F.col("flight_date").isNull(),
        "delays_by_airline": F.col("airline").isNull(),
        "delays_by_weekday": F.col("day_of_week").isNull(),
    }


def _check_metrics() -> list:
    """Per table: rows with a NULL key and the largest count, as aggregates."""
    metrics = []
    for name, null_key in _null_key().items():
        mine = F.col("table_name") == name
        metrics.append(F.sum(F.when(mine & null_key, 1).otherwise(0)).alias(f"null_keys:{name}"))
        metrics.append(F.max(F.when(mine, F.col("total_flights"))).alias(f"max_flights:{name}"))
    return metrics


def stage_grouped_kpis(spark: SparkSession, flights: DataFrame, run_dir: str) -> DataFrame:
    """Compute the three groupings in one pass and keep them in the run folder."""
    grouped_path = f"{run_dir}/grouped"
    if not path_exists(spark, f"{grouped_path}/_SUCCESS"):
        clean = clean_flights(flights.select(*KPI_INPUT_COLUMNS))
        three_kpi_tables_in_one_pass(clean).write.mode("overwrite").parquet(grouped_path)
    return spark.read.parquet(grouped_path)


def grouped_checks(grouped: DataFrame) -> dict:
    """The key checks of all tables in one small job over the grouped rows."""
    return grouped.agg(*_check_metrics()).first().asDict()


def check_recorded(checks: dict) -> None:
    """Fail before any write when a table has a NULL key or a count above int.

    A key cannot repeat within one grouping's output, so NULL keys and the
    count range are all there is to check for grouped rows."""
    for name in _null_key():
        nulls = checks.get(f"null_keys:{name}") or 0
        largest = checks.get(f"max_flights:{name}")
        if nulls:
            raise StoreError(f"{name}: {nulls} row(s) with a NULL key")
        if largest is not None and largest > INT_MAX:
            raise StoreError(f"{name}: total_flights {largest} exceeds int")


def publish_kpis(spark: SparkSession, flights: DataFrame, store: KpiStore, run_dir: str,
                 on_step: StepHook = _no_hook) -> None:
    """Compute the KPI tables from ``flights`` and upsert them into ``store``.

    ``run_dir`` is this run's ledger; pass the same folder to resume a stopped
    run.  ``on_step`` is called with the name of each completed step.
    """
    grouped = stage_grouped_kpis(spark, flights, run_dir)
    on_step("grouped")
    check_recorded(grouped_checks(grouped))
    on_step("checked")
    batches = split_kpi_tables(grouped)
    for spec in KPI_TABLES:
        name = spec.name
        done = f"{run_dir}/done-{name}"
        if path_exists(spark, done):
            continue
        staged_marker = f"{run_dir}/staged-{name}"
        staged = read_marker(spark, staged_marker)
        if not staged:
            staged = store.stage_upsert(batches[name], name, checked=True)
            write_marker(spark, staged_marker, staged)
        on_step(f"staged:{name}")
        store.commit_staged(staged, name)
        write_marker(spark, done)
        on_step(f"committed:{name}")


def withdraw_files(flights: DataFrame, store: KpiStore, files: DataFrame) -> None:
    """Take the files in column ``source_file`` of ``files`` back out of the stored tables.

    ``flights`` has the records of all deliveries.  Only keys with flights in these files are
    written again, over what the other files say; keys that have no other flights are
    removed.  Doing it again changes nothing."""
    files = bounded_broadcast(files.select("source_file").distinct(), MAX_BROADCAST_FILES)
    clean = clean_flights(flights.select(*KPI_INPUT_COLUMNS, "source_file"))
    withdrawn, left = (
        split_kpi_tables(reliable_checkpoint(three_kpi_tables_in_one_pass(clean.join(files, "source_file", how))))
        for how in ("left_semi", "left_anti"))
    for spec in KPI_TABLES:
        touched = withdrawn[spec.name].select(*spec.key)
        store.upsert(left[spec.name].join(touched, list(spec.key), "left_semi"), spec.name, removed=touched)


def stored_table_summary(store: KpiStore) -> DataFrame:
    """One row per table: rows stored and the sum of their ``total_flights``."""
    parts = [
        store.read(spec.name).agg(
            F.lit(spec.name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_stored"),
            F.coalesce(F.sum(F.col("total_flights").cast("bigint")), F.lit(0)).cast("bigint")
            .alias("flights_stored"),
        )
        for spec in KPI_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_tables_as_rows(store: KpiStore) -> DataFrame:
    """The three tables in one result: table_name, key_1, key_2 and the measures."""
    measures = ["total_flights", "avg_delay_minutes", "delay_rate"]
    airport = store.read("delays_by_airport").select(
        F.lit("delays_by_airport").alias("table_name"),
        F.col("airport_code").alias("key_1"), F.col("flight_date").alias("key_2"), *measures)
    airline = store.read("delays_by_airline").select(
        F.lit("delays_by_airline").alias("table_name"),
        F.col("airline").alias("key_1"), F.lit(None).cast("string").alias("key_2"), *measures)
    weekday = store.read("delays_by_weekday").select(
        F.lit("delays_by_weekday").alias("table_name"),
        F.col("day_of_week").cast("string").alias("key_1"),
        F.lit(None).cast("string").alias("key_2"), *measures)
    return airport.unionByName(airline).unionByName(weekday)
