"""The physical plans are the ones wanted at scale: filters and column
pruning reach the Parquet scan, each grouping shuffles once, the publish
job scans the flights once, and no Python runs in the KPI plans."""

from __future__ import annotations

import re

from tarmac.operators import kpis
from tarmac.operators.clean import clean_flights
from tarmac.plans.publish import KPI_INPUT_COLUMNS
from tarmac.sources.tables import read_flight_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(text: str, token: str) -> int:
    return text.count(token)


def test_kpi_scan_is_pruned_and_filtered(spark, small_dir):
    df = kpis.delays_by_airline(clean_flights(read_flight_rows(spark, small_dir)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(Cancelled), EqualTo(Cancelled,0), IsNotNull(ArrDelay)" in plan
    assert "ReadSchema: struct<Airline:string,ArrDelay:double,Cancelled:int>" in plan
    assert _count(plan, "Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_three_tables_from_one_scan_and_one_shuffle(spark, small_dir):
    flights = read_flight_rows(spark, small_dir).select(*KPI_INPUT_COLUMNS)
    plan = _plan(kpis.three_kpi_tables_in_one_pass(clean_flights(flights)))
    assert _count(plan, "FileScan parquet") == 1
    assert _count(plan, "Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_partial_aggregation_before_the_shuffle(spark, small_dir):
    df = kpis.delays_by_airport(clean_flights(read_flight_rows(spark, small_dir)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_missed_connections_compare_whole_records_once(spark, small_dir):
    """Both sides of the join read the few columns that they need, not the records again."""
    from tarmac.operators.turnarounds import missed_connections
    plan = _plan(missed_connections(read_flight_rows(spark, small_dir)))
    assert "CRSDepTime" not in plan and "source_file" not in plan


def test_airport_filter_prunes_stored_partitions(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from tarmac.plans.publish import publish_kpis
    from tarmac.sources.store import fresh_store

    store = fresh_store(spark, scratch)
    publish_kpis(spark, read_flight_rows(spark, small_dir), store, f"{store.root}/_runs/one")
    one = store.read("delays_by_airport").where(F.col("airport_code") == "VNR")
    plan = _plan(one)
    assert re.search(r"PartitionFilters: \[[^]]*coalesce\(airport_code[^]]* = VNR", plan)
    assert one.count() > 0
    assert one.where(F.col("airport_code") != "VNR").count() == 0


def test_report_preview_is_a_top_k(spark, small_dir):
    from tarmac.operators import reports
    df = reports.limit_airport_rows(kpis.delays_by_airport(clean_flights(read_flight_rows(spark, small_dir))))
    assert "TakeOrderedAndProject" in _plan(df)
