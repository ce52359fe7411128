"""Edge cases of storage, rounding, labels and dirty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions.labels import day_name
from tarmac.operators import reports
from tarmac.operators.clean import clean_flights
from tarmac.operators.kpis import delays_by_airline
from tarmac.schemas import DELAYS_BY_AIRPORT, TableSpec
from tarmac.sources.flights_csv import read_flights_csv
from tarmac.sources.store import KpiStore, StoreError, conform_to_table
from pyspark.sql import types as T

POINTS = TableSpec(
    "points",
    T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                  T.StructField("total_flights", T.IntegerType())]),
    key=("a", "b"),
)


def _store(spark, scratch, *specs):
    store = KpiStore(spark, scratch, tables=specs)
    store.create_kpi_tables()
    return store


def _points(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, total_flights bigint")


def test_upsert_replaces_matching_keys_and_keeps_others(spark, scratch):
    store = _store(spark, scratch, POINTS)
    store.upsert(_points(spark, [("001", "d1", 1), ("001", "d2", 2), ("002", "d1", 3)]), "points")
    store.upsert(_points(spark, [("001", "d2", 9)]), "points")
    expected = [("001", "d1", 1), ("001", "d2", 9), ("002", "d1", 3)]
    assert sorted(tuple(r) for r in store.read("points").collect()) == expected
    store.upsert(_points(spark, [("001", "d2", 9)]), "points")
    assert sorted(tuple(r) for r in store.read("points").collect()) == expected


def test_partitioned_upsert_rewrites_only_touched_airports(spark, scratch):
    store = _store(spark, scratch, DELAYS_BY_AIRPORT)
    first = spark.createDataFrame(
        [("001", "2024-01-01", 1, 1.0, 0.1), ("001", "2024-01-02", 2, 2.0, 0.2),
         ("002", "2024-01-01", 3, 3.0, 0.3)],
        "airport_code string, flight_date string, total_flights bigint, "
        "avg_delay_minutes double, delay_rate double")
    store.upsert(first, "delays_by_airport")
    store.upsert(first.where("airport_code = '001' AND flight_date = '2024-01-02'")
                 .withColumn("total_flights", F.lit(9).cast("bigint")), "delays_by_airport")
    rows = sorted(tuple(r) for r in store.read("delays_by_airport").collect())
    assert rows == [("001", "2024-01-01", 1, 1.0, 0.1), ("001", "2024-01-02", 9, 2.0, 0.2),
                    ("002", "2024-01-01", 3, 3.0, 0.3)]
    assert isinstance(store.read("delays_by_airport").schema["airport_code"].dataType, T.StringType)


def test_failed_batch_leaves_stored_rows_readable(spark, scratch):
    store = _store(spark, scratch, POINTS)
    store.upsert(_points(spark, [("x", "y", 1)]), "points")
    exploding = _points(spark, [("x", "z", 1)]).withColumn(
        "total_flights", F.raise_error(F.lit("stop")).cast("bigint"))
    with pytest.raises(Exception):
        store.upsert(exploding, "points")
    assert [tuple(r) for r in store.read("points").collect()] == [("x", "y", 1)]


@pytest.mark.parametrize("rows", [
    [(None, "d1", 1)],
    [("001", "d1", 1), ("001", "d1", 2)],
])
def test_bad_keys_fail_before_writing(spark, scratch, rows):
    store = _store(spark, scratch, POINTS)
    with pytest.raises(StoreError):
        store.upsert(_points(spark, rows), "points")
    assert store.read("points").count() == 0


def test_count_overflow_fails(spark, scratch):
    store = _store(spark, scratch, POINTS)
    with pytest.raises(StoreError):
        store.upsert(_points(spark, [("a", "b", 3_000_000_000)]), "points")


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("a", 1)], "airline string, total_flights bigint")
    spec = TableSpec("t", T.StructType([T.StructField("airline", T.StringType()),
                                        T.StructField("delay_rate", T.DoubleType())]), ("airline",))
    with pytest.raises(StoreError, match="delay_rate"):
        conform_to_table(df, spec)


def test_rounding_is_half_away_from_zero(spark):
    rows = [("a", d) for d in (0, 0, 0, 0, 0, 0, 0, 1)]  # mean 1/8
    rows += [("b", d) for d in (0, 0, 0, 0, 0, 0, 0, -1)]  # mean -1/8
    rows += [("c", d) for d in [1] * 23 + [0] * 17]  # mean 23/40
    flights = spark.createDataFrame(
        [(a, float(d), 0) for a, d in rows], "Airline string, ArrDelay double, Cancelled int")
    got = {r.airline: r.avg_delay_minutes for r in delays_by_airline(clean_flights(flights)).collect()}
    assert got == {"a": 0.13, "b": -0.13, "c": 0.58}
    severe = [("r", 61.0)] * 1 + [("r", 0.0)] * 31 + [("s", 61.0)] * 57 + [("s", 0.0)] * 743
    flights = spark.createDataFrame([(a, d, 0) for a, d in severe],
                                    "Airline string, ArrDelay double, Cancelled int")
    rates = {r.airline: r.delay_rate for r in delays_by_airline(clean_flights(flights)).collect()}
    assert rates == {"r": 0.0313, "s": 0.0713}


def test_percent_is_not_rounded_again(spark):
    kpis = spark.createDataFrame([("x", 0.07, 1.0, 1)],
                                 "airline string, delay_rate double, avg_delay_minutes double, "
                                 "total_flights int")
    assert reports.airline_report(kpis).first().delay_pct == 7.000000000000001


def test_unknown_weekdays_keep_their_row(spark):
    df = spark.createDataFrame([(0,), (8,), (None,), (1,)], "day_of_week int")
    got = sorted((r.day_of_week is None, r.day_of_week or 0, r.n)
                 for r in df.select("day_of_week", day_name().alias("n")).collect())
    assert got == [(False, 0, None), (False, 1, "Lundi"), (False, 8, None), (True, 0, None)]


def test_dirty_numbers_are_dropped(spark, tmp_path):
    # Made-up feed lines with unusable delays.
    (tmp_path / "f.csv").write_text(
        "Airline,ArrDelay,Cancelled\nA,NA,0\nA,NaN,0\nA,12,0\nA,70,0.00\nB,5,x\n")
    clean = clean_flights(read_flights_csv(spark, os.fspath(tmp_path)))
    assert sorted((r.Airline, float(r.ArrDelay)) for r in clean.collect()) == [("A", 12.0), ("A", 70.0)]


def test_header_only_input_gives_empty_reports_with_full_schema(spark, tmp_path):
    (tmp_path / "f.csv").write_text("DayOfWeek,Date,Airline,Origin,ArrDelay,Cancelled\n")
    clean = clean_flights(read_flights_csv(spark, os.fspath(tmp_path)))
    out = reports.airline_report(delays_by_airline(clean).withColumn(
        "total_flights", F.col("total_flights").cast("int")))
    assert out.count() == 0
    assert out.columns == ["airline", "delay_rate", "avg_delay_minutes", "total_flights", "delay_pct"]


def test_publish_refuses_null_keys_before_writing(spark, scratch):
    from tarmac.plans.publish import publish_kpis
    from tarmac.sources.store import fresh_store

    flights = spark.createDataFrame(
        [("AAA", "01-01-2024", None, 1, 5.0, 0), ("AAA", "01-01-2024", "Alpha", 1, 7.0, 0)],
        "Origin string, Date string, Airline string, DayOfWeek int, ArrDelay double, Cancelled int")
    store = fresh_store(spark, scratch)
    with pytest.raises(StoreError, match="delays_by_airline"):
        publish_kpis(spark, flights, store, f"{store.root}/_runs/one")
    assert store.read("delays_by_airport").count() == 0
    assert store.read("delays_by_airline").count() == 0
