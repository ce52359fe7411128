"""Tables that bring deliveries together, on small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators.conformed import conform_flights
from tarmac.operators.restatements import restate_airport_days
from tarmac.schemas import AIRPORT_DAY_FIGURES, AIRPORTS_SCHEMA, CARRIERS_SCHEMA, FLIGHT_ROWS_SCHEMA
from tarmac.sources.store import KpiStore, list_dirs


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _loaded(day, file, delays, origin="AAA"):
    return [dict(Origin=origin, Date="01-03-2024", ArrDelay=delay, Cancelled=0, source_file=file,
                 loaded_at=dt.datetime(2024, 3, day, 6)) for delay in delays]


@pytest.mark.parametrize("apart", ["days", "months"])
def test_revisions_count_changed_removed_and_restored_figures(spark, scratch, apart):
    """Whether the load days fall into one upsert or into one each."""
    rows = [*_loaded(2, "f1", [70.0, 0.0]),
            *_loaded(3, "f1", [70.0, 0.0]),             # the same again: no revision
            *_loaded(4, "f2", [0.0, 0.0]),              # more flights
            *_loaded(5, "f2", [9.0], origin="BBB"),     # f2 no longer has AAA
            *_loaded(2, "f3", [5.0], origin="CCC"),
            *_loaded(4, "f3", [5.0], origin="DDD"),     # CCC is gone ...
            *_loaded(6, "f3", [5.0], origin="CCC")]     # ... and back; DDD is gone
    flights = _frame(spark, FLIGHT_ROWS_SCHEMA, rows)
    if apart == "months":
        flights = flights.withColumn("loaded_at", F.timestamp_add(
            "MONTH", F.dayofmonth("loaded_at") - 3, F.lit("2024-03-03").cast("timestamp_ntz")))
    store = KpiStore(spark, scratch, tables=(AIRPORT_DAY_FIGURES,))
    store.create_kpi_tables()
    restate_airport_days(flights, store)
    figures = store.read("airport_day_figures")
    got = {r.airport_code: (r.first_run.day if apart == "days" else r.first_run.month, r.first_total_flights,
                            r.first_delay_rate, r.total_flights, r.delay_rate, r.revisions)
           for r in figures.where("total_flights IS NOT NULL").collect()}
    assert got == {"AAA": (2, 2, 0.5, 2, 0.5, 2), "BBB": (5, 1, 0.0, 1, 0.0, 0),
                   "CCC": (2, 1, 0.0, 1, 0.0, 2)}
    if apart == "months":
        table = store.table_dir("airport_day_figures")
        assert list_dirs(spark, f"{table}/{list_dirs(spark, table)[-1]}") == ["airport_code=CCC", "airport_code=DDD"]


def test_every_record_is_a_flight_or_quarantined(spark):
    flight = dict(Date="01-03-2024", UniqueCarrier="XX", FlightNum=7, TailNum="UNKNOW", Origin="AAA",
                  Dest="BBB", CRSDepTime=900, ArrDelay=float("nan"))
    rows = [flight, flight | dict(Date="2024-03-01", Origin=" aaa ", TailNum="", ArrDelay=None),
            flight | dict(Date="31-02-2024"), flight | dict(UniqueCarrier=None),
            flight | dict(Origin="ZZZ"), flight | dict(Dest=None), flight | dict(Dest=None)]
    carriers = _frame(spark, CARRIERS_SCHEMA, [dict(carrier_code="XX", carrier_name="Example Air")])
    airports = _frame(spark, AIRPORTS_SCHEMA, [dict(airport_code="AAA"), dict(airport_code="BBB")])
    got = conform_flights(_frame(spark, FLIGHT_ROWS_SCHEMA, rows), carriers, airports).collect()
    assert {r.reason: r.records for r in got} == {
        None: 2, "bad_date": 1, "unknown_carrier": 1, "unknown_origin": 1, "unknown_dest": 2}
    valid = next(r for r in got if r.reason is None)
    assert (valid.origin_code, valid.carrier_name, valid.tail_number, valid.arr_delay) == \
        ("AAA", "Example Air", None, None)
