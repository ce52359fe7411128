"""Deliveries applied one load period at a time leave the same tables as all
deliveries applied as one ordered batch, and as a plain replay in Python."""

from __future__ import annotations

import datetime as dt

from tarmac.operators import deliveries
from tarmac.plans.store_jobs import apply_deliveries
from tarmac.schemas import FLIGHT_ROWS_SCHEMA
from tarmac.sources.store import fresh_store

T0 = dt.datetime(2024, 5, 1, 3, 0)


def _flight(origin, date, airline, delay, day, source, cancelled=0):
    row = {f.name: None for f in FLIGHT_ROWS_SCHEMA.fields}
    row.update(Origin=origin, Date=date, Airline=airline, ArrDelay=delay, Cancelled=cancelled,
               source_file=source, loaded_at=T0 + dt.timedelta(days=day))
    return tuple(row[f.name] for f in FLIGHT_ROWS_SCHEMA.fields)


# Invented deliveries over four load days; f1 is delivered again on day 3.
ROWS = [
    _flight("AAA", "01-05-2024", "Alpha", 70.0, 0, "f1"),
    _flight("AAA", "01-05-2024", "Alpha", 10.0, 0, "f1"),
    _flight("BBB", "01-05-2024", "Beta", 5.0, 0, "f1"),
    _flight("AAA", "02-05-2024", "Alpha", 90.0, 1, "f2"),
    _flight("AAA", "01-05-2024", "Beta", 0.0, 1, "f2", cancelled=1),
    _flight("AAA", "01-05-2024", "Alpha", 61.0, 3, "f1"),
    _flight("CCC", "03-05-2024", "Gamma", -3.0, 3, "f3"),
]


def _replay(keys):
    """Apply the deliveries one by one in load order with plain Python."""
    table = {}
    deliveries = sorted({(r[-1], r[-2]) for r in ROWS})
    names = [f.name for f in FLIGHT_ROWS_SCHEMA.fields]
    for loaded_at, source in deliveries:
        groups = {}
        for r in ROWS:
            rec = dict(zip(names, r))
            if (rec["loaded_at"], rec["source_file"]) != (loaded_at, source):
                continue
            if rec["Cancelled"] != 0 or rec["ArrDelay"] is None:
                continue
            groups.setdefault(tuple(rec[k] for k in keys), []).append(rec["ArrDelay"])
        for key, delays in groups.items():
            table[key] = len(delays)
    return table


def test_chunked_equals_one_batch_equals_replay(spark, scratch):
    flights = spark.createDataFrame(ROWS, FLIGHT_ROWS_SCHEMA)
    for table, keys in [("delays_by_airline", {"airline": "Airline"}),
                        ("delays_by_airport", {"airport_code": "Origin", "flight_date": "Date"})]:
        results = []
        for chunk in (None, "day"):
            store = fresh_store(spark, f"{scratch}/{table}-{chunk}")
            apply_deliveries(spark, flights, store, table, keys, chunk=chunk)
            results.append(sorted(tuple(r) for r in store.read(table).collect()))
        assert results[0] == results[1]
        counts = {tuple(r[:len(keys)]): r[len(keys)] for r in results[0]}
        assert counts == _replay(list(keys.values()))


def test_open_versions_equal_the_upserted_table(spark, small_dir):
    from tarmac.plans.store_jobs import airline_kpi_history, upsert_airline_kpis_by_delivery
    history = airline_kpi_history(spark, small_dir)
    current = sorted(tuple(r) for r in history.where("valid_to IS NULL")
                     .select("airline", "total_flights", "avg_delay_minutes", "delay_rate").collect())
    final = sorted(tuple(r) for r in upsert_airline_kpis_by_delivery(spark, small_dir).collect())
    assert current == final
    closed = history.where("valid_to IS NOT NULL").where("valid_to <= valid_from").count()
    assert closed == 0


def test_more_records_are_compared_by_more_tasks(spark, monkeypatch):
    """What one task compares stays the same when the table grows, and copies still meet."""
    monkeypatch.setattr(deliveries, "RECORDS_PER_TASK", 10)
    nan, rows = float("nan"), []
    for number in range(150):
        for day in (2, 0, 1):
            rows.append(_flight("AAA", "01-05-2024", f"Line {number}", nan if number % 2 else None, day, "f1"))
    kept = deliveries.dedupe_flight_rows(spark.createDataFrame(rows, FLIGHT_ROWS_SCHEMA))
    assert kept.rdd.getNumPartitions() == 46
    assert sorted((r.Airline, r.loaded_at) for r in kept.collect()) == \
        sorted((f"Line {number}", T0) for number in range(150))
