"""Hand-computed results on a twelve-row CSV, read with a header and inferred types."""

from __future__ import annotations

import os

import pytest

from tarmac.operators import kpis, reports
from tarmac.operators.clean import clean_flights
from tarmac.sources.flights_csv import read_flights_csv

# Invented flights: one of each case the KPIs must get right.
EDGE_CSV = """DayOfWeek,Date,Airline,Origin,ArrDelay,Cancelled,Note
3,31-01-2024,Alpha Air,AAA,60,0,on the threshold
3,31-01-2024,Alpha Air,AAA,61,0,just over
3,31-01-2024,"Beta, Inc.",AAA,-10,0,early and a quoted comma
4,01-02-2024,Alpha Air,AAA,0,0,on time
4,01-02-2024,"Beta, Inc.",BBB,120,0,duplicate
4,01-02-2024,"Beta, Inc.",BBB,120,0,duplicate
7,04-02-2024,Gamma,BBB,300,0,outlier
7,04-02-2024,Gamma,BBB,5,0,minor delay
7,04-02-2024,Gamma,CCC,-4,0,negative group mean
1,05-02-2024,Omega,DDD,500,1,cancelled
1,05-02-2024,Omega,DDD,,0,null delay
1,05-02-2024,Omega,DDD,90,,null cancellation flag
"""


@pytest.fixture(scope="module")
def edge_flights(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    (folder / "flights.csv").write_text(EDGE_CSV)
    return clean_flights(read_flights_csv(spark, os.fspath(folder)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nine_rows_survive(edge_flights):
    assert edge_flights.count() == 9
    assert edge_flights.where("Airline = 'Omega' OR Origin = 'DDD' OR DayOfWeek = 1").count() == 0


def test_by_airport(edge_flights):
    assert _rows(kpis.delays_by_airport(edge_flights)) == sorted([
        ("AAA", "31-01-2024", 3, 1, 37.0, 0.3333),
        ("AAA", "01-02-2024", 1, 0, 0.0, 0.0),
        ("BBB", "04-02-2024", 2, 1, 152.5, 0.5),
        ("BBB", "01-02-2024", 2, 2, 120.0, 1.0),
        ("CCC", "04-02-2024", 1, 0, -4.0, 0.0),
    ])


def test_by_airline(edge_flights):
    assert _rows(kpis.delays_by_airline(edge_flights)) == sorted([
        ("Alpha Air", 3, 1, 40.33, 0.3333),
        ("Beta, Inc.", 3, 2, 76.67, 0.6667),
        ("Gamma", 3, 1, 100.33, 0.3333),
    ])


def test_by_weekday(edge_flights):
    assert _rows(kpis.delays_by_weekday(edge_flights)) == sorted([
        (3, 3, 1, 37.0, 0.3333),
        (4, 3, 2, 80.0, 0.6667),
        (7, 3, 1, 100.33, 0.3333),
    ])


def test_report_orders(edge_flights):
    airlines = kpis.delays_by_airline(edge_flights)
    by_pct = [r.airline for r in reports.airline_report(airlines).collect()]
    by_mean = [r.airline for r in reports.airline_report(airlines, by="avg_delay_minutes").collect()]
    assert by_pct == ["Beta, Inc.", "Alpha Air", "Gamma"]
    assert by_mean == ["Gamma", "Beta, Inc.", "Alpha Air"]
    days = [r.day_name for r in reports.weekday_report(kpis.delays_by_weekday(edge_flights)).collect()]
    assert days == ["Mercredi", "Jeudi", "Dimanche"]
    preview = [(r.airport_code, r.flight_date)
               for r in reports.airport_report(kpis.delays_by_airport(edge_flights)).collect()]
    assert preview == [("AAA", "31-01-2024"), ("AAA", "01-02-2024"), ("BBB", "04-02-2024"),
                       ("BBB", "01-02-2024"), ("CCC", "04-02-2024")]
