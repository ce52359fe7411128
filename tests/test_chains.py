"""Longest runs of late departures against a plain ordered scan."""

from __future__ import annotations

import random

from tarmac.operators.chains import late_aircraft_chains
from tarmac.schemas import FLIGHT_ROWS_SCHEMA


def _leg(tail, date, crs, dep, delay, flight):
    row = {f.name: None for f in FLIGHT_ROWS_SCHEMA.fields}
    row.update(TailNum=tail, Date=date, CRSDepTime=crs, DepTime=dep, DepDelay=delay,
               FlightNum=flight, Origin="AAA", Dest="BBB", Cancelled=0)
    return tuple(row[f.name] for f in FLIGHT_ROWS_SCHEMA.fields)


def _longest(legs):
    """Legs as (scheduled, actual, flight number, delay), scanned in that order."""
    best = cur = 0
    for _, _, _, delay in sorted(legs):
        cur = cur + 1 if delay >= 15 else 0
        best = max(best, cur)
    return best


def test_runs_across_minutes_and_within_a_minute(spark):
    # Made-up rotations: many legs share a scheduled minute, runs cross minutes.
    rng = random.Random(7)
    rows, by_day = [], {}
    for tail in ["T1", "T2", "T3"]:
        for date in ["01-01-2024", "02-01-2024"]:
            for k in range(60):
                crs = 600 + 5 * rng.randint(0, 8)
                dep = crs + rng.randint(-5, 40)
                delay = float(rng.choice([0, 5, 15, 20, 60]))
                rows.append(_leg(tail, date, crs, dep, delay, k))
                by_day.setdefault((tail, date), []).append((crs, dep, delay, k))
    rows.append(_leg("UNKNOW", "01-01-2024", 700, 720, 30.0, 1))
    got = {(r.tail_number, r.flight_date): (r.legs, r.delayed_legs, r.longest_delayed_run)
           for r in late_aircraft_chains(spark.createDataFrame(rows, FLIGHT_ROWS_SCHEMA)).collect()}
    want = {}
    for key, legs in by_day.items():
        ordered = [(c, d, f, dl) for c, d, dl, f in legs]
        want[key] = (len(legs), sum(1 for x in legs if x[2] >= 15), _longest(ordered))
    assert got == want
