"""Sketch-based answers stay within their stated error bounds."""

from __future__ import annotations

import duckdb

from tarmac.operators import approx
from tarmac.operators.clean import clean_flights
from tarmac.operators.kpis import delays_by_airline


def _flights(spark, d):
    return spark.read.parquet(f"{d}/flight_rows.parquet")


def test_quantile_ranks_within_one_percent(spark, medium_dir):
    clean = clean_flights(_flights(spark, medium_dir))
    got = {r.airport_code: r for r in approx.approx_delay_quantiles_by_airport(clean).collect()}
    values = {}
    for origin, delay in duckdb.connect().execute(
            f"SELECT Origin, ArrDelay FROM '{medium_dir}/flight_rows.parquet' WHERE Cancelled = 0 "
            "AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)").fetchall():
        values.setdefault(origin, []).append(delay)
    assert set(got) == set(values)
    for code, vals in values.items():
        n = len(vals)
        assert got[code].flights == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_tails_within_five_percent(spark, medium_dir):
    got = {r.carrier_code: r.approx_tails
           for r in approx.approx_distinct_tails_by_airline(_flights(spark, medium_dir)).collect()}
    exact = dict(duckdb.connect().execute(
        f"SELECT UniqueCarrier, count(DISTINCT TailNum) FROM '{medium_dir}/flight_rows.parquet' "
        "WHERE TailNum IS NOT NULL AND TailNum NOT IN ('', 'UNKNOW') GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sampled_kpis_close_to_full_kpis(spark, medium_dir):
    clean = clean_flights(_flights(spark, medium_dir))
    full = {r.airline: r for r in delays_by_airline(clean).collect()}
    sampled = approx.sampled_airline_kpis(clean, fraction=0.5, seed=3).collect()
    assert sampled
    for r in sampled:
        truth = full[r.airline]
        if r.sampled_flights >= 200:
            assert abs(r.delay_rate - truth.delay_rate) <= 4 * max(r.delay_rate_margin, 0.005)
            assert abs(r.est_total_flights - truth.total_flights) <= 0.25 * truth.total_flights


def test_sample_fraction_is_checked(spark, small_dir):
    clean = clean_flights(_flights(spark, small_dir))
    try:
        approx.sampled_airline_kpis(clean, fraction=0)
    except ValueError:
        return
    raise AssertionError("a zero fraction must be refused")


def test_top_routes_are_exact(spark, small_dir):
    got = [tuple(r) for r in approx.approx_top_routes(_flights(spark, small_dir)).collect()]
    want = duckdb.connect().execute(
        f"SELECT Origin, Dest, count(*) FROM '{small_dir}/flight_rows.parquet' GROUP BY 1, 2 "
        "ORDER BY 3 DESC, 1, 2 LIMIT 20").fetchall()
    assert got == [tuple(w) for w in want]
