"""Laws of the KPI tables over generated flights."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators import kpis
from tarmac.operators.clean import clean_flights
from tarmac.plans.publish import publish_kpis, stored_tables_as_rows
from tarmac.sources.store import fresh_store

SCHEMA = "Origin string, Date string, Airline string, DayOfWeek int, ArrDelay double, Cancelled int"

flights_strategy = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "aaa", " AAA"]),
        st.sampled_from(["01-01-2024", "2024-01-01", "02-01-2024"]),
        st.sampled_from(["Alpha", "ALPHA", "Beta "]),
        st.integers(1, 7),
        st.one_of(st.none(), st.just(float("nan")), st.integers(-30, 200).map(float)),
        st.one_of(st.none(), st.sampled_from([0, 0, 0, 1])),
    ),
    min_size=0, max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=flights_strategy, threshold=st.integers(0, 120))
def test_groupings_agree_and_rates_are_rates(spark, rows, threshold):
    clean = clean_flights(spark.createDataFrame(rows, SCHEMA), threshold=threshold)
    expected = sum(1 for r in rows if r[5] == 0 and r[4] is not None and r[4] == r[4])
    totals = []
    for grouping in (kpis.delays_by_airport, kpis.delays_by_airline, kpis.delays_by_weekday):
        out = grouping(clean)
        stats = out.agg(F.coalesce(F.sum("total_flights"), F.lit(0)).alias("n"),
                        F.coalesce(F.sum("delayed_flights"), F.lit(0)).alias("d"),
                        F.coalesce(F.min("delay_rate"), F.lit(0.0)).alias("lo"),
                        F.coalesce(F.max("delay_rate"), F.lit(0.0)).alias("hi")).first()
        totals.append((stats.n, stats.d))
        assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert len(set(totals)) == 1 and totals[0][0] == expected
    higher = kpis.delays_by_airline(clean_flights(spark.createDataFrame(rows, SCHEMA),
                                                  threshold=threshold + 10))
    lower = {r.airline: r.delay_rate for r in kpis.delays_by_airline(clean).collect()}
    assert all(r.delay_rate <= lower[r.airline] for r in higher.collect())


def test_publishing_twice_equals_publishing_once(spark, scratch, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flight_rows.parquet")
    store = fresh_store(spark, scratch)
    publish_kpis(spark, flights, store, f"{store.root}/_runs/one")
    once = sorted(tuple(r) for r in stored_tables_as_rows(store).collect())
    publish_kpis(spark, flights, store, f"{store.root}/_runs/two")
    twice = sorted(tuple(r) for r in stored_tables_as_rows(store).collect())
    assert once == twice
