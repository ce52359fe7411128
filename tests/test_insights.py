"""Journeys, stands, summaries and alerts against plain versions, on flights made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from tarmac.operators import connections, graph, summaries
from tarmac.sources.tables import read_flight_rows


def test_earliest_arrivals_equal_a_connection_scan(spark, monkeypatch):
    """A day of many short flights, so that travellers change planes often."""
    rng = random.Random(4)
    codes = [f"P{i:02}" for i in range(25)]
    rows = []
    for _ in range(900):
        leaves = rng.randrange(24 * 60)
        arrives = (leaves + rng.randrange(10, 90)) % 1440
        rows.append(("05-03-2024", rng.choice(codes), rng.choice(codes), leaves // 60 * 100 + leaves % 60,
                     arrives // 60 * 100 + arrives % 60, float(rng.randrange(-5, 60)), float(rng.randrange(-5, 90)),
                     rng.choice([0, 0, 0, 1])))
    rows += [("05-03-2024", "P00", "P01", 1200, 1300, None, float("nan"), 0)] * 60
    df = spark.createDataFrame(rows, "Date string, Origin string, Dest string, CRSDepTime int, CRSArrTime int, "
                                     "DepDelay double, ArrDelay double, Cancelled int")

    def scan(flown):
        legs = []
        for _, origin, dest, leaves, arrives, late_off, late_on, cancelled in rows:
            leaves, arrives = (t // 100 * 60 + t % 100 for t in (leaves, arrives + 2400 * (arrives < leaves)))
            if not flown:
                legs.append((leaves, arrives, origin, dest))
            elif not cancelled and late_off is not None and late_on == late_on:
                legs.append((leaves + late_off, arrives + late_on, origin, dest))
        best, changed = {"P00": -10 ** 6}, True
        while changed:
            changed = False
            for leaves, arrives, origin, dest in legs:
                if best.get(origin, 10 ** 6) + 30 <= leaves and arrives < best.get(dest, 10 ** 6):
                    best[dest], changed = arrives, True
        day = dt.datetime(2024, 3, 5)
        return {code: day + dt.timedelta(minutes=at) for code, at in best.items() if code != "P00"}

    found = connections.earliest_arrivals_from_hub(df).collect()
    assert {r.airport_code: r.scheduled_arrival for r in found} == scan(False)
    assert {r.airport_code: r.actual_arrival for r in found if r.actual_arrival} == scan(True)
    assert connections.earliest_arrivals_from_hub(df.limit(0)).count() == 0
    # Many improved times are joined by a shuffle instead.
    monkeypatch.setattr(connections, "MAX_BROADCAST_CHANGES", 3)
    assert sorted(connections.earliest_arrivals_from_hub(df).collect()) == sorted(found)


def test_flights_are_not_held_in_memory_to_be_timed(spark, small_dir):
    """Neither grouped nor sorted, as a task would then need memory for all flights that it reads."""
    plan = connections.timed_legs(read_flight_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Sort" not in plan


def test_route_dependence_equals_a_count_of_all_shortest_routes(spark):
    rng = random.Random(9)
    links = {(rng.randrange(14), rng.randrange(14)) for _ in range(38)}
    rows = [(f"{a} ", f" n{b}".replace("n", ""), 0) for a, b in links] + [("x", "Y ", 1), ("z", "Z", 0)]
    onward = defaultdict(set)
    for a, b in links:
        if a != b:
            onward[str(a)].add(str(b))
    nodes = {str(code) for link in links for code in link} | {"Z"}

    def routes(start):
        """Steps to each airport and number of shortest routes there."""
        steps, counts, queue = {start: 0}, defaultdict(int, {start: 1}), deque([start])
        while queue:
            node = queue.popleft()
            for other in onward[node]:
                if other not in steps:
                    steps[other] = steps[node] + 1
                    queue.append(other)
                if steps[other] == steps[node] + 1:
                    counts[other] += counts[node]
        return steps, counts

    every = {node: routes(node) for node in nodes}
    expected = {}
    for via in nodes:
        expected[via] = sum(
            every[s][1][via] * every[via][1][t] / every[s][1][t]
            for s in nodes - {via} for t in every[s][0].keys() - {s, via}
            if via in every[s][0] and t in every[via][0]
            and every[s][0][via] + every[via][0][t] == every[s][0][t])
    df = spark.createDataFrame(rows, "Origin string, Dest string, Cancelled int")
    found = {r.airport_code: r.dependence for r in graph.route_dependence(df).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[node] - expected[node]) < 1e-9 for node in nodes)


def test_quantiles_of_any_period_come_from_daily_summaries(spark, scratch):
    delays = F.pmod(F.xxhash64("id"), F.lit(997)) * F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7)) - 20
    flights = spark.range(400_000).select(
        F.when(F.col("id") % 100 == 0, "QUIET").otherwise("HUB").alias("Origin"),
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 60).cast("int")), "dd-MM-yyyy")
        .alias("Date"), delays.cast("double").alias("ArrDelay"), F.lit(0).alias("Cancelled"))
    flights = flights.union(spark.createDataFrame(
        [("HUB", "31-02-2024", 5.0, 0), ("HUB", "01-01-2024", float("nan"), 0), ("ONE", "2024-03-01", 7.0, 0)],
        flights.schema))
    daily = summaries.daily_delay_summaries(flights)
    daily.write.parquet(scratch)
    stored = spark.read.schema(daily.schema).parquet(scratch)
    assert stored.agg(F.max(F.octet_length("delays"))).first()[0] < 40_000
    values = defaultdict(list)
    for row in flights.where("NOT isnan(ArrDelay) AND Date <> '31-02-2024'").collect():
        values[row.Origin].append(row.ArrDelay)
    for row in summaries.delay_quantiles(stored, F.lit("all")).collect():
        own = values[row.airport_code]
        assert row.flights == len(own)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in own
            assert sum(v < value for v in own) <= (share + 0.01) * len(own)
            assert sum(v <= value for v in own) >= (share - 0.01) * len(own)
