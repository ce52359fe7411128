"""Route-network jobs against small brute-force computations."""

from __future__ import annotations

from collections import deque

import duckdb
import numpy as np

from tarmac.operators import graph


def _flights(spark, rows):
    return spark.createDataFrame(rows, "Origin string, Dest string, Cancelled int")


# Invented routes: a hub with a chain, a dangling node, an isolated pair.
ROUTES = [("HUB", "A", 0), ("HUB", "A", 0), ("A", "B", 0), ("B", "C", 0), ("HUB", "D", 1),
          ("C", "HUB", 0), ("X", "Y", 0), ("HUB", "E", 0), ("E", "F", None), ("a", "HUB", 0)]


def test_hops_from_hub(spark):
    got = {r.airport_code: r.hops for r in graph.hops_from_hub(_flights(spark, ROUTES)).collect()}
    assert got == {"HUB": 0, "A": 1, "E": 1, "B": 2, "C": 3}


def test_components(spark):
    got = {r.airport_code: r.component
           for r in graph.connected_components(_flights(spark, ROUTES)).collect()}
    assert got["X"] == "X" and got["Y"] == "X"
    assert {got[n] for n in ["HUB", "A", "B", "C", "D", "E", "F", "a"]} == {"A"}


def _numpy_pagerank(rows, damping=0.85):
    weights = {}
    for o, d, c in rows:
        if c == 0:
            weights[(o, d)] = weights.get((o, d), 0) + 1
    nodes = sorted({n for k in weights for n in k})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (o, d), w in weights.items():
        m[idx[d], idx[o]] += w
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    n = len(nodes)
    pr = np.full(n, 1 / n)
    for _ in range(5000):
        new = (1 - damping) / n + damping * (p @ pr + pr[out == 0].sum() / n)
        if np.abs(new - pr).sum() < 1e-15:
            pr = new
            break
        pr = new
    return {k: pr[i] for k, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    got = {r.airport_code: r.pagerank for r in graph.weighted_pagerank(_flights(spark, ROUTES)).collect()}
    want = _numpy_pagerank(ROUTES)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_on_delivered_flights(spark, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flight_rows.parquet")
    got = {r.airport_code: r.pagerank for r in graph.weighted_pagerank(flights).collect()}
    rows = duckdb.connect().execute(
        f"SELECT Origin, Dest, Cancelled FROM '{small_dir}/flight_rows.parquet' "
        "WHERE Cancelled = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL").fetchall()
    want = _numpy_pagerank(rows)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_hops_match_breadth_first_search(spark, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flight_rows.parquet")
    got = {r.airport_code: r.hops for r in graph.hops_from_hub(flights).collect()}
    con = duckdb.connect()
    path = f"'{small_dir}/flight_rows.parquet'"
    hub = con.execute(f"SELECT Origin FROM {path} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0][0]
    adj = {}
    for a, b in con.execute(f"SELECT DISTINCT Origin, Dest FROM {path} WHERE Cancelled = 0").fetchall():
        adj.setdefault(a, set()).add(b)
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    assert got == dist
