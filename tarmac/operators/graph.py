"""The route network: airports are nodes, flown rows are directed edges.

The flight feed is first reduced to its distinct (weighted) edges by one
aggregation; the iterative algorithms then run on that edge table, one join
and one aggregation per step.  The edge table is checkpointed once (reliable
checkpoint in the session's checkpoint folder), and the per-node state after
every step, so lineage stays short and a lost executor only costs the
current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.components import component_labels
from tarmac.operators.components import reliable_checkpoint as _checkpoint


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row: the Origin with the most rows, ties to the smallest code."""
    return flights.where(F.col("Origin").isNotNull()).groupBy("Origin").count() \
        .orderBy(F.desc("count"), F.asc("Origin")).limit(1).select(F.col("Origin").alias("node"))


def hops_from(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Breadth-first search: least number of edges from ``start`` (one ``node``
    row) to every reachable node.  ``edges`` has ``src, dst``."""
    visited = _checkpoint(start.select("node", F.lit(0).alias("hops")))
    frontier = visited
    step = 0
    while True:
        step += 1
        reached = frontier.join(edges, frontier["node"] == edges["src"]) \
            .select(F.col("dst").alias("node")).distinct()
        new = _checkpoint(reached.join(visited, "node", "left_anti")
                          .select("node", F.lit(step).alias("hops")))
        if new.isEmpty():
            break
        visited = _checkpoint(visited.unionByName(new))
        frontier = new
    return visited


def hops_from_hub(flights: DataFrame) -> DataFrame:
    """Flights needed to reach each airport from the busiest origin, over
    non-cancelled rows (Origin -> Dest)."""
    flown = flights.where(F.col("Cancelled") == 0)
    edges = _checkpoint(flown.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
                        .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
                        .distinct())
    hub = busiest_origin(flights)
    return hops_from(edges, hub).select(F.col("node").alias("airport_code"),
                                        F.col("hops").cast("int"))


def weighted_pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      check_every: int = 5) -> DataFrame:
    """Weighted PageRank of the network of non-cancelled rows.

    PR(v) = (1 - d) / N + d * (sum_u PR(u) w(u, v) / W(u) + dangling / N),
    where ``dangling`` is the rank held by nodes without outgoing rows.  Power
    iteration until the L1 change is below ``tol``; ranks sum to 1.
    """
    flown = flights.where((F.col("Cancelled") == 0) & F.col("Origin").isNotNull()
                          & F.col("Dest").isNotNull())
    weights = flown.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = _checkpoint(weights.join(out_weight, "src")
                        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = _checkpoint(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
              "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport_code"),
                            F.lit(None).cast("double").alias("pagerank"))
    ranks = _checkpoint(nodes.select("node", "dangling", F.lit(1.0 / n).alias("pr")))
    step = 0
    while True:
        step += 1
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("pr"), F.lit(0.0)).alias("dm"))
        flow = ranks.join(edges, ranks["node"] == edges["src"]) \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("pr") * F.col("p")).alias("inflow"))
        updated = (
            ranks.select("node", "dangling", F.col("pr").alias("old"))
            .join(flow, "node", "left")
            .crossJoin(F.broadcast(dangling_mass))
            .select("node", "dangling", "old",
                    (F.lit((1 - damping) / n)
                     + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dm") / n))
                    .alias("pr"))
        )
        updated = _checkpoint(updated)
        ranks = updated.select("node", "dangling", "pr")
        if step % check_every == 0:
            change = updated.agg(F.sum(F.abs(F.col("pr") - F.col("old")))).first()[0]
            if change < tol:
                break
    return ranks.select(F.col("node").alias("airport_code"), F.col("pr").alias("pagerank"))


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport with the smallest code (binary order) connected to it, every
    row linking its Origin and Dest in both directions.

    Codes without a partner are a component of their own."""
    pairs = flights.select(F.col("Origin").alias("a"), F.col("Dest").alias("b")).distinct()
    codes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")) \
        .where(F.col("node").isNotNull()).distinct()
    return codes.join(component_labels(pairs), "node", "left").select(
        F.col("node").alias("airport_code"), F.coalesce("component", "node").alias("component"))


def route_dependence(flights: DataFrame) -> DataFrame:
    """``airport_code, dependence``: how many journeys between other airports need each airport.

    For each pair of airports, the share of their shortest routes that pass through counts
    (betweenness).  Shortest routes are counted outwards from all airports at once, one flight a
    step; what depends on an airport is then added up backwards along the same steps (Brandes).
    Codes count without surrounding spaces and in upper case."""
    links = _checkpoint(flights.where(F.col("Cancelled") == 0).select(
        F.upper(F.trim("Origin")).alias("src"), F.upper(F.trim("Dest")).alias("dst")).distinct())
    airports = _checkpoint(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    links = links.where("src <> dst")
    steps = [_checkpoint(airports.select(F.col("node").alias("start"), "node", F.lit(1.0).alias("routes")))]
    seen = steps[0].select("start", "node")
    while True:
        onward = steps[-1].join(links, F.col("node") == F.col("src")) \
            .groupBy("start", F.col("dst").alias("node")).agg(F.sum("routes").alias("routes"))
        step = _checkpoint(onward.join(seen, ["start", "node"], "left_anti"))
        if step.isEmpty():
            break
        steps.append(step)
        seen = seen.union(step.select("start", "node"))
    behind = steps[-1].withColumn("needs", F.lit(0.0))
    needed = [behind]
    for step in reversed(steps[1:-1]):
        part = behind.select("start", F.col("node").alias("dst"), ((1 + F.col("needs")) / F.col("routes")).alias("part"))
        passed = part.join(links, "dst").groupBy("start", F.col("src").alias("node")).agg(F.sum("part").alias("part"))
        behind = _checkpoint(step.join(passed, ["start", "node"], "left").select(
            "start", "node", "routes", (F.col("routes") * F.coalesce("part", F.lit(0.0))).alias("needs")))
        needed.append(behind)
    total = needed[0]
    for part in needed[1:]:
        total = total.union(part)
    total = total.where("start <> node").groupBy("node").agg(F.sum("needs").alias("needs"))
    return airports.join(total, "node", "left").select(
        F.col("node").alias("airport_code"), F.coalesce("needs", F.lit(0.0)).alias("dependence"))
