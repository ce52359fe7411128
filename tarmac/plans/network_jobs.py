"""Route-network and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import approx, graph
from tarmac.operators.clean import clean_flights
from tarmac.sources.tables import read_flight_rows


# --- the route network --------------------------------------------------------------

def hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least number of flights from the busiest origin to each reachable airport."""
    return graph.hops_from_hub(read_flight_rows(spark, data_dir))


HOPS_FROM_HUB_SQL = """WITH RECURSIVE hub AS (
  SELECT Origin FROM flight_rows WHERE Origin IS NOT NULL
  GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
e AS (SELECT DISTINCT Origin AS a, Dest AS b FROM flight_rows
      WHERE Cancelled = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL),
bfs(node, hops) AS (
  SELECT Origin, 0 FROM hub
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.node = e.a
  WHERE bfs.hops < (SELECT count(DISTINCT a) FROM e))
SELECT node AS airport_code, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node"""


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of airports in the network of flown rows."""
    return graph.weighted_pagerank(read_flight_rows(spark, data_dir))


def route_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with the smallest code of its connected part of the network."""
    return graph.connected_components(read_flight_rows(spark, data_dir))


ROUTE_CONNECTED_COMPONENTS_SQL = """WITH RECURSIVE e AS (
  SELECT Origin AS a, Dest AS b FROM flight_rows WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  UNION SELECT Dest, Origin FROM flight_rows WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
nodes AS (SELECT Origin AS n FROM flight_rows WHERE Origin IS NOT NULL
          UNION SELECT Dest FROM flight_rows WHERE Dest IS NOT NULL),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT n AS airport_code, min(r) AS component FROM reach GROUP BY n"""


# --- approximate statistics -----------------------------------------------------------

def approx_delay_quantiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 arrival delay per origin airport."""
    return approx.approx_delay_quantiles_by_airport(clean_flights(read_flight_rows(spark, data_dir)))


def approx_distinct_tails_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier code."""
    return approx.approx_distinct_tails_by_airline(read_flight_rows(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest routes with their row counts."""
    return approx.approx_top_routes(read_flight_rows(spark, data_dir))


APPROX_TOP_ROUTES_SQL = """SELECT Origin AS origin_code, Dest AS dest_code, count(*) AS approx_rows
FROM flight_rows GROUP BY 1, 2 ORDER BY approx_rows DESC, origin_code, dest_code LIMIT 20"""


def sampled_airline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline delay KPIs estimated from a 10% sample of clean flights."""
    return approx.sampled_airline_kpis(clean_flights(read_flight_rows(spark, data_dir)))
