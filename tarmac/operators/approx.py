"""Cheap answers at scale: sketches, exact top-k by aggregation, and sampling.

Each is one pass over the feed with a mergeable per-task state:
``percentile_approx`` (a quantile summary per group), ``approx_count_distinct``
(HyperLogLog++ registers per group), and per-route counts that are
partially aggregated before the shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.measures import kpi_measures, round_measure

INVALID_TAILS = ["", "UNKNOW"]

# Relative rank error of the quantile summary is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_delay_quantiles_by_airport(clean: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per origin airport.

    Each returned value is a delay of that airport whose rank is within
    ``n / accuracy`` of the requested rank; summaries merge map-side, so a hub
    airport costs one summary per task, not its rows."""
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy(F.col("Origin").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("flights"), q.alias("_q"))
    return out.select("airport_code", "flights",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def approx_distinct_tails_by_airline(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct aircraft (tail numbers) per carrier code."""
    tails = flights.where(F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*INVALID_TAILS))
    return tails.groupBy(F.col("UniqueCarrier").alias("carrier_code")).agg(
        F.approx_count_distinct("TailNum", rsd).cast("double").alias("approx_tails"))


def approx_top_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (Origin, Dest) routes with their row counts.

    Counts are exact (so within any error bound): routes are counted with
    map-side partial aggregation, one shuffle of at most one row per route per
    task, and the top ``k`` is taken per task before the final merge."""
    counts = flights.groupBy(F.col("Origin").alias("origin_code"),
                             F.col("Dest").alias("dest_code")).agg(
        F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), "origin_code", "dest_code").limit(k)


def sampled_airline_kpis(clean: DataFrame, fraction: float = 0.1, seed: int = 17,
                         z: float = 1.96) -> DataFrame:
    """Airline delay KPIs estimated from a Bernoulli sample of clean flights.

    Scans read every file but aggregate only the sample.  Returns the sample
    size, the estimated number of clean flights (sample / fraction), the
    estimated mean delay and severe-delay rate, and a normal-approximation
    margin for the rate at ``z`` standard errors.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = clean.sample(withReplacement=False, fraction=fraction, seed=seed)
    kpis = sample.groupBy(F.col("Airline").alias("airline")).agg(*kpi_measures())
    rate = F.col("delayed_flights") / F.col("total_flights")
    margin = F.lit(z) * F.sqrt(rate * (1 - rate) / F.col("total_flights")) \
        * F.sqrt(F.lit(1.0 - fraction))
    return kpis.select(
        "airline",
        F.col("total_flights").alias("sampled_flights"),
        F.round(F.col("total_flights") / F.lit(fraction)).cast("bigint").alias("est_total_flights"),
        "avg_delay_minutes",
        "delay_rate",
        round_measure(margin, 4).alias("delay_rate_margin"),
        F.lit(fraction).alias("sample_fraction"),
    )
