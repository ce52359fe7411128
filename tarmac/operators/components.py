"""Connected components of an edge table, for graphs of any size.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every step points nodes at the smallest
node they know of, so paths shorten by about half each time and the number of
steps grows with the logarithm of the longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_work_dir


#: Links that one task handles in a step.
LINKS_PER_TASK = 50_000


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))) \
        .toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("m")) \
        .select("node", F.least("node", "m").alias("m"))
    return both.where("other > node").join(smallest, "node") \
        .select(F.col("other").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(smallest, "hi").where("lo <> m") \
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(smallest.select("hi", F.col("m").alias("lo"))).coalesce(tasks).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``).

    The component is the smallest node reachable.  Self-links and rows with a
    NULL end are ignored, so a node that has nothing else is not listed.  Works
    for any orderable node type; runs until nothing changes.
    """
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links = reliable_checkpoint(links)
    before = _fingerprint(links)
    while before[0]:
        # Few links need few tasks; else every step leaves a file for each pair of tasks.
        tasks = before[0] // LINKS_PER_TASK + 1
        near = _large_star(links.coalesce(tasks)).coalesce(tasks)
        links = reliable_checkpoint(_small_star(near, tasks).coalesce(tasks))
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
