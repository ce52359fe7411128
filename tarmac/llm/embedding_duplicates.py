"""Near-duplicate embeddings, found by comparing all vectors of a label.

Vectors with the same label are dealt over blocks of bounded size, and every block
is compared with every block of its label in matrix products.  At this size that
takes less time than searching a navigable small-world graph of the block, and no link is
missed, however many copies a vector has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.vectors import meet, read_block, usable, write_blocks
from tarmac.operators.components import component_labels, reliable_checkpoint
from tarmac.sources.tables import read_table

#: Vectors in a block.
BLOCK_ROWS = 4096
#: Vectors of a block that are compared at a time, which bounds the memory for their links.
COMPARED_ROWS = 128


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links ``a``-``b`` connect: each node and its least one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, left, label[right])
        np.minimum.at(least, right, label[left])
        least = least[least]
        if (least == label).all():
            return nodes, nodes[label]
        label = least


def _links(own: np.ndarray, vectors: np.ndarray, owners: np.ndarray, queries: np.ndarray,
           floor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many ``vectors`` of other ids have a cosine of ``floor`` or more with each of
    ``queries``, and few links between ids that connect all that are linked."""
    lengths, query_lengths = (np.linalg.norm(v, axis=1) for v in (vectors, queries))
    counts, forests = np.zeros(len(owners), np.int64), []
    for start in range(0, len(owners), COMPARED_ROWS):
        part = slice(start, start + COMPARED_ROWS)
        cosine = queries[part] @ vectors.T / (query_lengths[part, None] * lengths)
        linked = (cosine >= floor) & (owners[part, None] != own)
        counts[part] = linked.sum(axis=1)
        at, near = np.nonzero(linked)
        forests.append(_forest(owners[part][at], own[near]))
    return counts, *_forest(*(np.concatenate(ends) for ends in zip(*forests)))


def _compare(batches: Iterator[pa.RecordBatch], floor: float) -> Iterator[pa.RecordBatch]:
    for path, others in ((row["path"], row["others"]) for batch in batches for row in batch.to_pylist()):
        owners, queries = read_block(path)
        found = [_links(*read_block(other), owners, queries, floor) for other in others]
        a, b = _forest(*(np.concatenate(ends) for ends in list(zip(*found))[1:]))
        counts = np.sum([counts for counts, *_ in found], axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([owners, a])), pa.array(np.concatenate([owners, b])),
             pa.array(np.concatenate([counts, np.zeros(len(a), np.int64)]))],
            ["a", "b", "links"])


def similar_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``id, label, vector``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``least_cosine``; ``n_links`` counts a vector's links, ``component_id`` is the least id
    reachable by them, and ``kept`` marks the row that has it.  Rows without a
    label, and vectors that are missing, zero or not finite, are linked with nothing.
    Vectors of different length are never compared.  Links themselves stay in
    their task; only counts and enough links to connect each group leave it.
    """
    sound = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull()
                          & F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)) \
        .select(F.concat_ws(":", F.size("vector"), "label").alias("group"),
                F.col("id").cast("long").alias("id"), "vector")
    blocks = write_blocks(sound, "group", BLOCK_ROWS)
    found = reliable_checkpoint(meet(blocks, blocks, "group").mapInArrow(
        lambda batches: _compare(batches, least_cosine), "a long, b long, links long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n"))
    components = component_labels(found.select("a", "b")).toDF("id", "component")
    return vectors.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))


def duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings: cosine of 0.93 or more within a label."""
    rows = read_table(spark, data_dir, "embeddings")
    found = similar_vectors(rows.select(F.col("vec_id").alias("id"), "label",
                                        F.col("embedding").alias("vector")), 0.93)
    return found.withColumnRenamed("id", "vec_id")
