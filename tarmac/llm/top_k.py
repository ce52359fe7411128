"""Exact nearest vectors by inner product, found by branch and bound.

Vectors are kept in blocks with one array per dimension.  For a query, scores
are summed up a few dimensions at a time; after each step, candidates that can't
reach the k-th best score any more, whatever their remaining dimensions hold, are
dropped and the rest are compacted.  What a candidate can still gain is bounded by
the lengths of the two remainders (Cauchy-Schwarz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.vectors import meet, read_block, usable, write_blocks
from tarmac.sources.tables import read_table

#: Vectors of a candidate block and of a query block.
CANDIDATES = 8192
QUERIES = 256
#: Dimensions that are added up before candidates are dropped.
STEP = 8


class ColumnBlock:
    """Candidate vectors by dimension, with the length of each one's remainder."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.rest = self.remainders(vectors)

    @staticmethod
    def remainders(vectors: np.ndarray) -> np.ndarray:
        """Length of each vector from every ``STEP``-th dimension on, one row per step."""
        squares = np.square(vectors.astype(np.float64))[:, ::-1].cumsum(axis=1)[:, ::-1]
        return np.sqrt(squares[:, ::STEP]).T

    def best(self, own_id: int, query: np.ndarray, rest: np.ndarray, k: int,
             least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than the query's own id.

        All that tie with the last are candidates to the end; smaller ids win.  Candidates that
        can't reach ``least`` may be left out."""
        alive = np.flatnonzero(self.ids != own_id)
        scores = np.zeros(len(alive), np.int64)
        for at, start in enumerate(range(0, len(query), STEP)):
            if at:
                if len(alive) > k:
                    # The k that lead now have k real scores to beat.
                    lead = alive[np.argpartition(scores, -k)[-k:]]
                    bound = int((query @ self.columns[:, lead]).min())
                    least = bound if least is None else max(least, bound)
                if least is not None:
                    # The margin covers rounding in the lengths.
                    gain = rest[at] * self.rest[at][alive] * (1 + 1e-9) + 1
                    keep = scores + gain >= least
                    alive, scores = alive[keep], scores[keep]
            scores = scores + query[start:start + STEP] @ self.columns[start:start + STEP, alive]
        return first_k(self.ids[alive], scores, k)


def first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, and the smallest ids among equal ones."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for path, others in ((row["path"], row["others"]) for batch in batches for row in batch.to_pylist()):
        owners, queries = read_block(path)
        rests = ColumnBlock.remainders(queries).T
        none = np.empty(0, np.int64)
        found = [(none, none)] * len(owners)
        for other in others:
            block = ColumnBlock(*read_block(other))
            if block.largest * int(np.abs(queries).max(initial=0)) * queries.shape[1] >= 2 ** 63:
                raise OverflowError("scores of these vectors don't fit into 64 bits")
            for at, (own, query, rest) in enumerate(zip(owners.tolist(), queries, rests)):
                ids, scores = found[at]
                # Later blocks have to beat what earlier ones hold.
                least = int(scores[-1]) if len(scores) == k else None
                more = block.best(own, query, rest, k, least)
                found[at] = first_k(np.append(ids, more[0]), np.append(scores, more[1]), k)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(owners, [len(ids) for ids, _ in found])),
            pa.array(np.concatenate([ids for ids, _ in found])),
            pa.array(np.concatenate([scores for _, scores in found]))],
            ["query_id", "id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors with the highest inner product.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; ``is_query`` picks
    the rows to search for among all others.  Ties go to the smaller id; a query with
    fewer candidates gets all.  Vectors meet only those of their own length, and
    rows with the query's id count as its own.  Every block of queries meets every
    block of candidates; a task goes through many of them and returns ``k`` rows a query.
    """
    sized = vectors.where("id IS NOT NULL").select(
        F.size("vector").alias("length"), F.col("id").cast("long").alias("id"), "vector")
    candidates = write_blocks(sized, "length", CANDIDATES, "long")
    queries = write_blocks(sized.where(is_query), "length", QUERIES, "long")
    found = meet(queries, candidates, "length").mapInArrow(
        lambda batches: _search(batches, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, on components in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = top_k(rows.select(F.col("vec_id").alias("id"), steps.alias("vector")),
                  F.col("id") % 50 == 0, 5)
    return found.withColumnRenamed("id", "vec_id")
