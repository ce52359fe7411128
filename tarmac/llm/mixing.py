"""Mixing sources to target weights.

Sources get token budgets in proportion to their weights.  A source whose
budget exceeds its size is repeated: whole epochs first, then a weighted
sample without replacement for the rest (Efraimidis and Spirakis): each
document draws an exponential key scaled down by its quality weight, and the
documents with the smallest keys are taken until the budget is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.totals import unit_hash, with_total_before
from tarmac.operators.components import reliable_checkpoint
from tarmac.sources.tables import read_table

#: Words: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_quality(text: Column, words: Column) -> Column:
    """Sampling weight of a document: 1 when its mean word length is that of prose
    (3 to 10 characters), a quarter otherwise."""
    mean = F.coalesce(F.length(text), F.lit(0)) / F.greatest(words, F.lit(1))
    return F.when(mean.between(4, 11), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """``source, source_size, target``: each source's share of all tokens.

    Sources are put in code-point order, NULL last, and weigh ``weights`` in
    turn.  A target stops at ``most_epochs`` times the source's size; what is
    over is shared out again by weight among the others until none is above.
    ``sizes`` has one row per source: ``source, source_size``.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                        % len(weights) + 1)
    table = reliable_checkpoint(sizes.select("source", "source_size", turn.alias("weight")))
    cap = F.col("source_size") * float(most_epochs)
    level, full = 0.0, -1
    while True:
        # Sources capped at this level keep their cap; the rest share what remains.
        capped = cap < F.col("weight") * level
        row = table.agg(F.sum("source_size"), F.sum(F.when(capped, cap)),
                        F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if not row[2] or row[3] == full:
            break
        full = row[3]
        level = (row[0] - (row[1] or 0.0)) / row[2]
    return table.select("source", "source_size",
                        F.least(cap, F.col("weight") * level).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1),
                most_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    ``documents`` has ``doc_id, source, size`` (tokens) and ``quality`` (a
    positive sampling weight; missing or other values count as 1).  Adds
    ``source_size``, ``target`` (tokens the mix wants from the source) and
    ``copies``.  Every document is taken for each complete epoch; the rest of the
    target goes to the documents with the smallest keys, the last one only if
    that brings the total nearer.  A seed always gives the same mix.  Documents of
    size 0 use no budget.  Empty input gives no rows.
    """
    sound = (F.col("quality") > 0) & (F.col("quality") < float("inf"))
    key = -F.log(unit_hash(F.col("doc_id"), F.lit(seed))) \
        / F.when(sound, F.col("quality")).otherwise(1.0)
    rows = reliable_checkpoint(documents.select("doc_id", "source", "size", key.alias("_key")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "_source")
    # Rises with the key, and spreads keys of small and large weights alike over the blocks.
    position = F.least(F.col("_key") / (F.col("_key") + 1), F.lit(1 - 1e-9))
    ordered = with_total_before(rows, "source", position,
                                [F.col("_key"), F.col("doc_id"), F.col("size")],
                                F.col("size"), "_before")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    chosen = F.col("_before") + F.col("size") / 2 < rest
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (epochs + F.when(chosen, 1).otherwise(0)).cast("long").alias("copies"))


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality`` of a documents table."""
    counted = documents.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    return counted.select("doc_id", "source", "size",
                          prose_quality(F.col("text"), F.col("size")).alias("quality"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, repeats counted."""
    mixed = mix_sources(sized_documents(read_table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
