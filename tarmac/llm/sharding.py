"""Stable sharding: rows keep their shard when shards are appended.

Jump consistent hashing (Lamping and Veach): a key walks upwards through the
shard numbers in random jumps, and stays at the last one below the number of
shards.  The walk depends on the key alone, so with one more shard a key
either stays or moves into the new shard, and about 1/n of the keys move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.totals import unit_hash, with_total_before
from tarmac.operators.components import reliable_checkpoint
from tarmac.sources.tables import read_table


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; a NULL key is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state, _):
        landed = state["next"]
        return F.when(landed >= shards, state).otherwise(F.struct(
            landed.alias("at"),
            F.floor((landed + 1) / unit_hash(key, landed)).cast("long").alias("next")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda state: state["at"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row.

    ``shard`` follows from ``key`` and ``shards`` alone.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in an order that the key decides;
    repeated rows get neighbouring slots.  Columns of ``df`` named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.
    """
    placed = df.drop("shard", "slot").withColumn("shard", jump_shard(F.col(key), shards))
    position = unit_hash(F.lit("slot"), F.col(key))
    numbered = with_total_before(placed, "shard", position, [position, F.col(key)],
                                 F.lit(1).cast("long"), "slot")
    return numbered.select(*placed.columns, "slot")


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``df`` as Parquet with one folder per shard, rows in slot order within a file."""
    assign_shards(df, key, shards).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard, slot, size and checksum of every document, and its shard if one is added.

    ``size`` is the text's UTF-8 bytes plus 1 (a missing text has none, and the
    checksum of nothing, 0).
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(reliable_checkpoint(documents), "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
