"""Running totals inside groups of any size.

A plain window over a group puts the whole group into one task.  Here each
group is cut into blocks that follow its order; block totals are summed first,
and rows are then ordered only inside their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks per group; a group's largest task holds about this part of its rows.
BLOCKS = 4096


def with_total_before(df: DataFrame, group: str, position: Column, order: Sequence[Column],
                      value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``group``.

    ``position`` lies in [0, 1) and never falls as ``order`` rises; rows spread
    over the blocks as evenly as their positions do.  NULL groups form one
    group.  ``df`` is used twice, so it should be cheap or checkpointed.
    """
    rows = df.select(
        F.struct("*").alias("row"), F.col(group).alias("group"),
        F.floor(position * BLOCKS).cast("int").alias("block"),
        F.struct(*order).alias("order"), value.alias("value"))
    blocks = rows.groupBy("group", "block").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("group").alias("of_group"), F.col("block").alias("of_block"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("group", "block").orderBy("order") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("value").over(inside), F.lit(0))
    return rows.join(blocks, F.col("group").eqNullSafe(F.col("of_group"))
                     & (F.col("block") == F.col("of_block"))) \
        .select("row", before.alias("before")).select("row.*", F.col("before").alias(name))


def unit_hash(*columns: Column) -> Column:
    """A repeatable number in (0, 1) drawn from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / F.lit(2.0 ** 52)
