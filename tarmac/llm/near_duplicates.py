"""Near-duplicate documents by word shingles.

Sketches follow "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup): in
each round every shingle of a text is thrown into one of the sketch's bins, and
a bin keeps the least value of the first round that reached it; from round
``BINS`` on, each bin in turn takes the least of all.  Every bin is filled
after at most ``2 * BINS`` rounds, a few for most texts, and the share of equal
bins is as close to the similarity as with independent hash functions.

Texts whose sketches agree in a whole band are candidates; a link counts only
when the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, shingle_sets
from tarmac.llm.worker_memory import releasing_memory
from tarmac.operators.components import component_labels, reliable_checkpoint
from tarmac.sources.tables import read_table

#: Bins of a sketch, cut into bands.  Two texts of similarity 0.8 share no band once in
#: 100,000 cases: (1 - 0.8 ** 8) ** 64.
BINS = 512
BAND_BINS = 8

#: Shingles that one task sketches at a time, or one longer text.
SKETCH_SHINGLES = 400_000

#: Texts, and shingles of all of them, that one task compares with each other (about).
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 400_000

_EMPTY = np.uint64(2 ** 64 - 1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each non-empty set of hashes."""
    bins = np.full((len(sets), BINS), _EMPTY)
    flat = bins.reshape(-1)
    values = np.concatenate([np.empty(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * BINS):
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 2 ** 64 - 1))
        place = (hashed & np.uint64(BINS - 1)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + place,
                      np.uint64(turn << 53) | hashed >> np.uint64(11))
        if turn % 4 == 3 or turn >= BINS:
            open_sets = (bins[np.unique(owner)] == _EMPTY).any(axis=1)
            if not open_sets.any():
                break
            still = np.isin(owner, np.unique(owner)[open_sets])
            values, owner = values[still], owner[still]
    return bins


def bands(sketches: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch; bands at different places never share one."""
    parts = sketches.reshape(len(sketches), -1, BAND_BINS)
    hashed = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for place in range(BAND_BINS):
        hashed = mix(hashed + parts[:, :, place])
    return hashed


def sketch_texts(df: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, set_hash, bands`` of ``id, text``.

    ``set_hash`` (128 bits) is equal for equal shingle sets.  A text without
    words has no shingles and no bands."""

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start, size, held = batch.column("id"), 0, 0, []
            for at, found in enumerate(shingle_sets(batch.column("text"), words), 1):
                held.append(found)
                size += len(found)
                if at == len(ids) or size > SKETCH_SHINGLES or len(held) == 512:
                    yield _sketch_batch(ids[start:at], held)
                    start, size, held = at, 0, []

    return df.select("id", "text").mapInArrow(
        run, "id long, n_shingles long, set_hash binary, bands array<long>")


def _sketch_batch(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    filled = [s for s in sets if len(s)]
    hashed = iter(bands(sketch(filled)).view(np.int64)) if filled else iter(())
    none = np.empty(0, np.int64)
    set_hashes = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes()
                  for s in sets]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(set_hashes, pa.binary()),
         pa.array([next(hashed) if len(s) else none for s in sets], pa.list_(pa.int64()))],
        ["id", "n_shingles", "set_hash", "bands"])


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each pair of sets, whether they have ``percent`` of their union in common."""
    sizes = np.array([len(s) for s in sets])
    hashes, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = max(256, 2_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        first, last = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        common += (has @ has.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def link_groups(groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the texts of each group and return enough links, ``a, b``, to connect all
    that are connected: one for each text at most.

    ``groups`` has ``group_key, id, text``; groups are small by construction."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        linked = _similar(sets, percent)
        label = np.arange(len(ids))
        while True:
            # The least label among all linked texts, then that text's own label.
            least = np.where(linked, label, len(ids)).min(axis=1)
            least = np.minimum(label, least)[np.minimum(label, least)]
            if (least == label).all():
                break
            label = least
        other = label != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[label[other]]})

    return groups.groupBy("group_key").applyInArrow(run, "a long, b long")


def _blocks(rows: DataFrame, pool: str) -> DataFrame:
    """Cut every ``pool`` into blocks that one task compares at once: adds ``block``,
    ``blocks`` (how many the pool has)."""
    sizes = rows.groupBy(F.col(pool).alias("_pool")).agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return rows.drop("blocks").join(sizes, F.col(pool) == F.col("_pool")).drop("_pool") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _links_in_families(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar texts of each family; ``texts`` has
    ``family, id, n_shingles, text``.

    First every block is compared within itself and with its family's first block,
    which is linear in the family's size and joins nearly all near copies.  Where
    a family of several blocks is still in parts, blocks of different parts are
    compared with each other until every pair across parts has been seen.
    """
    rows = _blocks(texts, "family")
    first = F.when((F.col("block") == 0) & (F.col("blocks") > 1),
                   F.sequence(F.lit(1), F.col("blocks") - 1)) \
        .otherwise(F.array(F.col("block")))
    placed = rows.withColumn("place", F.explode(first))
    links = reliable_checkpoint(link_groups(
        placed.select(F.struct("family", "place").alias("group_key"), "id", "text"),
        words, percent))

    large = rows.where("blocks > 1").select("family", "id", "n_shingles")
    parts = large.join(component_labels(links).toDF("id", "part"), "id", "left") \
        .withColumn("part", F.coalesce("part", "id"))
    sizes = parts.groupBy("family", "part").agg(F.count(F.lit(1)).alias("n"))
    open_families = sizes.groupBy("family").count().where("count > 1").select("family")
    # Small parts of a family share blocks; -1 is no document's part as parts are ids.
    pools = sizes.join(open_families, "family").select(
        "family", "part", F.when(F.col("n") >= BLOCK_TEXTS, F.col("part")).alias("own"))
    pooled = parts.join(pools, ["family", "part"]) \
        .withColumn("pool", F.struct("family", F.coalesce("own", F.lit(-1)).alias("own")))
    pooled = reliable_checkpoint(_blocks(pooled, "pool").select("family", "own", "block", "id"))
    blocks = pooled.select("family", "own", "block").distinct()
    left, right = (blocks.select("family", F.struct("own", "block").alias(side))
                   for side in ("left", "right"))
    pairs = left.join(right, "family").where(
        "left <= right AND (left.own IS NULL OR right.own IS NULL OR left.own <> right.own)")
    tasks = pairs.select("family", F.struct("family", "left", "right").alias("group_key"),
                         F.explode(F.array_distinct(F.array("left", "right"))).alias("at"))
    again = tasks.join(pooled.select("family", F.struct("own", "block").alias("at"), "id"),
                       ["family", "at"])
    return links.union(link_groups(
        again.join(texts.select("id", "text"), "id").select("group_key", "id", "text"),
        words, percent))


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``id, text``.

    Texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` per cent of their union in common.  ``component_id`` is the least id
    reachable by links, and ``kept`` marks the row that has it.  A text without words
    is linked with nothing.  Rows that share an id count as one document; a row
    without an id is never linked, has no component and is kept.
    """
    df = df.select(F.col("id").cast("long").alias("id"), "text")
    sketches = reliable_checkpoint(sketch_texts(df, words))
    sound = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    # Texts with equal sets are one node, named by their least id.
    nodes = sound.groupBy("set_hash").agg(F.min("id").alias("node"))
    members = sound.join(nodes, "set_hash")
    banded = members.where("id = node").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")) \
        .where("least < most").select("band", "least")
    candidates = banded.join(shared, "band").where("node <> least") \
        .select(F.col("node").alias("a"), F.col("least").alias("b"))
    families = component_labels(candidates).toDF("id", "family")
    in_families = families.join(members.where("id = node").select("id", "n_shingles"), "id")
    texts = reliable_checkpoint(df.join(in_families, "id").dropDuplicates(["id"]))
    links = _links_in_families(texts, words, percent)
    components = component_labels(links).toDF("node", "component")
    classes = members.select("id", "set_hash", "node").join(components, "node", "left") \
        .select("set_hash", F.coalesce("component", "node").alias("component")).distinct()
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(classes, "set_hash", "left").select(
        "id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates(documents.select(F.col("doc_id").alias("id"), "text"), words=4) \
        .withColumnRenamed("id", "doc_id")
