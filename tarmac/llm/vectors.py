"""Vectors in block files that any task can open.

Blocks have a bounded number of vectors whatever group they belong to, so a large group is
spread over many.  Each vector is stored once, however many blocks it is compared with.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.components import reliable_checkpoint
from tarmac.session import fresh_dir

#: Blocks that one task compares with another block and then reports on at once.
BUNDLE = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def write_blocks(df: DataFrame, group: str, block_rows: int, kind: str = "double") -> DataFrame:
    """Write ``group, id, vector`` as block files: ``group, bundle, path``, one row each.

    Each group is dealt by id over blocks of about ``block_rows`` rows, with their vectors as
    ``double`` or ``long``; those of a group have one length.  Files lie in the shared work
    folder, so that tasks can open any block and none travels with the rows.  Up to
    ``BUNDLE`` blocks of a group share a ``bundle``."""
    folder = fresh_dir(df.sparkSession, "vectors")
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top)
    number = np.dtype({"double": "f8", "long": "i8"}[kind])
    sizes = df.groupBy(F.col(group).alias("_group")).agg(
        F.ceil(F.count(F.lit(1)) / block_rows).alias("_blocks"))
    rows = df.join(sizes, F.col(group) == F.col("_group")).select(
        group, F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("long").alias("block"),
        "id", F.col("vector").cast(f"array<{kind}>").alias("vector"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(number)
        order = np.argsort(ids, kind="stable")
        buffer = io.BytesIO()
        np.savez(buffer, ids=ids[order], vectors=vectors.reshape(len(ids), -1)[order])
        name = uuid.uuid4().hex
        store, top = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{top}/{name}", compression=None) as file:
            file.write(buffer.getbuffer())
        owner = pa.array([key[0].as_py()], key[0].type)
        return pa.table({group: owner, "bundle": [key[1].as_py() // BUNDLE],
                         "path": [f"{folder}/{name}"]})

    name = df.schema[group].dataType.simpleString()
    return reliable_checkpoint(rows.groupBy(group, "block").applyInArrow(
        run, f"{group} {name}, bundle long, path string"))


def read_block(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, one row each."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file, np.load(io.BytesIO(file.read())) as block:
        return block["ids"], block["vectors"]


def meet(queries: DataFrame, candidates: DataFrame, group: str) -> DataFrame:
    """``path, others``: every block of ``queries`` with each bundle of its group's
    ``candidates``, dealt over one task for each row."""
    bundles = candidates.groupBy(group, "bundle").agg(F.collect_list("path").alias("others"))
    pairs = reliable_checkpoint(queries.select(group, "path").join(bundles, group)
                                .select("path", "others"))
    return pairs.repartition(max(1, min(pairs.count(), 10_000)))
