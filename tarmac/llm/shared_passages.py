"""Passages that several documents share, removed from all but the first of them.

The method is bucket-pointer refinement, which sorts the suffixes of a text: suffixes
lie in buckets by their first bytes, and a bucket is refined by the buckets of the
suffixes that start some bytes later.  Here a bucket's name is a hash of the bytes it
stands for, so all tasks agree on the names.  Names for 8 bytes give those for 16, for 20
and at last for all ``LENGTH`` bytes that a shared string must have.

Only buckets that several documents share are refined, and few strings are looked up at
all.  Strings next to each other mostly contain the same least 20-byte bucket, so they form a
run.  A run whose text is the same in an earlier document is settled at once; only strings of
runs that are in part the same are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix
from tarmac.operators.components import reliable_checkpoint
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

#: Bytes of a shared string, and of the buckets that are looked up first.
LENGTH = 50
FIRST_LENGTH = 20
#: Bytes of text in a chunk, or one longer text.
CHUNK_BYTES = 4_000_000
#: Bytes of text for which one task compares runs, and single strings.
RUNS_TASK_BYTES = 32_000_000
STRINGS_TASK_BYTES = 8_000_000

#: 20-byte buckets in a string, which is also the most strings of a run.
_WIDTH = LENGTH - FIRST_LENGTH + 1
#: What a task finds out about a run or string: an earlier document has it too; runs that share
#: its least bucket have other texts.
_EARLIER, _MIXED = 1, 2


def _refine(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets for the bytes of ``buckets`` and ``later`` together."""
    return mix(mix(buckets) + later)


class Chunk:
    """Some texts, one after the other in the order of their ids, and the runs of strings in them."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        table = pq.read_table(name, filesystem=store).sort_by("id")
        self.ids = table["id"].to_numpy()
        texts = [text.as_buffer() for text in table["text"]]
        self.ends = np.cumsum([text.size for text in texts])
        count = int(self.ends[-1])
        self.data = np.frombuffer(b"".join([*texts, bytes(LENGTH + 8)]), np.uint8)
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sixteen = _refine(eight[:-8], eight[8:])
        self.buckets = least = _refine(sixteen[:-4], sixteen[4:])
        for reach in (1, 2, 4, 8, 15):
            least = np.minimum(least[:-reach], least[reach:])
        least = least[:count]
        whole = np.ones(count, bool)
        cut = self.ends[:, None] - np.arange(1, LENGTH)
        whole[cut[cut >= 0]] = False
        same = np.append(False, (least[1:] == least[:-1]) & whole[:-1])[:count]
        breaks = np.append(np.flatnonzero(~(whole & same)), count)
        start, end = (side[whole[breaks[:-1]]] for side in (breaks[:-1], breaks[1:]))
        # Periodic text has longer runs, which are cut.
        parts = -((start - end) // _WIDTH)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.start = np.repeat(start, parts) + place * _WIDTH
        self.end = np.minimum(self.start + _WIDTH, np.repeat(end, parts))
        self.least = least[self.start]

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Names of the buckets of the whole strings that start at ``at``."""
        forty = _refine(self.buckets[at], self.buckets[at + FIRST_LENGTH])
        return _refine(forty, self.buckets[at + LENGTH - FIRST_LENGTH])

    def runs(self) -> np.ndarray:
        """Names of the texts of all runs, from their first string to their last."""
        text = _refine(self.strings(self.start), self.strings(self.end - 1))
        return mix(text + (self.end - self.start).astype(np.uint64))

    def owners(self, at: np.ndarray) -> np.ndarray:
        """Ids of the documents that have the bytes ``at``."""
        return self.ids[np.searchsorted(self.ends, at, side="right")]


class Names:
    """The distinct names in a chunk, each with its first place, dealt over parts."""

    def __init__(self, chunk: Chunk, names: np.ndarray, at: np.ndarray, parts: np.ndarray):
        _, first, self.inverse = np.unique(names, return_index=True, return_inverse=True)
        self.owners, self.first = chunk.owners(at), first
        self.order = np.lexsort((first, parts[first]))
        self.parts = parts[first][self.order]

    def marks(self, found: list[dict]) -> np.ndarray:
        """What the tasks found out about each name, and what the chunk itself shows."""
        marks = np.zeros(len(self.first), np.uint8)
        parts = sorted(found, key=lambda part: part["part"])
        marks[self.order] = np.frombuffer(b"".join(part["marks"] for part in parts), np.uint8)
        earlier = self.owners > self.owners[self.first][self.inverse]
        return marks[self.inverse] | np.where(earlier, _EARLIER, 0).astype(np.uint8)


def _run_names(chunk: Chunk, parts: int) -> tuple[Names, np.ndarray, np.ndarray]:
    runs = chunk.runs()
    return Names(chunk, runs, chunk.start, chunk.least % np.uint64(parts)), runs, chunk.least


def _string_names(chunk: Chunk, run_marks: np.ndarray, parts: int) \
        -> tuple[Names, np.ndarray, np.ndarray]:
    """The strings of runs that are not settled, and where they start."""
    unsettled = run_marks == _MIXED
    start, size = chunk.start[unsettled], (chunk.end - chunk.start)[unsettled]
    at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
    strings = chunk.strings(at)
    return Names(chunk, strings, at, strings % np.uint64(parts)), strings, at


def _rows(path: str, parts: int, names: Names, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each part the names that fall into it, their owners and groups, in one row.

    Parts without names get none, so rows never outnumber names; but the first part always has
    its row, by which later steps know the chunk."""
    picked = names.first[names.order]
    cuts = np.searchsorted(names.parts, np.arange(parts + 1))
    columns = [value[picked] for value in (names.owners, *values)]
    for part, (first, last) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if part and first == last:
            continue
        cells = [column[first:last].tobytes() for column in columns]
        yield pa.RecordBatch.from_pydict(dict(zip(
            ("path", "part", "owners", "names", "groups"),
            ([value] for value in (path, part, *cells, *[b""] * (3 - len(cells)))))))


def _compare(table: pa.Table) -> pa.Table:
    """Mark the names of one part that an earlier document has too, or whose group is mixed."""
    owners, names, groups = (np.frombuffer(b"".join(table[column].to_pylist()), kind) for column, kind
                             in (("owners", np.int64), ("names", np.uint64), ("groups", np.uint64)))
    order = np.lexsort((owners, names))
    new = np.append(True, np.diff(names[order]) != 0)[:len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    marks = np.zeros(len(order), np.uint8)
    marks[order[owners[order] > owners[order[first]]]] = _EARLIER
    if len(groups):
        _, group = np.unique(groups, return_inverse=True)
        low, high = np.full(group.max() + 1, 2 ** 64 - 1, np.uint64), np.zeros(group.max() + 1, np.uint64)
        np.minimum.at(low, group, names)
        np.maximum.at(high, group, names)
        marks[(low != high)[group]] |= _MIXED
    sizes = np.cumsum([len(cell) // 8 for cell in table["owners"].to_pylist()])[:-1]
    return pa.table({"path": table["path"], "part": table["part"],
                     "marks": pa.array([part.tobytes() for part in np.split(marks, sizes)], pa.binary())})


def write_chunks(df: DataFrame, folder: str) -> DataFrame:
    """Write ``id, text`` as chunk files into ``folder``, which all executors share.

    Returns ``path, bytes``, one row for each chunk, read from a table in ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, size, number = TaskContext.get(), [], 0, 0
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            lengths = [text.as_buffer().size for text in batch.column("text")]
            start = 0
            for at, length in enumerate(lengths, 1):
                size += length
                if size >= CHUNK_BYTES:
                    held.append(batch.slice(start, at - start))
                    yield save(store, top, f"{task.taskAttemptId()}-{number}", held, size)
                    start, held, size, number = at, [], 0, number + 1
            held.append(batch.slice(start))
        if sum(map(len, held)):
            yield save(store, top, f"{task.taskAttemptId()}-{number}", held, size)

    def save(store: fs.FileSystem, top: str, name: str, held: list[pa.RecordBatch],
             size: int) -> pa.RecordBatch:
        pq.write_table(pa.Table.from_batches(held), f"{top}/{name}", filesystem=store,
                       compression="zstd", use_dictionary=False)
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top)
    df.mapInArrow(write, "path string, bytes long").write.parquet(f"{folder}/index")
    return df.sparkSession.read.schema("path string, bytes long").parquet(f"{folder}/index")


def _look_up(chunks: DataFrame, count: int,
             send: Callable[[dict], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``path, part, marks``: what is found out about the names that ``send`` yields for each
    of the ``chunks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from send(row)

    sent = chunks.repartition(count).mapInArrow(
        run, "path string, part long, owners binary, names binary, groups binary")
    return reliable_checkpoint(sent.groupBy("part").applyInArrow(
        _compare, "path string, part long, marks binary"))


def _kept(row: dict, run_parts: int, string_parts: int) -> Iterator[pa.RecordBatch]:
    """The texts of a chunk without the bytes of shared strings."""
    chunk = Chunk(row["path"])
    names, *_ = _run_names(chunk, run_parts)
    runs = names.marks(row["runs"])
    names, _, at = _string_names(chunk, runs, string_parts)
    at = at[names.marks(row["strings"]) & _EARLIER > 0]
    # Shared strings begin and end here; bytes between have been opened more often than closed.
    edges = np.zeros(len(chunk.data), np.int32)
    earlier = runs & _EARLIER > 0
    for start, end in ((at, at + LENGTH), (chunk.start[earlier], chunk.end[earlier] - 1 + LENGTH)):
        edges[start] += 1
        edges[end] -= 1
    shared = np.cumsum(edges) > 0
    spans, kept = [], []
    for start, end in zip(np.append(0, chunk.ends[:-1]).tolist(), chunk.ends.tolist()):
        own = shared[start:end]
        turns = np.flatnonzero(np.diff(own, prepend=False, append=False))
        spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
        kept.append(chunk.data[start:end][~own].tobytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array(chunk.ids), pa.array(np.diff(chunk.ends, prepend=0)), pa.array(spans, _SPANS),
         pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def drop_shared_passages(df: DataFrame) -> DataFrame:
    """``id, n_bytes, spans, kept`` for every row of ``id, text``.

    A byte of a text's UTF-8 form is dropped if a string of ``LENGTH`` bytes covers it that
    also starts in a document with a smaller id.  ``spans`` lists ``start, end`` of the dropped
    stretches, and ``kept`` joins the bytes that are left.  A missing text is empty.  Rows
    that share an id are one document and lose nothing to each other.  A row without an id
    is compared with nothing and stays whole.
    """
    rows = df.select(F.col("id").cast("long").alias("id"),
                     F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = write_chunks(rows.where("id IS NOT NULL"), fresh_dir(df.sparkSession, "passages"))
    count, size = chunks.agg(F.count("path"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    run_parts, string_parts = (1 + size // most for most in (RUNS_TASK_BYTES, STRINGS_TASK_BYTES))

    def send_runs(row: dict) -> Iterator[pa.RecordBatch]:
        yield from _rows(row["path"], run_parts, *_run_names(Chunk(row["path"]), run_parts))

    def send_strings(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row["path"])
        marks = _run_names(chunk, run_parts)[0].marks(row["runs"])
        names, strings, _ = _string_names(chunk, marks, string_parts)
        yield from _rows(row["path"], string_parts, names, strings)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _kept(row, run_parts, string_parts)

    count = max(1, count)
    marks = F.struct("part", "marks")
    runs = _look_up(chunks, count, send_runs)
    strings = _look_up(runs.groupBy("path").agg(F.collect_list(marks).alias("runs")),
                       count, send_strings)
    both = runs.withColumn("of_run", F.lit(True)).union(strings.withColumn("of_run", F.lit(False)))
    chunks = both.groupBy("path").agg(*(F.collect_list(F.when(own, marks)).alias(name) for name, own in (
        ("runs", F.col("of_run")), ("strings", ~F.col("of_run")))))
    found = chunks.repartition(count).mapInArrow(
        finish, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return found.union(rows.where("id IS NULL").select(
        "id", F.octet_length("text").cast("long"),
        F.array().cast("array<struct<start:long,end:long>>"), "text"))


def document_shared_passages(spark, data_dir: str) -> DataFrame:
    """How much each document loses to passages of earlier ones, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents")
    removed = F.aggregate("spans", F.lit(0).cast("long"),
                          lambda total, span: total + span["end"] - span["start"])
    return drop_shared_passages(documents.select(F.col("doc_id").alias("id"), "text")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
