"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Periods are searched octave by octave (1, 2-3, 4-7, ...).  A text is cut into
overlapping tiles that are long against the periods of their octave, and every tile is
solved on its own.  In a tile, boundaries lie so close together that every run of the octave
holds the whole block behind one of them, once more one period later.  From
there, the run reaches as far as the words agree forwards and backwards (the Z-values
of the boundary).  Tiles cut long runs into fragments; these are shuffled by text and
period and stitched together where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix

#: Words of a run at least.
LEAST_WORDS = 12
#: Words of a tile at least, and of the short texts that are solved together.
TILE_WORDS = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _block_hashes(words: np.ndarray, highest: int) -> list[np.ndarray]:
    """Hashes of the blocks of 1, 2, 4, ... words that start at each word."""
    levels = [mix(words.astype(np.uint64) + np.uint64(1))]
    for level in range(highest):
        size, last = 1 << level, levels[-1]
        if len(last) <= size:
            break
        levels.append(mix(last[:-size] * _STEP + last[size:]))
    return levels


def _agree(hashes: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the blocks at ``at`` and one ``period`` later are there and equal."""
    inside = (at >= 0) & (at + period < len(hashes))
    at = np.where(inside, at, 0)
    return inside & (hashes[at] == hashes[np.where(inside, at + period, 0)])


def _octave(levels: list[np.ndarray], octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs with a period from ``2 ** octave`` on, below twice that."""
    least = 1 << octave
    # A run has so many words that agree with those one period later: enough to hold a block.
    level = {0: 2, 1: 2, 2: 1}.get(octave, octave - 1)
    size = 1 << level
    none = np.empty(0, np.int64)
    if level >= len(levels) or len(levels[level]) <= least:
        return none, none, none
    hashes = levels[level]
    # Filler that equals nothing lets the last boundaries look a whole octave ahead.
    ahead = np.concatenate([hashes[least:], np.zeros(least, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(ahead, least)[::size]
    blocks = hashes[:len(hashes) - least + 1:size, None][:len(later)]
    boundary, period = [none], [none]
    rows = max(1, (1 << 22) // least)
    for first in range(0, len(blocks), rows):
        at, offset = np.nonzero(later[first:first + rows] == blocks[first:first + rows])
        boundary.append((first + at) * size)
        period.append(least + offset)
    boundary, period = np.concatenate(boundary), np.concatenate(period)
    order = np.lexsort((boundary, period))
    boundary, period = boundary[order], period[order]
    # Neighbouring boundaries with the same period lie in one run.
    new = np.append(True, (np.diff(period) != 0) | (np.diff(boundary) != size))[:len(period)]
    start, period = boundary[new], period[new]
    end = boundary[np.append(new[1:], True)[:len(new)]] + size
    for lower in reversed(range(level)):
        start = start - (_agree(levels[lower], start - (1 << lower), period) << lower)
        end = end + (_agree(levels[lower], end, period) << lower)
    end = end + period
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    return start[long], end[long], period[long]


def find_runs(words: np.ndarray, octaves: range) -> np.ndarray:
    """``start, end, period`` of the runs in ``words`` (numbers below 2 ** 63), one row each.

    Of several periods of one stretch only the smallest counts."""
    levels = _block_hashes(words, max(3, octaves.stop))
    found = np.stack([np.concatenate(column) for column in zip(
        (np.empty(0, np.int64),) * 3, *(_octave(levels, octave) for octave in octaves))], axis=1)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[:len(found)]
    return found[first]


def _tiles(count: int) -> Iterator[tuple[int, int, range]]:
    """Start, end and octaves of the tiles of a long text with ``count`` words.

    Two neighbouring tiles share half their words, which is twice their longest period at
    least: a run is whole in one of them, or they share enough of it to stitch it."""
    common = TILE_WORDS.bit_length() - 4
    for octaves in [range(common), *(range(o, o + 1) for o in range(common, count.bit_length() - 1))]:
        size = max(TILE_WORDS, 8 << octaves.start)
        for start in range(0, max(1, count - size // 2), size // 2):
            yield start, min(count, start + size), octaves


def _solve(keys: list, texts: list[np.ndarray]) -> Iterator[tuple[str, int, int, int]]:
    """Fragments of short texts, solved side by side with a word of its own after each."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    # Each text numbers its words above those of the texts before it.
    joined = np.concatenate([np.append(words, len(words)) + end - len(words)
                             for words, end in zip(texts, ends)])
    found = find_runs(joined, range(max(map(len, texts)).bit_length() - 1))
    owner = np.searchsorted(ends, found[:, 0], side="right")
    offset = np.append(0, ends)[owner]
    for at, (start, end, period), before in zip(owner.tolist(), found.tolist(), offset.tolist()):
        yield keys[at], start - before, end - before, period


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, int]]:
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(*(batch.column(name) for name in ("key", "text"))):
            numbers: dict[bytes, int] = {}
            words = np.array([numbers.setdefault(word, len(numbers))
                              for word in text.as_buffer().to_pybytes().split()], np.int64)
            if len(words) > TILE_WORDS:
                for start, end, octaves in _tiles(len(words)):
                    for first, last, period in find_runs(words[start:end], octaves).tolist():
                        yield key.as_py(), start + first, start + last, period
            elif len(words) >= LEAST_WORDS:
                keys.append(key.as_py())
                texts.append(words)
                size += len(words)
            if size > TILE_WORDS:
                yield from _solve(keys, texts)
                keys, texts, size = [], [], 0
        if keys:
            yield from _solve(keys, texts)


def _fragment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for fragment in _fragments(batches):
        held.append(fragment)
        if len(held) == 50_000:
            yield _fragment_batch(held)
            held = []
    yield _fragment_batch(held)


def _fragment_batch(held: list[tuple[str, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*held)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
        ["key", "start", "end", "period"])


def stitch(fragments: DataFrame) -> DataFrame:
    """Join the fragments ``key, start, end, period`` of cut runs: ``key, start, length, period``.

    Fragments of one run overlap by a period or more, different runs of the same
    period by less.  A stretch found with several periods keeps the smallest."""
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True))
    whole = fragments.withColumn("apart", apart.cast("int")) \
        .withColumn("run", F.sum("apart").over(order)) \
        .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy("key", "start", "end").agg(F.min("period").alias("period")) \
        .select("key", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def _drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            words = text.as_buffer().to_pybytes().split()
            keep = np.ones(len(words), bool)
            for run in runs or []:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            texts.append(b" ".join(word for word, kept in zip(words, keep.tolist()) if kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("runs"), pa.array(texts, pa.binary()).cast(pa.string())],
            ["id", "runs", "collapsed"])


def collapse_runs(df: DataFrame) -> DataFrame:
    """``id, runs, collapsed`` for every row of ``id, text``.

    Words are parted by ASCII white space.  ``runs`` lists ``start, length, period`` (in
    words, from 0) of each stretch of at least 12 words and two periods that can't
    be extended, by start, then period.  ``collapsed`` is the text without the words that repeat
    an earlier period of a run, joined by single spaces.  A missing text is empty, has
    no runs and collapses to an empty text.  Repeated rows, and rows that share an id, are
    each judged by their own text; a missing id is an id like any other.
    """
    rows = df.select("id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.concat_ws(":", F.xxhash64("text"), "id")
    fragments = rows.select(key.alias("key"), "text").mapInArrow(
        _fragment_batches, "key string, start long, end long, period long").distinct()
    runs = stitch(fragments).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    runs = runs.select("key", F.transform("runs", lambda run: F.struct(
        run["start"].alias("start"), run["length"].alias("length"),
        run["period"].alias("period"))).alias("runs"))
    number = df.schema["id"].dataType.simpleString()
    return rows.withColumn("key", key).join(runs, "key", "left").select("id", "text", "runs") \
        .mapInArrow(_drop_repeats, f"id {number}, runs array<struct<start:long,length:long,"
                                   "period:long>>, collapsed string") \
        .withColumn("runs", F.coalesce("runs", F.array().cast(
            "array<struct<start:long,length:long,period:long>>")))


def run_digests(df: DataFrame) -> DataFrame:
    """The runs of every row of ``doc_id, text`` in short: their number, the longest one
    (of equal ones the first, then that of the smallest period), and digests of all runs and
    of the collapsed text."""
    found = collapse_runs(df.withColumnRenamed("doc_id", "id"))
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
        F.floor(F.lit(-1000) * F.col("longest.shorter") / F.col("longest.period"))
        .cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
