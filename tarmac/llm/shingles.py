"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

The functions work on the UTF-8 bytes of an Arrow column; no Python string is
made.  Words are runs of anything but ASCII white space, with A-Z lower-cased.
Hashes stand for the shingles themselves: two different ones share a hash
about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task hashes at a time, or one longer text.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in ``data``."""
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    at = np.flatnonzero(inside)
    firsts = np.searchsorted(at, starts)
    lengths = np.diff(firsts, append=len(at))
    place = np.arange(len(at)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    return mix(np.add.reduceat(_BYTE_CODES[data[at]] * powers[place], firsts)), starts


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer than ``words`` words has its whole sequence as its one
    shingle; a missing text, or one without words, has none.
    """
    texts = texts.cast(pa.large_string())
    start = 0
    while start < len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES)))
        end = min(end, len(texts))
        yield from _chunk_sets(texts[start:end], offsets[start:end + 1], words)
        start = end


def _chunk_sets(texts: pa.Array, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets[1:] - offsets[0]
    # A space between texts keeps their words apart.
    hashes, starts = _word_hashes(np.insert(data, ends[:-1], 0x20))
    bounds = np.searchsorted(starts, np.append(0, ends + np.arange(len(ends)) + 1))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words):
        rolled = rolled * _STEP + hashes[place:place + len(rolled)]
    rolled = mix(rolled)
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    for at, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        count = last - first
        if not count or missing[at]:
            yield np.empty(0, np.uint64)
        elif count < words:
            whole = np.array([count], np.uint64)
            for place in range(first, last):
                whole = whole * _STEP + hashes[place]
            yield mix(whole)
        else:
            yield np.unique(rolled[first:last - words + 1])
