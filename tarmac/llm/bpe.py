"""Byte-pair encoding and decoding of whole documents.

Every task keeps an index of its own: the new words of a batch are laid
out as one array of symbols, and each mergeable pair is mapped to all its
positions there.  Merges are applied in ascending rank, each to all positions
at once, and only the pairs next to a merged position are looked up again.
The text never leaves its task, so nothing is shuffled.

The vocabulary file is one of the ``tokenizers`` library, with word-end
suffixes and byte-level symbols; ids and decoded text equal that library's.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarmac.llm.worker_memory import releasing_memory
from tarmac.sources.tables import read_table

#: Distinct pieces of text whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 150_000

#: Pieces that one pair index holds; it needs about 300 bytes for each.
INDEXED_PIECES = 100_000

#: Characters that a task encodes at a time, or one longer text.
PART_CHARS = 8_000_000

#: Tokens that a task decodes or returns at a time.
CHUNK_TOKENS = 1_000_000

SPACE = regex.compile(r"\s+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in visible)
    table = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


class PairMerger:
    """Merge rules as sorted arrays, and their application to many words at once."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        """``pairs``: left and right symbol of each rule by rank; ``merged``: the result."""
        self.pairs, self.merged = pairs, merged
        keys = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where no rule has it."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within words that end before ``ends``; returns symbols and new ends."""
        n = len(symbols)
        if not n:
            return symbols, ends
        # Position n stands for "outside the word" and holds no symbol.
        sym = np.append(symbols, -1).astype(np.int64)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], after[n], before[np.append(0, ends[:-1])] = n, n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self._ranks(sym[positions], sym[after[positions]])
            known = ranks >= 0
            ranks, positions = ranks[known], positions[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            starts = [0, *cuts.tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                if rank not in index:
                    index[rank] = []
                    heappush(active, rank)
                index[rank].append(positions[start:end])

        add(np.arange(n))
        heapify(active)
        while active:
            rank = heappop(active)
            left, right = self.pairs[rank].tolist()
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[(sym[at] == left) & (sym[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run such as aaaa, every second pair from the left is merged.
                fresh = np.append(True, after[at[:-1]] != at[1:])
                first = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            sym[at], sym[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([before[at], at]))
        alive = sym[:n] >= 0
        return sym[:n][alive].astype(np.int32), np.cumsum(alive)[ends - 1]


class BpeCodec:
    """Encodes texts to token ids and decodes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [rule if isinstance(rule, list) else rule.split(" ")
                 for rule in spec["model"]["merges"]]
        self.merger = PairMerger(np.array([[vocab[a], vocab[b]] for a, b in pairs]),
                                 np.array([vocab[a + b] for a, b in pairs]))
        self.inner = np.array([vocab[c] for c in byte_symbols()])
        self.final = np.array([vocab[c + suffix] for c in byte_symbols()])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.word_pattern = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        names = {i: s for s, i in (vocab | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _pieces(self, text: str) -> list[str]:
        """Normalised text between white space; special tokens follow a space, to tell them apart."""
        if self.special_pattern.search(text) is None:
            return self._plain_pieces(text)
        pieces, start = [], 0
        for match in self.special_pattern.finditer(text):
            pieces += [*self._plain_pieces(text[start:match.start()]), " " + match[0]]
            start = match.end()
        return [*pieces, *self._plain_pieces(text[start:])]

    def _plain_pieces(self, text: str) -> list[str]:
        # Each letter is lowered by itself, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also parts at four control characters that are not white space.
        return SPACE.split(text) if SEPARATORS.search(text) else text.split()

    def _learn_new_pieces(self) -> None:
        """Encode the pieces met since the last call."""
        new = list(islice(self.codes, len(self.starts) - 1, None))
        for start in range(0, len(new), INDEXED_PIECES):
            self._learn(new[start:start + INDEXED_PIECES])

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces in one pair index."""
        words = [[] if piece[:1] == " " else self.word_pattern.findall(piece) for piece in new]
        raw = [word.encode() for piece in words for word in piece]
        ends = np.cumsum([len(word) for word in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        ids, ends = self.merger.merge(symbols, ends)
        ends = np.append(0, ends)[np.cumsum([len(piece) for piece in words], dtype=np.int64)]
        special = [at for at, piece in enumerate(new) if piece[:1] == " "]
        if special:
            ids = np.insert(ids, ends[special], [self.special[new[at][1:]] for at in special])
            ends = ends + np.cumsum(np.isin(np.arange(len(new)), special))
        self.starts = np.append(self.starts, ends + len(self.ids))
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of every text (none for a missing one).

        Texts are taken in parts of about ``PART_CHARS`` characters, each with a pair index
        of its own for the pieces that it is the first to use."""
        coded, size = [], 0
        for text in texts:
            pieces = self._pieces(text or "")
            coded.append(np.fromiter(map(self.codes.__getitem__, pieces), np.int32, len(pieces)))
            size += len(text or "")
            if size >= PART_CHARS:
                yield from self._spell_all(coded)
                coded, size = [], 0
        yield from self._spell_all(coded)

    def _spell_all(self, coded: list[np.ndarray]) -> Iterator[np.ndarray]:
        self._learn_new_pieces()
        yield from map(self._spell, coded)
        if len(self.codes) > REMEMBERED_PIECES:
            self._forget()

    def _spell(self, pieces: np.ndarray) -> np.ndarray:
        """Concatenate the ids of the given pieces."""
        starts = self.starts[pieces]
        lengths = self.starts[pieces + 1] - starts
        shift = starts - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def decode(self, documents: Sequence[np.ndarray]) -> pa.Array:
        """The text of each id sequence: its tokens joined by spaces."""
        ends = np.append(0, np.cumsum([len(ids) for ids in documents]))
        tokens = self.names.take(pa.array(np.concatenate([np.empty(0, np.int32), *documents])))
        return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), tokens), " ")


@lru_cache(maxsize=1)
def load_codec(path: str) -> BpeCodec:
    """One codec per Python worker."""
    return BpeCodec(path)


def _slices(documents: Iterable[np.ndarray]) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Ranges of documents with about ``CHUNK_TOKENS`` tokens or more, and their ids."""
    start, size, held = 0, 0, []
    for at, ids in enumerate(documents, 1):
        held.append(ids)
        size += len(ids)
        if size >= CHUNK_TOKENS:
            yield slice(start, at), held
            start, size, held = at, 0, []
    if held:
        yield slice(start, start + len(held)), held


def encode_documents(df: DataFrame, vocabulary: str, text: str = "text",
                     output: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by ``output``, its token ids as ``array<int>``.

    A missing or empty text has no tokens.  ``vocabulary`` is the path of the
    vocabulary file on every executor.
    """
    rest = [f for f in df.schema.fields if f.name not in (text, output)]
    schema = T.StructType([*rest, T.StructField(output, T.ArrayType(T.IntegerType()))])

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(vocabulary)
        for batch in batches:
            for part, ids in _slices(codec.encode(_texts(batch.column(text)))):
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                flat = np.concatenate(ids)
                columns = [batch.column(f.name)[part] for f in rest]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(ends, flat)], schema.fieldNames())

    return df.mapInArrow(run, schema)


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def round_trip_digests(df: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of ``doc_id, text``.

    Encodes each text and decodes its ids in the same task, so that neither
    leaves it: ids are hashed as little-endian 32-bit numbers, text as UTF-8.
    """

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(vocabulary)
        for batch in batches:
            for part, ids in _slices(codec.encode(_texts(batch.column("text")))):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                             pa.string()),
                    pa.array([hashlib.sha256(text.as_buffer()).hexdigest()
                              for text in codec.decode(ids)], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select("doc_id", "text").mapInArrow(
        run, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
             "ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return round_trip_digests(read_table(spark, data_dir, "documents"),
                              vocabulary or default_vocabulary())
