"""Language identification with character n-gram models.

One interpolated Kneser-Ney model per language is fitted on a bounded sample
of labelled documents; Spark counts the n-grams.  Each model is a set of
sorted arrays that numpy searches for a whole batch at once.  A text gets the
language whose model needs the fewest bits per letter.  It is rejected when it has no
letters, or when even that model explains it no better than letters in random order.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.totals import unit_hash
from tarmac.llm.worker_memory import releasing_memory
from tarmac.sources.tables import read_table

#: Length of the character sequences that are counted.
ORDER = 4
#: Labelled documents per language (about) that the models are fitted on.
SAMPLE_DOCUMENTS = 1200
#: Letters after which more text adds no confidence.
CONFIDENT_LETTERS = 60
#: Share of calibration texts that stay under their language's limit, and share of the same
#: texts with shuffled letters that may do so.
ACCEPTED_TEXTS = 0.99
ACCEPTED_SHUFFLED = 0.05
#: Characters that a task scores at a time, or one longer text.
CHUNK_CHARS = 1_000_000
#: Result for a text without letters.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts, one for each letter or word end, and the texts' ends.

    Texts are lower-cased, and everything between letters counts as one space.
    Each symbol takes 16 bits: code points above them fold into the private range.
    """
    joined = "".join((text or "").lower() + "\n" for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    breaks = _line_ends(texts)
    letter = _letters()[points]
    starts = np.append(0, breaks[:-1])
    follows = np.append(False, letter[:-1])
    follows[starts] = False
    keep = letter | follows
    symbols = np.where(letter, np.where(points > 0xFFFF, 0xE000 | points & 0xFFF, points), 32)
    symbols = symbols[keep].astype(np.uint64)
    ends = np.append(0, np.cumsum(keep))[breaks]
    first = np.zeros(len(symbols), np.int64)
    begins = np.append(0, ends[:-1])
    filled = begins < ends
    first[begins[filled]] = begins[filled]
    place = np.arange(len(symbols)) - np.maximum.accumulate(first)
    packed = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.append(np.full(back, 32, np.uint64), symbols[:-back])[:len(symbols)]
        packed |= np.where(place >= back, earlier, np.uint64(32)) << np.uint64(16 * back)
    return packed, ends


def _line_ends(texts: list[str | None]) -> np.ndarray:
    """Where each text ends in the joined text, its separator included."""
    return np.cumsum(np.array([len((text or "").lower()) + 1 for text in texts], np.int64))


@dataclass
class LanguageModel:
    """Interpolated Kneser-Ney probabilities of one language in sorted arrays.

    ``levels`` has, for each order from 1 up: sorted n-grams and their discounted
    shares, sorted contexts and the weight that each leaves to the order below.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    symbols: int

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
        levels = []
        symbols = len(np.unique(keys & np.uint64(0xFFFF))) + 1
        for order in range(ORDER, 0, -1):
            discount = _discount(counts)
            contexts, group = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(group, counts)
            kinds = np.bincount(group)
            levels.append((keys, (counts - discount) / total[group], contexts,
                           discount * kinds / total))
            # A lower order counts in how many contexts an n-gram appears, not how often.
            mask = np.uint64((1 << 16 * (order - 1)) - 1)
            keys, counts = np.unique(keys & mask, return_counts=True)
        return cls(levels[::-1], symbols)

    def probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Probability of each n-gram's last symbol after the others."""
        result = np.full(len(packed), 1.0 / self.symbols)
        for order, (keys, shares, contexts, weights) in enumerate(self.levels, 1):
            own = packed & np.uint64((1 << 16 * order) - 1)
            result = _find(contexts, weights, own >> np.uint64(16), 1.0) * result \
                + _find(keys, shares, own, 0.0)
        return result


def _discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once and twice else 0.5


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class LanguageScorer:
    """All languages' models, with the costs of every n-gram that any of them has seen."""

    def __init__(self, models: dict[str, LanguageModel]):
        self.languages, self.models = sorted(models), models
        tops = [model.levels[-1][0] for model in models.values()]
        self.keys = np.unique(np.concatenate([np.empty(0, np.uint64), *tops]))
        self.costs = self._costs(self.keys)
        #: Most bits a letter that a text of each language may need; set by calibration.
        self.limits = np.full(len(models), np.inf)

    def _costs(self, packed: np.ndarray) -> np.ndarray:
        costs = np.empty((len(packed), len(self.languages)), np.float32)
        for at, name in enumerate(self.languages):
            costs[:, at] = -np.log2(self.models[name].probabilities(packed))
        return costs

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of each text under each language, and each text's symbols."""
        packed, ends = grams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        lengths = np.diff(ends, prepend=0)
        if len(packed):
            at = np.minimum(np.searchsorted(self.keys, packed), len(self.keys) - 1)
            costs = self.costs[at]
            unseen = np.flatnonzero(self.keys[at] != packed)
            costs[unseen] = self._costs(packed[unseen])
            filled = lengths > 0
            sums[filled] = np.add.reduceat(costs, (ends - lengths)[filled], dtype=np.float64)
        return sums / np.maximum(lengths, 1)[:, None], lengths

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray,
                                                         np.ndarray]:
        """Language, confidence, bits per letter and rejection of each text."""
        bits, lengths = self.bits(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        weight = np.minimum(lengths, CONFIDENT_LETTERS)[:, None]
        confidence = 1 / np.exp2((least[:, None] - bits) * weight).sum(axis=1)
        known = lengths > 0
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, confidence, 0.0), least, ~known | (least > self.limits[best])


def _chunks(column: pa.Array) -> Iterator[tuple[slice, list[str | None]]]:
    start, size, texts = 0, 0, []
    for at, value in enumerate(column):
        text = value.as_py()
        if texts and size + len(text or "") > CHUNK_CHARS:
            yield slice(start, at), texts
            start, size, texts = at, 0, []
        texts.append(text)
        size += len(text or "")
    if texts:
        yield slice(start, len(column)), texts


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in the texts of each language."""

    @releasing_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _chunks(batch.column("text")):
                languages = batch.column("lang")[part].to_pylist()
                for language in sorted(set(languages)):
                    packed, _ = grams([t for t, own in zip(texts, languages) if own == language])
                    keys, counts = np.unique(packed, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(keys), pa.string()),
                         pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                        ["lang", "gram", "n"])

    return labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageScorer:
    """Fit a model for each language of ``doc_id, text, lang``; rows without either are left out.

    About ``sample_documents`` texts of each language are used, drawn by a hash of
    ``doc_id``; so the models and their size don't grow with the input.  A tenth of
    them is kept for calibration: a language's limit lies where its texts with shuffled
    letters begin, but never so low that it rejects the texts themselves.  So texts on
    other subjects than the labelled ones are accepted too.  Without labelled rows there are
    no languages.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    draw = unit_hash(F.col("doc_id"), F.lit("language"))
    rate = F.lit(0.0)
    for language, size in sizes.items():
        rate = F.when(F.col("lang") == language, min(1.0, sample_documents / size)).otherwise(rate)
    sample = labelled.where(draw < rate)
    for_limits = unit_hash(F.col("doc_id"), F.lit("calibration")) < 0.1
    counts = count_grams(sample.where(~for_limits)).toPandas()
    models = {
        language: LanguageModel.fit(*_sorted_counts(own["gram"].to_numpy(), own["n"].to_numpy()))
        for language, own in counts.groupby("lang")}
    scorer = LanguageScorer(models)
    shuffled = F.udf(shuffled_letters, "string", useArrow=True)("text")
    calibration = identify(sample.where(for_limits).select(
        "lang", F.posexplode(F.array("text", shuffled)).alias("shuffled", "text")), scorer)
    limits = {row["lang"]: row["limit"] for row in calibration.groupBy("lang").agg(F.greatest(
        F.percentile_approx(F.when(F.col("shuffled") == 0, F.col("bits")), ACCEPTED_TEXTS),
        F.percentile_approx(F.when(F.col("shuffled") == 1, F.col("bits")), ACCEPTED_SHUFFLED),
    ).alias("limit")).collect()}
    scorer.limits = np.array([limits.get(name, np.inf) for name in scorer.languages])
    return scorer


def shuffled_letters(text: str) -> str:
    """The text's characters in an order that is random, but the same in every run."""
    return "".join(random.Random(len(text)).sample(text, len(text)))


def _sorted_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], counts[order]


def identify(df: DataFrame, scorer: LanguageScorer, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``bits`` and ``rejected`` to every row.

    A text that is missing or has no letter is ``und``, scores 0 and is rejected.
    Columns of ``df`` with these names are replaced.
    """
    if not scorer.languages:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0),
                               "bits": F.lit(0.0), "rejected": F.lit(True)})
    model = df.sparkSession.sparkContext.broadcast(scorer)
    added = ["lang_pred", "score", "bits", "rejected"]
    kept = df.drop(*added)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    @releasing_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _chunks(batch.column(text)):
                names, confidence, bits, rejected = model.value.classify(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[column[part] for column in batch.columns], pa.array(names, pa.string()),
                     pa.array(confidence), pa.array(bits), pa.array(rejected)],
                    [*batch.schema.names, *added])

    return kept.mapInArrow(
        score, f"{fields}, lang_pred string, score double, bits double, rejected boolean")


def for_learning(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; a fixed quarter is held out for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    learnt = F.coalesce(for_learning(F.col("doc_id")), F.lit(False))
    scorer = fit_languages(documents.where(learnt))
    return identify(documents.select("doc_id", "text"), scorer) \
        .select("doc_id", (~learnt).alias("held_out"), "lang_pred", "score", "rejected")
