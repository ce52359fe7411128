"""Finding and masking personal data in whole documents.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that are written out in full.  A skip-chain conditional random field then
labels the other mentions of a document: a phone number repeated without its
country code, or an address quoted by its local part.  Neighbouring mentions form a
chain, and distant mentions that repeat or resemble each other share a
potential; loopy message passing makes their labels agree.  Full matches are
fixed nodes, so the field only ever adds spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.worker_memory import releasing_memory
from tarmac.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labels of a mention; the last is "no personal data".
LABELS = (*KINDS, "none")
#: How far a mention that no pattern matched counts as "none" when the field is fitted.
UNMATCHED_TRUST = 0.5
#: Rounds of message passing; messages settle within a few on documents' short loops.
ROUNDS = 12

_ANY = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit also fails from the later ones.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_WORD = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*[A-Za-z0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            done = domain.end()
            yield "email", start, done
        sign = text.find("@", max(done, sign + 1))


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def full_matches(text: str) -> list[Span]:
    """``kind, start, end`` of what the patterns find, by kind and start.

    Matches of a kind are leftmost and don't overlap; one that fails its check
    (number range, length or check digit) is dropped whole."""
    spans = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


@dataclass
class Mention:
    """A stretch of text that may be personal data; ``key`` is equal for similar ones."""

    start: int
    end: int
    key: str
    shape: str
    kind: str | None


def _key(text: str, kind: str | None) -> str:
    if kind == "email":
        return text.partition("@")[0].lower()
    digits = _NOT_DIGIT.sub("", text)
    return digits[-9:] if len(digits) >= 7 else text


def mentions(text: str, matched: list[Span]) -> list[Mention]:
    """Full matches, other long numbers, and words equal to a matched address's local part,
    in order of their start."""
    found = [Mention(start, end, _key(text[start:end], kind), kind, kind)
             for kind, start, end in matched]
    others = [("number", m) for m in _NUMBER.finditer(text)]
    names = {m.key for m in found if m.kind == "email" and len(m.key) >= 5}
    if names:
        others += [("name", m) for m in _WORD.finditer(text) if m[0].lower() in names]
    taken = sorted((start, end) for _, start, end in matched)
    starts = np.array([start for start, _ in taken])
    reach = np.maximum.accumulate(np.array([end for _, end in taken], np.int64))
    for shape, match in others:
        start, end = match.span()
        before = int(np.searchsorted(starts, end)) if taken else 0
        if before and reach[before - 1] > start:
            continue
        digits = len(_NOT_DIGIT.sub("", match[0]))
        key = match[0].lower() if shape == "name" else _key(match[0], None)
        found.append(Mention(start, end, key, f"{shape}{min(digits, 20)}", None))
    return sorted(found, key=lambda m: (m.start, m.end))


def _similar_pairs(found: list[Mention]) -> list[tuple[int, int]]:
    """Each mention with the one before it that has the same key."""
    last: dict[str, int] = {}
    pairs = []
    for at, mention in enumerate(found):
        if mention.key in last:
            pairs.append((last[mention.key], at))
        last[mention.key] = at
    return pairs


class SkipChainField:
    """Potentials of mentions, of neighbours in the chain and of similar mentions."""

    def __init__(self, counts: dict[tuple[str, str, str], float]):
        """``counts``: how often (``shape`` | ``next`` | ``similar``, value, label) was seen."""
        size = len(LABELS)
        prior = np.array([(10.0 if own == "none" else 1.0) + sum(n for (part, _, label), n in counts.items()
                                    if part == "shape" and label == own) for own in LABELS])
        prior /= prior.sum()
        self.default = np.log(prior)
        self.shapes = {}
        for shape in {value for part, value, _ in counts if part == "shape"}:
            seen = np.array([counts.get(("shape", shape, label), 0.0) for label in LABELS])
            matched, unmatched = seen * (np.arange(size) < size - 1), seen[-1]
            spread = matched + unmatched * (1 - UNMATCHED_TRUST) / (size - 1)
            spread[-1] = unmatched * UNMATCHED_TRUST
            self.shapes[shape] = np.log((spread + prior) / (spread.sum() + 1))
        self.chain, self.skip = (self._pairs(counts, part) for part in ("next", "similar"))

    @staticmethod
    def _pairs(counts: dict[tuple[str, str, str], float], part: str) -> np.ndarray:
        """Log ratio of how often labels meet to how often they would by chance.

        Without evidence, similar mentions agree and neighbours are independent.
        Neighbours never count against each other by more than a factor of 2."""
        seen = np.array([[counts.get((part, a, b), 0.0) for b in LABELS] for a in LABELS])
        seen = seen + seen.T + (np.eye(len(LABELS)) * 20 + 0.1 if part == "similar" else 1.0)
        ratio = seen * seen.sum() / np.outer(seen.sum(0), seen.sum(1))
        return np.log(ratio if part == "similar" else (1 + ratio) / 2)

    def label(self, found: list[Mention]) -> list[str]:
        """The most likely label of each mention; matched ones keep theirs."""
        own = np.array([self.shapes.get(m.shape, self.default) for m in found])
        fixed = [at for at, m in enumerate(found) if m.kind]
        own[fixed] = -50.0
        own[fixed, [LABELS.index(found[at].kind) for at in fixed]] = 0.0
        skips = _similar_pairs(found)
        edges = np.array([*((at, at + 1) for at in range(len(found) - 1)), *skips],
                         np.int64).reshape(-1, 2)
        tables = np.concatenate([np.broadcast_to(self.chain, (len(found) - 1, *self.chain.shape)),
                                 np.broadcast_to(self.skip, (len(skips), *self.skip.shape))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), len(LABELS)))
        belief = own
        for _ in range(ROUNDS):
            sent = (belief[source] - messages[back])[:, :, None] + tables
            fresh = np.logaddexp.reduce(sent, axis=1)
            fresh -= fresh.max(axis=1, keepdims=True)
            messages = (messages + fresh) / 2
            belief = own.copy()
            np.add.at(belief, target, messages)
        return [LABELS[at] for at in belief.argmax(axis=1)]


def field_counts(df: DataFrame) -> DataFrame:
    """``part, value, label, n``: what the field is fitted on, from every text of ``df``.

    Labels come from the full matches.  Only pairs of full matches tell how
    similar mentions agree, as other mentions may be personal data too."""

    @releasing_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for value in batch.column("text"):
                text = value.as_py()
                found = mentions(text, full_matches(text))
                seen.update(("shape", m.shape, m.kind or "none") for m in found)
                seen.update(("next", a.kind or "none", b.kind or "none")
                            for a, b in zip(found, found[1:]))
                seen.update(("similar", found[a].kind, found[b].kind)
                            for a, b in _similar_pairs(found) if found[a].kind and found[b].kind)
            parts = list(zip(*seen)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(part, pa.string()) for part in parts),
                 pa.array(list(seen.values()), pa.int64())], ["part", "value", "label", "n"])

    return df.select("text").where(F.col("text").rlike("[0-9@]")) \
        .mapInArrow(count, "part string, value string, label string, n long") \
        .groupBy("part", "value", "label").agg(F.sum("n").alias("n"))


def fit_field(df: DataFrame) -> SkipChainField:
    """Fit the potentials on all texts; their counts have at most a few hundred rows."""
    return SkipChainField({(row["part"], row["value"], row["label"]): row["n"]
                           for row in field_counts(df).collect()})


def personal_spans(text: str | None, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """Full matches, and the spans that the field adds.

    The field carries labels over from full matches to other mentions of the same data, so a
    text without a full match has no spans."""
    if not text or not _ANY.search(text):
        return [], []
    matched = full_matches(text)
    if not matched:
        return [], []
    found = mentions(text, matched)
    if len(found) == len(matched):
        return matched, []
    return matched, [(label, m.start, m.end) for m, label in zip(found, field.label(found))
                     if not m.kind and label != "none"]


_SPANS = "array<struct<kind:string,start:int,end:int,matched:boolean>>"


def find_personal_data(df: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``personal_data``: the spans found in it, by kind and start.

    Offsets count code points, the end excluded; ``matched`` tells full matches from
    spans that the field added.  A missing text has none, repeated rows each get their own,
    and an empty table gives no rows."""
    rest = [f for f in df.schema.fields if f.name not in (text, "personal_data")]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)

    @releasing_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("matched", pa.bool_())]))
        for batch in batches:
            rows = []
            for value in batch.column(text):
                matched, added = personal_spans(value.as_py(), field)
                spans = [(*s, True) for s in matched] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "matched"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in rest), pa.array(rows, kind)],
                [*(f.name for f in rest), "personal_data"])

    return df.mapInArrow(find, f"{fields}personal_data {_SPANS}")


def mask_personal_data(df: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """Put the kind in brackets, such as ``[EMAIL]``, in place of all personal data.

    Overlapping spans become one, named after the first.  Other columns, and texts
    without personal data, stay as they are."""

    @releasing_memory
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            masked = [_masked(value.as_py(), field) for value in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at),
                                   pa.array(masked, batch.schema.field(at).type))

    return df.mapInArrow(mask, df.schema)


def _masked(text: str | None, field: SkipChainField) -> str | None:
    matched, added = personal_spans(text, field)
    if not matched:
        return text
    parts, done = [], 0
    for kind, start, end in sorted(matched + added, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the full matches, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_field(documents))
    matched = F.filter("personal_data", lambda s: s["matched"])
    kinds = F.transform(matched, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(matched).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))
