"""What the jobs return for whole tables, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tarmac.llm import (
    archives,
    bpe,
    embedding_duplicates,
    language,
    mixing,
    near_duplicates,
    personal_data,
    sharding,
    top_k,
)


def _sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _read(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{os.path.join(folder, table)}.parquet'").fetchall()


@pytest.fixture(scope="module")
def texts(odd_dir):
    return {key: text or "" for key, text in _read(odd_dir, "documents", "doc_id, text")}


def test_archived_pages(spark, odd_dir):
    pages = {key: (html or "").encode() for key, html in _read(odd_dir, "pages", "page_id, html")}
    last = {payload: key for key, payload in sorted(pages.items())}
    found = {r.page_id: tuple(r)[1:] for r in archives.archived_pages(spark, odd_dir).collect()}
    assert found == {key: (len(data), hashlib.sha1(data).hexdigest(),
                           *(("revisit", last[data]) if len(data) >= 1000 and last[data] != key else ("response", None)))
                     for key, data in pages.items()}


def _full_matches(text):
    def luhn(digits):
        doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text) if valid(m.group())]


def test_document_personal_data(spark, odd_dir, texts):
    for row in personal_data.document_personal_data(spark, odd_dir).collect():
        matches = _full_matches(texts[row.doc_id])
        counts = Counter(kind for kind, *_ in matches)
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == \
            [counts[kind] for kind in ("email", "ip", "card", "phone")]
        listed = [":".join(map(str, match)) for match in matches]
        assert row.base_sha256 == _sha256(",".join(listed))
        assert set(listed) <= set(row.spans.split(","))


def test_document_near_duplicates(spark, odd_dir, texts):
    sets, holders = {}, defaultdict(list)
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets[key] = {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[key]:
            holders[shingle].append(key)
    common = Counter((a, b) for keys in holders.values() for a in keys for b in keys if a < b)
    component = {key: key for key in texts}
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    changed = bool(links)
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates.document_near_duplicates(spark, odd_dir).collect()}
    assert found == {key: (len(sets[key]), component[key], component[key] == key) for key in texts}


def test_document_tokens(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for row in bpe.document_tokens(spark, odd_dir).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), _sha256(struct.pack(f"<{len(ids)}I", *ids)), _sha256(tokenizer.decode(ids, skip_special_tokens=False)))


def test_document_mix(spark, odd_dir, texts):
    sources = dict(_read(odd_dir, "documents", "doc_id, source"))
    sizes = {key: len(text.encode().split()) for key, text in texts.items()}
    totals, taken, targets = Counter(), Counter(), {}
    for row in mixing.document_mix(spark, odd_dir).collect():
        assert row.size == sizes[row.doc_id] and row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        totals[sources[row.doc_id]] += row.size
        taken[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = (row.source_size, row.target)
    assert {source: size for source, (size, _) in targets.items()} == dict(totals)
    assert all(abs(taken[source] - target) <= max(sizes.values()) for source, (_, target) in targets.items())
    assert sum(target for _, target in targets.values()) == pytest.approx(sum(totals.values()))


def _vectors(folder):
    """Ids, labels and vectors of the embeddings whose components are all finite."""
    rows = [(key, label, vector) for key, label, vector in _read(folder, "embeddings", "vec_id, label, embedding")
            if vector and all(x is not None and math.isfinite(x) for x in vector)]
    return np.array([r[0] for r in rows]), [r[1] for r in rows], np.array([r[2] for r in rows], np.float64)


def test_nearest_embeddings(spark, odd_dir):
    ids, _, vectors = _vectors(odd_dir)
    steps = np.floor(vectors * 256).astype(np.int64)
    expected = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = steps @ steps[at]
        others = [o for o in np.lexsort((ids, -scores)) if o != at][:5]
        expected |= {(ids[at], rank, ids[o], scores[o]) for rank, o in enumerate(others, 1)}
    assert {tuple(r) for r in top_k.nearest_embeddings(spark, odd_dir).collect()} == expected


def test_duplicate_embeddings(spark, medium_dir):
    ids, labels, vectors = _vectors(medium_dir)
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    links = same & (unit @ unit.T >= 0.93) & ~np.eye(len(ids), dtype=bool)
    found = {r.vec_id: r.n_links for r in embedding_duplicates.duplicate_embeddings(spark, medium_dir).collect()}
    assert [found[key] for key in ids.tolist()] == links.sum(axis=1).tolist()


def _jump(key, shards):
    """The walk of jump consistent hashing, one key at a time."""
    at = landed = 0
    while landed < shards:
        at = landed
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        number = xxhash.xxh64_intdigest(struct.pack("<q", at), seed)
        landed = math.floor((at + 1) / (((number >> 12) + 0.5) / 2 ** 52))
    return at


def test_document_shards(spark, odd_dir, texts):
    slots = defaultdict(list)
    for row in sharding.document_shards(spark, odd_dir).collect():
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert (row.shard, row.grown_shard) == (_jump(row.doc_id, 16), _jump(row.doc_id, 17))
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_few_labelled_documents_are_rejected(spark, medium_dir):
    """Of those that the models haven't seen, at most one in a hundred."""
    labels = dict(_read(medium_dir, "documents", "doc_id, lang"))
    held = [r for r in language.document_languages(spark, medium_dir).collect()
            if r.held_out and labels[r.doc_id] and r.lang_pred != "und"]
    assert len(held) > 100 and sum(r.rejected for r in held) <= len(held) / 100
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.97 * len(held)
