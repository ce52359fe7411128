"""Operators on whole tables against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import archives, bpe, embedding_duplicates, mixing, sharding, top_k
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table


def test_shards_are_stable_and_slots_gapless(spark):
    df = spark.range(5000).select(F.col("id").alias("key"), F.lit("x").alias("slot"))
    before = {r.key: r.shard for r in sharding.assign_shards(df, "key", 7).collect()}
    rows = sharding.assign_shards(df, "key", 8).collect()
    moved = [r for r in rows if r.shard != before[r.key]]
    assert all(r.shard == 7 for r in moved) and 450 < len(moved) < 800
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 450 < len(slots) < 800
    odd = spark.createDataFrame([(None,), (None,), (1,), (1,)], "key long")
    assert len({(r.shard, r.slot) for r in sharding.assign_shards(odd, "key", 4).collect()}) == 4
    assert sharding.assign_shards(odd.limit(0), "key", 4).count() == 0


def _targets(sizes, weights, most):
    """Share out the total by weight, again and again, until no source is above its cap."""
    target, free, left = {}, dict(zip(sizes, weights)), float(sum(sizes.values()))
    while free:
        level = left / sum(free.values())
        full = [s for s in free if most * sizes[s] < level * free[s]]
        if not full:
            return target | {s: level * w for s, w in free.items()}
        for source in full:
            target[source] = most * sizes[source]
            left -= target[source]
            del free[source]
    return target


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(4)
    counts = {"a": 20, "b": 900, "c": 300, None: 50}
    rows = [(i, source, int(size), float(quality)) for i, (source, size, quality) in enumerate(
        (s, rng.integers(0, 40), rng.choice([0.25, 1, np.nan])) for s, n in counts.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    mixed = mixing.mix_sources(df).collect()
    assert len(mixed) == len(rows)
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in counts}
    expected = _targets(sizes, [5, 2, 1, 5], 3.0)
    for source in counts:
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 40
        assert max(r.copies for r in own) - min(r.copies for r in own if r.size) <= 1
    again = mixing.mix_sources(df.repartition(5)).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(mixed, key=lambda r: r.doc_id)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_archives_round_trip(spark):
    """Made-up pages: equal large payloads are stored once, in the record with the largest id."""
    large = "<p>" + "text é " * 300
    pages = [(i, f"http://x.example/{i}", f"<html>{i}" + "<p>words of page</p>" * (i % 50)) for i in range(300)]
    pages += [(400, "http://a b\r\nX: y", large), (401, None, large), (402, "u", large), (403, "u", "small"),
              (404, "u", "small"), (405, "u", None), (406, "u", "")]
    df = spark.createDataFrame(pages, "record_id long, url string, payload string")
    written = archives.write_archives(df, fresh_dir(spark, "warc-test"))
    found = {r.record_id: r for r in archives.read_archives(written).collect()}
    assert len(found) == len(pages) == written.agg(F.sum("records")).first()[0]
    last = {}
    for record_id, _, payload in pages:
        last[payload] = record_id
    for record_id, _, payload in pages:
        data, row = (payload or "").encode(), found[record_id]
        kept = len(data) < 1000 or last[payload] == record_id
        assert (row.record_type, row.refers_to) == (("response", None) if kept else ("revisit", last[payload]))
        assert row.payload == (data if kept else None)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    empty = archives.write_archives(df.limit(0), fresh_dir(spark, "warc-test"))
    assert archives.read_archives(empty).count() == 0


def test_records_that_share_an_id_keep_their_own_payload(spark):
    first, second = "a" * 1500, "b" * 1500
    df = spark.createDataFrame([(5, first), (5, second), (9, first), (None, second)],
                               "record_id long, payload string")
    found = {(r.record_id, bytes(r.payload).decode()): r.refers_to
             for r in archives.with_references(df).collect()}
    assert found == {(5, first): 9, (5, second): None, (9, first): None, (None, second): None}


def test_archive_starts_with_its_dictionary():
    import io
    file = io.BytesIO()
    records = [archives._record(i, "http://x.example", b"<p>some words</p>" * (1 + i % 9),
                                "00" * 20, 17 * (1 + i % 9), None, "2024-01-01T00:00:00Z") for i in range(400)]
    assert archives._write(iter(records), file) == 400
    assert file.getvalue()[:4] == bytes.fromhex("5d2a4d18")
    assert len(file.getvalue()) < sum(map(len, records)) / 2


@pytest.mark.parametrize("block", [8192, 16])
def test_top_k_equals_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "CANDIDATES", block)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-9, 9, (150, 20))
    vectors[50:60] = vectors[50]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (910, [3, 4])],
                               "id long, vector array<long>")
    found = {}
    for r in top_k.top_k(df, F.col("id") % 10 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for query in range(0, 150, 10):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:5]
        assert found[query] == {rank: (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert found[900] == {1: (910, 11)} and found[910] == {1: (900, 11)}
    assert top_k.top_k(df.limit(0), F.col("id") >= 0, 5).count() == 0


@pytest.mark.parametrize("block", [4096, 60])
def test_embedding_duplicates_equal_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 16)) * 0.2
    labels = rng.integers(0, 2, 400).tolist()
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    rows += [(500, None, [1.0] * 16), (501, 0, None), (502, 0, [0.0] * 16), (503, 1, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    found = {r.id: r for r in embedding_duplicates.similar_vectors(df, 0.93).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    label = np.arange(400)
    while (least := np.where(linked, label, 999).min(axis=1)).tolist() != label.tolist():
        label = least
    assert [found[i].n_links for i in range(400)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(400)] == label.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(500, 504))
    assert embedding_duplicates.similar_vectors(df.limit(0), 0.93).count() == 0


def test_every_copy_of_an_embedding_is_linked_with_all_others(spark):
    rng = np.random.default_rng(152)
    vectors = rng.normal(size=(2000, 64))
    copies = rng.choice(2000, 101, replace=False)
    vectors[copies] = vectors[copies[0]]
    df = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)],
                               "id long, label int, vector array<double>")
    found = {r.id: r for r in embedding_duplicates.similar_vectors(df, 0.93).collect()}
    assert {i for i, r in found.items() if r.n_links} == set(copies.tolist())
    assert {(found[i].n_links, found[i].component_id) for i in copies.tolist()} == {(100, copies.min())}


def test_corpus_keeps_documents_without_an_id(spark):
    """Made-up texts of ten words; five of them are there twice."""
    rows = [(None, source, " ".join(f"{source}{i}w{word}" for word in range(10)))
            for source, n in (("a", 30), ("b", 60)) for i in [*range(n - 5), *range(5)]]
    rows += [(1, "b", "one " * 10), (2, "b", "one " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id IS NULL OR doc_id = 1").collect(), key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "").collect()
    for source, weight in (("a", 5), ("b", 2)):
        assert abs(10 * sum(r.source == source for r in mixed) - 910 * weight / 7) <= 5
    assert {r.text for r in mixed if r.source == "a"} == {r[2] for r in rows if r[1] == "a"}


def test_columns_of_the_documents_come_back_unchanged(spark, medium_dir):
    """Also those named like columns that the stages use inside."""
    extra = ["score", "bits", "rejected", "lang_pred", "copy", "copies", "row", "size", "_block", "_value",
             "_g", "group", "block", "value", "order", "before", "id"]
    docs = read_table(spark, medium_dir, "documents").where("doc_id < 200").withColumns(
        {name: F.concat_ws(":", F.lit(name), "doc_id") for name in extra})
    given = {r.doc_id: r for r in docs.select("doc_id", *extra).collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium_dir)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *extra).collect()
        assert rows and all(r == given[r.doc_id] for r in rows)
    sharded = sharding.assign_shards(docs.select("doc_id", *extra), "doc_id", 4)
    assert {r[:-2] for r in sharded.collect()} == set(given.values())


def test_corpus_from_documents_to_tokens(spark, scratch):
    """Made-up documents of one source, so that the mix takes each of them once."""
    rng = random.Random(7)
    words = "the house stands near old river where people often walk with their dogs after long days of work".split()
    texts = {i: " ".join(rng.choice(words) for _ in range(40)) for i in range(80)}
    kept = dict(texts)
    texts[100] = texts[3]
    texts[101] = texts[4] + " dogs"
    texts |= {102: "".join(rng.choice("bcdfghjkqvwxz ") for _ in range(200)), 103: "12 34 !?", 104: "", 105: None}
    texts[106] = "people walk near the river with kim@mail.example after work"
    kept[106] = "people walk near the river with [EMAIL] after work"
    rows = [(i, text, "en" if i < 100 else None, "web") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    found = corpus_pipeline.run(spark, scratch).collect()
    assert len(found) == len(kept)
    expected = {i: tokenizer.decode(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in kept.items()}
    assert {r.doc_id: tokenizer.decode(r.token_ids) for r in found} == expected
