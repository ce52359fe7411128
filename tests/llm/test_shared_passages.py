"""Shared passages against a search of all 50-byte strings, on texts made up here."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import shared_passages


def _expected(rows):
    """``id, spans, kept`` of every row."""
    first = {}
    for key, data in rows:
        for at in range(len(data) - 49):
            text = data[at:at + 50]
            first[text] = min(key, first.get(text, key))
    for key, data in rows:
        shared = [False] * len(data)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < key:
                shared[at:at + 50] = [True] * 50
        edges = [at for at in range(len(data) + 1)
                 if (at > 0 and shared[at - 1]) != (at < len(data) and shared[at])]
        yield (key, [tuple(edges[at:at + 2]) for at in range(0, len(edges), 2)],
               bytes(byte for byte, gone in zip(data, shared) if not gone))


def _texts():
    rng = random.Random(2)
    letters = "abcdefgh é"
    passages = ["".join(rng.choice(letters) for _ in range(size)) for size in (48, 49, 50, 51, 80, 400)]
    passages += ["=" * 300, "ab" * 60, "0123456789" * 12]
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            if rng.random() < 0.3:
                passage = passage[rng.randrange(len(passage)):]
            parts += [passage, "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 70])))]
        texts.append("".join(parts))
    return texts + ["", "short", texts[0], texts[1], texts[1][:-1]]


@pytest.mark.parametrize("parts", [1, 7])
def test_kept_text_equals_a_search_of_all_strings(spark, monkeypatch, parts):
    """With texts in several chunks, whose names are compared in one task or in several."""
    texts = _texts()
    size = sum(len(text.encode()) for text in texts)
    monkeypatch.setattr(shared_passages, "RUNS_TASK_BYTES", size // parts)
    monkeypatch.setattr(shared_passages, "STRINGS_TASK_BYTES", size // parts)
    # Two rows share an id; ids are in no order.
    ids = random.Random(5).sample(range(1000), len(texts) - 1)
    rows = list(zip([*ids, ids[3]], texts))
    df = spark.createDataFrame([(*row, b"") for row in rows], "id long, text string, kept binary").repartition(5)
    found = sorted((r.id, [tuple(span) for span in r.spans], bytes(r.kept), r.n_bytes)
                   for r in shared_passages.drop_shared_passages(df).collect())
    expected = sorted(_expected([(key, text.encode()) for key, text in rows]))
    assert [row[:3] for row in found] == expected
    assert sum(row[3] for row in found) == size


def test_missing_ids_and_texts(spark):
    text = "x" * 100
    df = spark.createDataFrame([(None, text), (None, text), (1, None), (2, text), (3, text)],
                               "id long, text string")
    found = sorted((r.id or 0, len(r.kept), len(r.spans)) for r in shared_passages.drop_shared_passages(df).collect())
    assert found == [(0, 100, 0), (0, 100, 0), (1, 0, 0), (2, 100, 0), (3, 0, 1)]
    assert shared_passages.drop_shared_passages(df.limit(0)).count() == 0
