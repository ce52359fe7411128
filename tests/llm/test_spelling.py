"""Spelling variants against a comparison of all words, on words made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tarmac.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def _expected(uses, least_uses=5, times=5):
    counts = {w: n for w, n in Counter(uses).items() if w and len(w) >= 6 and n >= least_uses}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
            for w, n in counts.items()}


def _words():
    rng = random.Random(8)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    stems += ["".join(rng.choice("xyz") for _ in range(size)) for size in (38, 39, 40, 41, 60)]
    for stem in stems:
        for _ in range(4):
            at = rng.randrange(len(stem) + 1)
            variant = rng.choice([stem[:at] + "a" + stem[at:], stem[:at] + stem[at + 1:],
                                  stem[:at] + "b" + stem[at + 1:]])
            yield from [variant] * rng.choice([1, 4, 5, 30])
        yield from [stem] * rng.choice([5, 150])


@pytest.mark.parametrize("at_once", [50_000, 0])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "BROADCAST_STATES", at_once)
    uses = [*_words(), None, "", "short", "aaaaaa", "aaaaaa"]
    df = spark.createDataFrame([(word, 1) for word in uses], "word string, n int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling.spelling_variants(df).collect()}
    expected = _expected(uses)
    assert found == expected
    assert any(form for form, *_ in expected.values())


def test_roots_are_at_the_end_of_all_forms(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(9)], "word string, form string")
    assert {r.root for r in spelling.follow_forms(chain).collect()} == {"9"}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    row = spark.createDataFrame([("Ab-ÉÀx9c_ß",)], "text string") \
        .select(spelling.letter_runs(spelling.F.col("text"))).first()
    assert row[0] == ["ab", "ÉÀx", "c", "ß"]
