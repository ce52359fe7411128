"""Periodic runs against a search that tries every period, on small texts made up here."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import periodic_runs


def _runs(words):
    """``start, length, period`` of every run, by trying all periods from the smallest on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def _texts():
    rng = random.Random(3)
    for _ in range(250):
        count, kinds = rng.choice([1, 12, 40, 300]), rng.choice([1, 2, 3, 60])
        words = [f"w{rng.randrange(kinds)}" for _ in range(count)]
        if rng.random() < 0.6:
            first = rng.randrange(count)
            period = 1 + (count - first) // rng.randrange(2, 9)
            words[first:] = [words[first + at % period] for at in range(count - first)]
        yield words


@pytest.mark.parametrize("tile", [1 << 16, 64])
def test_runs_equal_a_search_of_all_periods(spark, monkeypatch, tile):
    """Also when texts are cut into tiles and their runs stitched."""
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    texts = list(_texts())
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)],
                               "id long, text string").repartition(3)
    if tile == 64:
        # Workers import the module anew, so cut texts are solved here.
        fragments = [(str(i), start + s, start + e, period) for i, words in enumerate(texts)
                     for numbers in [periodic_runs.np.array([int(w[1:]) for w in words])]
                     for start, end, octaves in periodic_runs._tiles(len(words))
                     for s, e, period in periodic_runs.find_runs(numbers[start:end], octaves).tolist()]
        rows = periodic_runs.stitch(spark.createDataFrame(
            fragments, "key string, start long, end long, period long").distinct()).collect()
        found = {i: [] for i in range(len(texts))}
        for row in rows:
            found[int(row.key)].append((row.start, row.length, row.period))
        for i, words in enumerate(texts):
            assert sorted(found[i], key=lambda run: (run[0], run[2])) == _runs(words)
        return
    for row in periodic_runs.collapse_runs(df).collect():
        runs = _runs(texts[row.id])
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == _collapsed(texts[row.id], runs)


def test_a_text_longer_than_a_tile(spark):
    words = ["a", "b", "c"] * 30_000 + [str(i) for i in range(50_000)] * 2
    df = spark.createDataFrame([(1, " ".join(words))], "id long, text string")
    row = periodic_runs.collapse_runs(df).first()
    assert [tuple(run) for run in row.runs] == [(0, 90_000, 3), (90_000, 100_000, 50_000)]
    assert row.collapsed.split() == ["a", "b", "c"] + [str(i) for i in range(50_000)]


def test_odd_rows(spark):
    """Missing, empty and repeated texts, a shared id, and columns of the caller's own."""
    again = "x " * 12
    df = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, again, 5), (3, again, 5), (3, "y " * 11, 5), (None, again, 5),
         (4, " é x\t", 5)], "id long, text string, runs int")
    found = sorted((str(r.id), r.collapsed, len(r.runs)) for r in periodic_runs.collapse_runs(df).collect())
    assert found == sorted([("1", "", 0), ("2", "", 0), ("3", "x", 1), ("3", "x", 1),
                            ("3", " ".join("y" * 11), 0), ("None", "x", 1), ("4", "é x", 0)])
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    text = " ".join(["a"] * 12 + ["b", "c"] * 7 + ["d"] + ["e", "f"] * 7)
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "a b")],
                                                          "doc_id long, text string")).where("doc_id = 1").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 12, 14, 2, 7000)
