"""Connected components need far fewer steps than the longest path has links."""

from __future__ import annotations

from tarmac.operators import components


def test_long_chain_and_odd_rows(spark, monkeypatch):
    steps = []
    star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda *args: steps.append(1) or star(*args))
    chain = [(n, n + 1) for n in range(400)]
    edges = spark.createDataFrame([*chain, (900, 901), (901, 900), (950, 950), (None, 5)],
                                  "a long, b long")
    found = {r.node: r.component for r in components.component_labels(edges).collect()}
    assert found == {n: 0 for n in range(401)} | {900: 900, 901: 900}
    assert len(steps) <= 14


def test_no_edges(spark):
    assert components.component_labels(spark.createDataFrame([], "a string, b string")).count() == 0
