"""Quality checks shuffle only what may be repeated, and report on empty feeds."""

from __future__ import annotations

from tarmac.operators.quality import (
    count_repeated_rows,
    flight_input_profile,
    rows_with_repeated_hash,
)
from tarmac.sources.tables import read_flight_rows


def test_only_rows_with_a_repeated_hash_are_compared_in_full(spark, small_dir):
    rows = read_flight_rows(spark, small_dir).distinct().limit(50).collect()
    flights = spark.createDataFrame([*rows, *rows[:3], rows[0]],
                                    read_flight_rows(spark, small_dir).schema)
    assert rows_with_repeated_hash(flights).count() == 7
    assert count_repeated_rows(flights).first().repeated_row == 4


def test_profile_of_an_empty_feed_lists_every_column(spark, small_dir):
    flights = read_flight_rows(spark, small_dir).limit(0)
    found = [tuple(r) for r in flight_input_profile(flights).collect()]
    assert sorted(found) == sorted((c, 0, 0, 0, 0) for c in flights.columns)
