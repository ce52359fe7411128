"""Snapshot tables: readers see old or new rows, never a half-written table,
and only versions written in the same run are pruned."""

from __future__ import annotations

import pytest

from tarmac.schemas import DELAYS_BY_AIRLINE
from tarmac.sources.store import KpiStore, StoreError, list_dirs


def _airlines(spark, rows):
    return spark.createDataFrame(rows, "airline string, total_flights bigint, "
                                       "avg_delay_minutes double, delay_rate double")


def test_uncommitted_version_is_invisible(spark, scratch):
    store = KpiStore(spark, scratch, tables=(DELAYS_BY_AIRLINE,))
    store.create_kpi_tables()
    store.upsert(_airlines(spark, [("A", 1, 1.0, 0.1)]), "delays_by_airline")
    staged = store.stage_upsert(_airlines(spark, [("A", 2, 2.0, 0.2)]), "delays_by_airline")
    assert [tuple(r) for r in store.read("delays_by_airline").collect()] == [("A", 1, 1.0, 0.1)]
    store.commit_staged(staged, "delays_by_airline")
    assert [tuple(r) for r in store.read("delays_by_airline").collect()] == [("A", 2, 2.0, 0.2)]


def test_only_versions_of_this_run_are_pruned(spark, scratch):
    first = KpiStore(spark, scratch, tables=(DELAYS_BY_AIRLINE,))
    first.create_kpi_tables()
    first.upsert(_airlines(spark, [("A", 1, 1.0, 0.1)]), "delays_by_airline")
    before = list_dirs(spark, first.table_dir("delays_by_airline"))
    second = KpiStore(spark, scratch, tables=(DELAYS_BY_AIRLINE,))
    for n in range(2, 6):
        second.upsert(_airlines(spark, [("A", n, 1.0, 0.1)]), "delays_by_airline")
    after = list_dirs(spark, second.table_dir("delays_by_airline"))
    assert set(before) <= set(after)
    written_by_second = [v for v in after if v not in before]
    assert len(written_by_second) == KpiStore.KEEP_VERSIONS
    assert second.read("delays_by_airline").first().total_flights == 5


def _airport_days(spark, rows):
    return spark.createDataFrame(rows, "airport_code string, flight_date string, "
                                       "total_flights bigint, avg_delay_minutes double, delay_rate double")


def _airport_rows(store):
    return sorted(tuple(r)[:3] for r in store.read("delays_by_airport").collect())


def test_airport_rewrite_is_invisible_until_committed_and_survives_a_stop(spark, scratch):
    store = KpiStore(spark, scratch)
    store.create_kpi_tables()
    assert _airport_rows(store) == []
    store.upsert(_airport_days(spark, [("A", "d1", 1, 1.0, 0.1), ("A", "d2", 2, 1.0, 0.1),
                                       ("B", "d1", 3, 1.0, 0.1), ("", "d1", 4, 1.0, 0.1)]),
                 "delays_by_airport")
    old = [("", "d1", 4), ("A", "d1", 1), ("A", "d2", 2), ("B", "d1", 3)]
    assert _airport_rows(store) == old
    batch = _airport_days(spark, [("A", "d2", 20, 1.0, 0.1), ("", "d2", 5, 1.0, 0.1)])
    reader = store.read("delays_by_airport")
    # A writer that stops after writing leaves a version that nobody reads.
    KpiStore(spark, scratch).stage_upsert(batch, "delays_by_airport")
    assert _airport_rows(store) == old
    store.upsert(batch, "delays_by_airport")
    assert sorted(tuple(r)[:3] for r in reader.collect()) == old
    assert _airport_rows(store) == [("", "d1", 4), ("", "d2", 5), ("A", "d1", 1), ("A", "d2", 20),
                                    ("B", "d1", 3)]
    newest = list_dirs(spark, store.table_dir("delays_by_airport"))[-1]
    written = list_dirs(spark, f"{store.table_dir('delays_by_airport')}/{newest}")
    assert "airport_code=B" not in written and "airport_code=A" in written
    assert [r.flight_date for r in store.scan_airport_days("A").collect()] == ["d2", "d1"]
    assert store.scan_airport_days("a").count() == 0


def test_replaced_airport_versions_are_pruned(spark, scratch):
    store = KpiStore(spark, scratch)
    store.create_kpi_tables()
    store.upsert(_airport_days(spark, [("A", "d1", 1, 1.0, 0.1), ("B", "d1", 3, 1.0, 0.1)]),
                 "delays_by_airport")
    for n in range(2, 5):
        store.upsert(_airport_days(spark, [("A", "d1", n, 1.0, 0.1)]), "delays_by_airport")
    table = store.table_dir("delays_by_airport")
    kept = [v for v in list_dirs(spark, table) if "airport_code=A" in list_dirs(spark, f"{table}/{v}")]
    assert len(kept) == KpiStore.KEEP_VERSIONS
    assert _airport_rows(store) == [("A", "d1", 4), ("B", "d1", 3)]


def test_upsert_computes_its_batch_once(spark, scratch):
    """The batch's source is read once, however often checks and merge use the batch."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store = KpiStore(spark, scratch)
    store.create_kpi_tables()
    batch = _airport_days(spark, [("A", "d1", 1, 1.0, 0.1), ("B", "d1", 3, 1.0, 0.1)])
    store.upsert(batch.mapInArrow(count, batch.schema), "delays_by_airport")
    assert seen.value == 2


def test_a_read_opens_as_many_folders_after_many_upserts_as_after_few(spark, scratch):
    store = KpiStore(spark, scratch)
    store.create_kpi_tables()
    spec = store.spec("delays_by_airport")
    opened = []
    for n in range(1, 9):
        days = [("A", "d1", n, 1.0, 0.1), (f"x/{n % 2}%", "d1", n, 1.0, 0.1)]
        store.upsert(_airport_days(spark, days), spec.name)
        opened.append(len(store._folders(spec, store._committed(spec))))
        folders = list_dirs(spark, store.table_dir(spec.name))
        assert len(folders) <= 4 and all(list_dirs(spark, f"{store.table_dir(spec.name)}/{f}") for f in folders)
    assert opened == [2] + [3] * 7
    assert _airport_rows(store) == [("A", "d1", 8), ("x/0%", "d1", 8), ("x/1%", "d1", 7)]


def test_an_earlier_version_can_be_read(spark, scratch):
    first = KpiStore(spark, scratch)
    first.create_kpi_tables()
    for n in (1, 2):
        first.upsert(_airport_days(spark, [("A", "d1", n, 1.0, 0.1)]), "delays_by_airport")
    # Another run leaves the folders of this one.
    later = KpiStore(spark, scratch)
    for n in (3, 4, 5, 6):
        later.upsert(_airport_days(spark, [("B", "d1", n, 1.0, 0.1)]), "delays_by_airport")
    kept = later.versions("delays_by_airport")
    flights = {v: sorted((r.airport_code, r.total_flights) for r in later.read("delays_by_airport", v).collect())
               for v in kept}
    assert flights == {1: [("A", 1)], 2: [("A", 2)], 5: [("A", 2), ("B", 5)], 6: [("A", 2), ("B", 6)]}
    with pytest.raises(StoreError, match="version 4 is not kept"):
        later.read("delays_by_airport", 4)


def test_keys_are_removed_with_their_airport(spark, scratch):
    store = KpiStore(spark, scratch)
    store.create_kpi_tables()
    store.upsert(_airport_days(spark, [("A", "d1", 1, 1.0, 0.1), ("A", "d2", 2, 1.0, 0.1), ("", "d1", 3, 1.0, 0.1),
                                       ("B b", "d1", 4, 1.0, 0.1)]), "delays_by_airport")
    gone = spark.createDataFrame([("A", "d1"), ("B b", "d1"), ("", "d1"), ("C", "d9")],
                                 "airport_code string, flight_date string")
    for _ in range(2):
        store.upsert(_airport_days(spark, []), "delays_by_airport", removed=gone)
        assert _airport_rows(store) == [("A", "d2", 2)]
    store.upsert(_airport_days(spark, [("", "d1", 7, 1.0, 0.1)]), "delays_by_airport")
    assert _airport_rows(store) == [("", "d1", 7), ("A", "d2", 2)]
