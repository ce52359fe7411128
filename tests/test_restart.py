"""A publish stopped after any step and started again with the same run folder
leaves the tables one uninterrupted run leaves."""

from __future__ import annotations

import pytest

from tarmac.plans.publish import JobStopped, publish_kpis, stored_tables_as_rows
from tarmac.sources.store import fresh_store
from tarmac.sources.tables import read_flight_rows

STEPS = ["grouped", "checked",
         "staged:delays_by_airport", "committed:delays_by_airport",
         "staged:delays_by_airline", "committed:delays_by_airline",
         "staged:delays_by_weekday"]


@pytest.fixture(scope="module")
def one_run(spark, small_dir, tmp_path_factory):
    from tarmac.session import fresh_dir
    store = fresh_store(spark, fresh_dir(spark, "one-run"))
    publish_kpis(spark, read_flight_rows(spark, small_dir), store, f"{store.root}/_runs/one")
    return sorted(tuple(r) for r in stored_tables_as_rows(store).collect())


@pytest.mark.parametrize("stop_after", STEPS)
def test_stop_and_restart(spark, small_dir, scratch, one_run, stop_after):
    flights = read_flight_rows(spark, small_dir)
    store = fresh_store(spark, scratch)
    run_dir = f"{store.root}/_runs/stopped"

    def stop(step: str) -> None:
        if step == stop_after:
            raise JobStopped(step)

    with pytest.raises(JobStopped):
        publish_kpis(spark, flights, store, run_dir, on_step=stop)
    publish_kpis(spark, flights, store, run_dir)
    assert sorted(tuple(r) for r in stored_tables_as_rows(store).collect()) == one_run
