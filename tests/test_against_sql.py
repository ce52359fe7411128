"""Every job that has a DuckDB statement of its result matches it, on the
smallest tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from tarmac.plans import (
    feed_jobs,
    ingest_jobs,
    insight_jobs,
    kpi_jobs,
    network_jobs,
    operator_jobs,
    quality_jobs,
    store_jobs,
    trend_jobs,
    turnaround_jobs,
)
from tests.compare import assert_same_rows

ORDERED = {
    "airline_report", "airline_report_by_avg_delay", "weekday_report", "airport_report",
    "sort_by_delay_pct", "sort_by_avg_delay", "sort_by_weekday", "limit_airport_rows",
    "airport_stored_days",
}

JOBS = [
    (module, name)
    for module in (kpi_jobs, quality_jobs, trend_jobs, network_jobs, store_jobs, operator_jobs,
                   ingest_jobs, turnaround_jobs, feed_jobs, insight_jobs)
    for name in sorted(vars(module))
    if name.endswith("_SQL") and not name.startswith("_")
    and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


def _ids():
    return [name[: -len("_SQL")].lower() for _, name in JOBS]


@pytest.mark.parametrize("module,sql_name", JOBS, ids=_ids())
def test_small_tables(spark, small_dir, module, sql_name):
    job = sql_name[: -len("_SQL")].lower()
    df = getattr(module, job)(spark, small_dir)
    assert_same_rows(df, small_dir, getattr(module, sql_name), ordered=job in ORDERED)


@pytest.mark.parametrize("module,sql_name", JOBS, ids=_ids())
def test_odd_tables(spark, odd_dir, module, sql_name):
    job = sql_name[: -len("_SQL")].lower()
    df = getattr(module, job)(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(module, sql_name), ordered=job in ORDERED)
