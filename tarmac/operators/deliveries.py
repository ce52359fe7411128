"""Deliveries: the rows of one delivered file load, ``(source_file, loaded_at)``.

Deliveries are applied in ascending ``loaded_at``, ties by ``source_file``.
The operators here express "apply them one at a time" as set operations, so
the whole history is handled by a few shuffles instead of one job per
delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_flight_date
from tarmac.operators.clean import clean_flights
from tarmac.operators.kpis import group_kpis
from tarmac.sources.tables import bounded_broadcast

DELIVERY = ["source_file", "loaded_at"]

# Files in one broadcast of "latest delivery per file" (about 60 bytes each, so at
# most ~60 MB); above it the join shuffles and adaptive execution splits hot files.
MAX_BROADCAST_FILES = 1_000_000

# Flight records that one task compares, at about 900 bytes each.  Spark deals rows to at most
# DIRECT_TASKS tasks without holding them in memory, so only huge tables get more tasks than
# that, and each of these compares up to MOST_RECORDS_PER_TASK.
RECORDS_PER_TASK = 250_000
MOST_RECORDS_PER_TASK = 1_250_000
DIRECT_TASKS = 200


def delivery_order() -> list[Column]:
    """Sort order of deliveries: load time, then file name."""
    return [F.col("loaded_at").asc(), F.col("source_file").asc()]


def per_delivery_kpis(flights: DataFrame, keys: dict[str, str]) -> DataFrame:
    """KPIs per key and delivery over the delivery's clean flights."""
    clean = clean_flights(flights.select(*set(keys.values()), "ArrDelay", "Cancelled", *DELIVERY))
    return group_kpis(clean, {**keys, "loaded_at": "loaded_at", "source_file": "source_file"})


def latest_kpis_per_key(per_delivery: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the measures of the last delivery that has it (``max_by`` over
    the delivery order; partial aggregation keeps it skew-proof)."""
    measures = [c for c in per_delivery.columns if c not in keys and c not in DELIVERY]
    order = F.struct("loaded_at", "source_file")
    latest = per_delivery.groupBy(*keys).agg(
        F.max_by(F.struct(*measures), order).alias("_m"))
    return latest.select(*keys, *[F.col(f"_m.{m}").alias(m) for m in measures])


def version_history(per_delivery: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Every version of each key's stored measures as deliveries are upserted.

    A version starts at a delivery whose measures for the key differ from the
    key's previous stored measures (or the key had none); ``valid_to`` is the
    next version's start, NULL for the current one.  The window runs over one
    row per key and delivery, never per flight.
    """
    by_key = Window.partitionBy(*keys).orderBy(*delivery_order())
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col(m).eqNullSafe(F.lag(m).over(by_key))
    versions = per_delivery.withColumn("_starts", changed).where("_starts")
    return versions.select(
        *keys,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_key).alias("valid_to"),
        *measures,
    )


def latest_delivery_rows(flights: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery only; earlier loads of a file are ignored.

    The per-file latest load time is one row per file; it is joined back by a
    broadcast when the file count is within bounds (the large side is then
    never shuffled, so a huge file costs nothing extra), else by a shuffle
    join that AQE splits when one file is hot.
    """
    latest = flights.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    latest = bounded_broadcast(latest, MAX_BROADCAST_FILES)
    return flights.join(latest, DELIVERY, "left_semi")


def dedupe_flight_rows(flights: DataFrame) -> DataFrame:
    """One row per distinct record (all columns but ``loaded_at``), keeping the
    earliest ``loaded_at``.  NULLs equal NULLs and NaN equals NaN, as in any
    Spark grouping; text is compared exactly.

    Records are wide and seldom repeated, so they are dealt to tasks before they are grouped:
    what a task holds then doesn't grow with the table or its files."""
    record = [c for c in flights.columns if c != "loaded_at"]
    rows = flights.count()
    tasks = max(flights.sparkSession.sparkContext.defaultParallelism,
                min(rows // RECORDS_PER_TASK + 1, DIRECT_TASKS), rows // MOST_RECORDS_PER_TASK + 1)
    # Equal records have equal whole numbers and texts; a grouping rewrites floating-point
    # columns, and would shuffle again if the rows were dealt by those.
    dealt = [name for name, kind in flights.dtypes if name in record and kind != "double"]
    return flights.repartition(tasks, *dealt).groupBy(*record).agg(F.min("loaded_at").alias("loaded_at")).select(
        *flights.columns)


def delivery_lateness(flights: DataFrame) -> DataFrame:
    """Per delivery: rows, first and last parsed flight date, and days from the
    first flight date to the load date."""
    dated = flights.select(*DELIVERY, parse_flight_date("Date").alias("_d"))
    per = dated.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_d").alias("first_flight_date"),
        F.max("_d").alias("last_flight_date"),
    )
    return per.withColumn(
        "lag_days", F.datediff(F.to_date("loaded_at"), F.col("first_flight_date")).cast("int"))
