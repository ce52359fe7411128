"""How late and repeated deliveries change figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import round_measure
from tarmac.operators.clean import clean_flights
from tarmac.schemas import AIRPORT_DAY_FIGURES
from tarmac.session import quick_listing
from tarmac.sources.store import KpiStore

KEY = ["airport_code", "flight_date"]


def delivery_changes(flights: DataFrame) -> DataFrame:
    """What each load day adds to or takes from an airport-day's flights:
    ``airport_code, flight_date, run, flights, severe``.

    A file counts with its latest delivery only.  So a delivery adds its flights on its
    load day and takes them back on the day when the file is next delivered; of several
    deliveries on one day the last counts.  Only airport-days in the delivered files appear.
    """
    run = F.to_date("loaded_at").alias("run")
    loads = flights.groupBy("source_file", run).agg(F.max("loaded_at").alias("loaded_at"))
    loads = loads.withColumn(
        "replaced", F.lead("run").over(Window.partitionBy("source_file").orderBy("run")))
    clean = clean_flights(flights.select(
        "Origin", "Date", "ArrDelay", "Cancelled", "source_file", "loaded_at"))
    counts = clean.groupBy(F.col("Origin").alias("airport_code"), F.col("Date").alias("flight_date"),
                           "source_file", "loaded_at") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("IS_SEVERE_DELAY").cast("bigint").alias("d"))
    added = F.struct("run", F.col("n").alias("flights"), F.col("d").alias("severe"))
    taken = F.struct(F.col("replaced").alias("run"), (-F.col("n")).alias("flights"),
                     (-F.col("d")).alias("severe"))
    return counts.join(loads, ["source_file", "loaded_at"]) \
        .select(*KEY, F.inline(F.array(added, taken))).where("run IS NOT NULL") \
        .groupBy(*KEY, "run").agg(F.sum("flights").alias("flights"), F.sum("severe").alias("severe"))


def apply_load_days(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """New rows of the figures table for the airport-days that ``changes`` touch.

    ``stored`` has the table's rows before the first of these load days.  Each load day adds its
    changes to the flights so far; a day that alters a stored measure, removes the airport-day's
    last flights or brings flights back is a revision.  An airport-day without flights keeps its
    row, with NULL measures, as it may come back.  The window runs over one row per airport-day
    and load day.
    """
    touched = changes.select(*KEY).distinct()
    before = F.struct("first_run", "first_total_flights", "first_delay_rate", "revisions").alias("before")
    rows = changes.select(*KEY, "run", "flights", "severe", F.lit(None).alias("before")).union(
        stored.join(touched, KEY, "left_semi")
        .select(*KEY, F.lit(None).cast("date"), "flights", "severe", before))
    in_order = Window.partitionBy(*KEY).orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(*KEY, "run", "before", F.sum("flights").over(so_far).alias("flights"),
                          F.sum("severe").over(so_far).alias("severe"))
    there = F.col("flights") > 0
    figures = running.withColumn("total_flights", F.when(there, F.col("flights"))) \
        .withColumn("delay_rate", F.when(there, round_measure(F.col("severe") / F.col("flights"), 4)))
    same = F.col("total_flights").eqNullSafe(F.lag("total_flights").over(in_order)) \
        & F.col("delay_rate").eqNullSafe(F.lag("delay_rate").over(in_order))
    changed = F.when(F.col("run").isNotNull() & ~same, 1).otherwise(0)
    last = F.struct("total_flights", "delay_rate", "flights", "severe")
    first = F.struct("run", "total_flights", "delay_rate")
    return figures.withColumn("changed", changed).groupBy(*KEY).agg(
        F.max("before").alias("before"), F.min_by(first, "run").alias("first"),
        F.max_by(last, F.coalesce("run", F.lit("0001-01-01").cast("date"))).alias("last"),
        F.sum("changed").alias("changes"),
    ).select(
        *KEY, F.coalesce("before.first_run", "first.run").alias("first_run"),
        F.coalesce("before.first_total_flights", "first.total_flights").alias("first_total_flights"),
        F.coalesce("before.first_delay_rate", "first.delay_rate").alias("first_delay_rate"),
        "last.total_flights", "last.delay_rate",
        (F.coalesce("before.revisions", F.lit(-1)) + F.col("changes")).cast("int").alias("revisions"),
        "last.flights", "last.severe")


def restate_airport_days(flights: DataFrame, store: KpiStore) -> None:
    """Bring the figures table of ``store`` up to date, one load month after the other.

    A month's load days are applied in order, and each upsert writes only the airports
    whose days its files touch."""
    staged = f"{store.root}/_work/changes"
    delivery_changes(flights).withColumn("month", F.trunc("run", "month")) \
        .write.partitionBy("month").parquet(staged)
    changes = flights.sparkSession.read.parquet(staged)
    with quick_listing(flights.sparkSession):
        for row in changes.select("month").distinct().orderBy("month").collect():
            batch = changes.where(F.col("month") == row["month"]).drop("month")
            store.upsert(apply_load_days(batch, store.read(AIRPORT_DAY_FIGURES.name)), AIRPORT_DAY_FIGURES.name)
