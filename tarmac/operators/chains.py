"""Aircraft rotations: runs of late departures through an aircraft's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INVALID_TAILS = ["", "UNKNOW"]
LATE_DEPARTURE_MINUTES = 15


def late_aircraft_chains(flights: DataFrame, late_minutes: float = LATE_DEPARTURE_MINUTES) -> DataFrame:
    """Per aircraft and day (the Date text): legs flown, legs that left
    ``late_minutes`` or more late, and the longest run of consecutive late legs.

    Legs are non-cancelled rows with a usable departure delay and a real tail
    number; records repeated across deliveries count once.  Legs are ordered
    by scheduled, then actual departure.

    The longest run is found without putting an aircraft-day in one window:
    legs are ordered and summarized within buckets of one scheduled
    departure minute (count, late legs, leading and trailing late runs, best
    run inside, whether all are late), and the bucket summaries, at most 1,440
    per aircraft-day, are folded in order.  A run crossing buckets is a
    trailing run joined to the next bucket's leading run.  De-duplication,
    the bucket window and the bucket summaries share one shuffle, by
    (tail, date, minute); the fold shuffles only the summaries.
    """
    record = [c for c in flights.columns if c != "loaded_at"]
    bucket = ["TailNum", "Date", "CRSDepTime"]
    legs = (
        flights.select(*record)
        .where((F.col("Cancelled") == 0) & F.col("DepDelay").isNotNull() & ~F.isnan("DepDelay")
               & F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(*INVALID_TAILS))
        .repartition(*bucket)
        .dropDuplicates(record)
        .withColumn("_late", (F.col("DepDelay") >= late_minutes).cast("long"))
    )
    in_bucket = Window.partitionBy(*bucket).orderBy(
        "DepTime", "FlightNum", "Origin", "Dest", "DepDelay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Within a bucket the running count of on-time legs labels each run of late legs.
    labelled = legs.withColumn("_run", F.sum(1 - F.col("_late")).over(in_bucket))
    runs = labelled.groupBy(*bucket, "_run").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_late").alias("_late_legs"))
    buckets = runs.groupBy(*bucket).agg(
        F.sum("_n").alias("n"),
        F.sum("_late_legs").alias("late"),
        F.max("_run").alias("_on_time"),
        F.sum(F.when(F.col("_run") == 0, F.col("_late_legs")).otherwise(0)).alias("lead"),
        F.max("_late_legs").alias("best"),
        F.max_by("_late_legs", "_run").alias("trail"),
    ).select(*bucket, F.struct(
        F.coalesce(F.col("CRSDepTime"), F.lit(-1)).alias("minute"),
        F.col("n").cast("long").alias("n"),
        F.col("late").cast("long").alias("late"),
        F.col("lead").cast("long").alias("lead"),
        F.col("trail").cast("long").alias("trail"),
        F.col("best").cast("long").alias("best"),
        (F.col("_on_time") == 0).alias("all_late"),
    ).alias("b"))
    per_day = buckets.groupBy(F.col("TailNum").alias("tail_number"), F.col("Date").alias("flight_date")) \
        .agg(F.array_sort(F.collect_list("b")).alias("_buckets"))
    start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("open"))
    folded = F.aggregate(
        "_buckets", start,
        lambda acc, b: F.struct(
            F.greatest(acc["best"], b["best"], acc["open"] + b["lead"]).alias("best"),
            F.when(b["all_late"], acc["open"] + b["n"]).otherwise(b["trail"]).alias("open")),
    )
    return per_day.select(
        "tail_number", "flight_date",
        F.aggregate("_buckets", F.lit(0).cast("long"), lambda acc, b: acc + b["n"]).alias("legs"),
        F.aggregate("_buckets", F.lit(0).cast("long"), lambda acc, b: acc + b["late"])
        .alias("delayed_legs"),
        folded["best"].cast("int").alias("longest_delayed_run"),
    )
