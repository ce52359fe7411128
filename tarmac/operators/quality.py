"""Data-quality views of the flight feed: profiles, rule checks and the
mapping of the feed's free-text keys (dates, airline names, airport codes)
onto the reference tables.

Dimension tables (airports, carriers) are joined by broadcast only behind a
row-count check; mappings of free text are computed on the distinct texts
(after an aggregation), never per flight row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import is_day_first_date, parse_flight_date
from tarmac.functions.labels import normalize_name
from tarmac.functions.measures import round_measure
from tarmac.sources.tables import bounded_broadcast, spread_small_input

MAX_DIMENSION_ROWS = 1_000_000
# Hashes of 8 bytes each.
MAX_REPEATED_HASHES = 4_000_000


def flight_input_profile(flights: DataFrame) -> DataFrame:
    """Per column: rows, non-NULL values, NaN values and distinct non-NULL values
    (all NaN count as one value, 0.0 and -0.0 as one).

    The feed is unpivoted to (column, value as text) and aggregated twice: by
    (column, value) with map-side de-duplication, then by column.  That is two
    shuffles of at most one row per distinct value per task, instead of one
    distinct-count aggregate per column.
    """
    fields = flights.schema.fields

    def as_text(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    def is_nan(f: T.StructField):
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.isnan(F.col(f"`{f.name}`"))
        return F.lit(False)

    cells = spread_small_input(flights).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), as_text(f).alias("v"), is_nan(f).alias("nan"))
        for i, f in enumerate(fields)
    ])).alias("c")).select("c.*")
    per_value = cells.groupBy("i", "v").agg(
        F.count(F.lit(1)).alias("n"), F.max("nan").alias("nan"))
    per_column = per_value.groupBy("i").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("non_null"),
        F.sum(F.when(F.col("nan"), F.col("n")).otherwise(0)).cast("bigint").alias("nan_values"),
        F.count("v").cast("bigint").alias("distinct_values"),
    )
    names = flights.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "i int, column_name string")
    counts = ["rows", "non_null", "nan_values", "distinct_values"]
    return names.join(per_column, "i", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def _known_codes(airports: DataFrame) -> DataFrame:
    codes = airports.select("airport_code").where(F.col("airport_code").isNotNull()).distinct()
    return bounded_broadcast(codes, MAX_DIMENSION_ROWS)


QUALITY_RULES = [
    "cancelled_flag",
    "delay_unusable",
    "weekday_range",
    "weekday_mismatch",
    "date_not_ddmmyyyy",
    "origin_unknown",
    "dest_unknown",
    "airline_not_canonical",
    "repeated_row",
]


def rows_with_repeated_hash(flights: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash occurs more than once: all repeated rows, and few others.

    Only hashes are shuffled to find them.  The repeated hashes are broadcast when
    their number is within bounds; above it, the rows are shuffled by their hash."""
    hashed = flights.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in flights.columns]))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return hashed.join(bounded_broadcast(repeated, MAX_REPEATED_HASHES), "_hash", "left_semi") \
        .drop("_hash")


def count_repeated_rows(flights: DataFrame) -> DataFrame:
    """One row, ``repeated_row``: rows beyond the first of each distinct row."""
    suspects = rows_with_repeated_hash(flights)
    copies = suspects.groupBy(*[F.col(f"`{c}`") for c in flights.columns]).count()
    return copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint")
                      .alias("repeated_row"))


def flight_rows_quality_checks(flights: DataFrame, airports: DataFrame,
                               carriers: DataFrame) -> DataFrame:
    """Rows failing each feed rule (every rule is reported, 0 when none fail).

    Row rules are counted in the scan, after broadcast look-ups of airport codes
    and carrier names, and need no shuffle.  Repeated rows are counted apart
    (see ``count_repeated_rows``).
    """
    codes = _known_codes(airports)
    names = bounded_broadcast(
        carriers.select(F.col("carrier_code").alias("_cc"), F.col("carrier_name").alias("_cn")),
        MAX_DIMENSION_ROWS)
    looked_up = (
        flights
        .join(codes.select(F.col("airport_code").alias("_o")), F.col("Origin") == F.col("_o"), "left")
        .join(codes.select(F.col("airport_code").alias("_d")), F.col("Dest") == F.col("_d"), "left")
        .join(names, F.col("UniqueCarrier") == F.col("_cc"), "left")
    )
    parsed = parse_flight_date("Date")
    iso_weekday = F.weekday(parsed) + 1
    flags = {
        "cancelled_flag": F.col("Cancelled").isNull() | ~F.col("Cancelled").isin(0, 1),
        "delay_unusable": (F.col("Cancelled") == 0)
        & (F.col("ArrDelay").isNull() | F.isnan("ArrDelay")),
        "weekday_range": F.col("DayOfWeek").isNull() | ~F.col("DayOfWeek").between(1, 7),
        "weekday_mismatch": parsed.isNotNull() & ~iso_weekday.eqNullSafe(F.col("DayOfWeek")),
        "date_not_ddmmyyyy": ~is_day_first_date("Date"),
        "origin_unknown": F.col("_o").isNull(),
        "dest_unknown": F.col("_d").isNull(),
        "airline_not_canonical": ~F.col("Airline").eqNullSafe(F.col("_cn")),
    }
    counts = looked_up.agg(
        *[F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint").alias(rule)
          for rule, cond in flags.items()]).crossJoin(count_repeated_rows(flights))
    stacked = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {stacked}) AS (rule, failing_rows)") \
        .select("rule", F.col("failing_rows").cast("bigint"))


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin or destination codes no airport has (exact text), with their use
    counts.  Codes are counted first (partial aggregation), then the small
    count table is anti-joined with the airport codes."""
    used = flights.select(
        F.explode(F.array(
            F.struct(F.col("Origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
            F.struct(F.col("Dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
        )).alias("u")
    ).select("u.*").where(F.col("code").isNotNull())
    counted = used.groupBy("code").agg(
        F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_dest"))
    return counted.join(_known_codes(airports), F.col("code") == F.col("airport_code"), "left_anti")


def normalize_flight_dates(flights: DataFrame) -> DataFrame:
    """Each distinct Date text with its calendar date (NULL when it does not parse)."""
    texts = flights.groupBy(F.col("Date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    return texts.select("date_text", parse_flight_date("date_text").alias("flight_date"), "rows")


def _carrier_keys(carriers: DataFrame) -> DataFrame:
    keyed = carriers.select("carrier_code", "carrier_name",
                            normalize_name("carrier_name").alias("_key"))
    return bounded_broadcast(keyed, MAX_DIMENSION_ROWS)


def normalize_airline_names(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each distinct Airline text with the carrier it names.

    Texts match a carrier when both are equal after NFC, trimming, collapsing
    white space and case folding.  The Python normalization runs once per
    distinct text, after the feed has been reduced to its distinct names.
    """
    texts = flights.groupBy(F.col("Airline").alias("airline_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = texts.withColumn("_key", normalize_name("airline_text"))
    return keyed.join(_carrier_keys(carriers), "_key", "left").select(
        "airline_text", "carrier_code", "carrier_name", "rows")


def airline_kpis_normalized(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airline KPIs after merging spelling variants onto their carrier.

    Partial sums per airline text are mapped to carriers and summed again, so
    the name normalization runs per distinct text; texts matching no carrier
    form one row with NULL code and name.
    """
    per_text = clean.groupBy(F.col("Airline").alias("airline_text")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("IS_SEVERE_DELAY").cast("bigint").alias("_d"),
        F.sum("ArrDelay").alias("_s"),
    )
    mapped = per_text.withColumn("_key", normalize_name("airline_text")).join(
        _carrier_keys(carriers), "_key", "left")
    per_carrier = mapped.groupBy("carrier_code", "carrier_name").agg(
        F.sum("_n").cast("bigint").alias("total_flights"),
        F.sum("_d").cast("bigint").alias("delayed_flights"),
        F.sum("_s").alias("_s"),
    )
    return per_carrier.select(
        "carrier_code", "carrier_name", "total_flights", "delayed_flights",
        round_measure(F.col("_s") / F.col("total_flights"), 2).alias("avg_delay_minutes"),
        round_measure(F.col("delayed_flights") / F.col("total_flights"), 4).alias("delay_rate"),
    )


def with_airport_names(kpis: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the airport's name and city by exact code; no match keeps NULLs."""
    names = bounded_broadcast(airports.select("airport_code", "airport_name", "city"),
                              MAX_DIMENSION_ROWS)
    return kpis.join(names, "airport_code", "left")
