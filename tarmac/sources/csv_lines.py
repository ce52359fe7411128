"""Validating ingest of delivered CSV files held as text lines.

Input: one row per text line (``source_file``, ``line_no``, ``line``), line 1
of each file being its header.  Every line is classified JVM-side, with
built-in string and regex functions (no Python per line):

* one trailing carriage return is removed, and a leading byte-order mark on
  line 1;
* line 1, blank lines and lines equal to the file's header are skipped;
* a data line is split on commas with double-quote quoting (``""`` inside
  quotes is a quote).  It is *accepted* when it splits into exactly the 25
  feed columns and every numeric field is empty, ``NA`` or a plain number
  (optional sign, digits, optional point and digits; ``NaN`` for doubles; a
  zero fraction such as ``0.00`` for ints).  Otherwise it is *rejected* with
  reason ``field_count`` (wrong number of fields, unclosed quote) or
  ``bad_number``.

Accepted lines become typed flight records (empty or NA -> NULL, text kept
verbatim); rejected lines keep their original text.  Each file's header is
attached by a join on ``source_file`` against one row per file, broadcast
when the file count is within bounds, so lines are never shuffled to be
grouped by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import FLIGHT_FIELDS
from tarmac.sources.tables import bounded_broadcast, spread_small_input

# File headers are about 300 bytes: at most ~60 MB broadcast; above it the join shuffles.
MAX_BROADCAST_FILES = 200_000

# One CSV field: a quoted field (with "" escapes) or an unquoted one without quotes or commas.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
# A whole line, with a comma put in front of it, is a sequence of ",field".
WELL_FORMED_LINE = rf"^(?:,{_FIELD})++\z"
EACH_FIELD = rf',("(?:[^"]|"")*+"|[^",]*+)'

# Field values a numeric column accepts: empty, NA or a plain number, quoted or not.
_INT_VALUE = r"(?:NA|[+-]?[0-9]++(?:\.0++)?+)?+"
_DOUBLE_VALUE = r"(?:NA|NaN|[+-]?[0-9]++(?:\.[0-9]++)?+)?+"

OUTCOME_ACCEPTED = "accepted"
OUTCOME_REJECTED = "rejected"


def _strip_line(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"^\x{FEFF}", "")).otherwise(no_cr)


def _field_pattern(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return rf'(?:"{_INT_VALUE}"|{_INT_VALUE})'
    if isinstance(dtype, T.DoubleType):
        return rf'(?:"{_DOUBLE_VALUE}"|{_DOUBLE_VALUE})'
    return _FIELD


# A well-formed line (with a comma put in front) whose numeric fields all hold
# accepted values: one regex decides what would otherwise take a check per field.
VALID_LINE = "^" + "".join("," + _field_pattern(t) for _, t in FLIGHT_FIELDS) + r"\z"


def _is_missing(v: Column) -> Column:
    return (v == "") | (v == "NA")


def _typed(v: Column, dtype: T.DataType) -> Column:
    """Typed value of a field already known to be valid for its column."""
    if isinstance(dtype, T.IntegerType):
        return F.when(~_is_missing(v), v.try_cast("decimal(38,18)").try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(~_is_missing(v), v.try_cast("double"))
    return F.when(~_is_missing(v), v)


def classify_lines(lines: DataFrame, expected_fields: int = len(FLIGHT_FIELDS)) -> DataFrame:
    """Every data line of every file with its outcome.

    Returns ``source_file, line_no, line`` (original text), ``outcome``
    (accepted / rejected), ``reason`` (NULL when accepted) and the 25 typed
    feed columns (NULL when rejected), plus any other input columns listed in
    ``lines`` beyond the three required ones (such as ``received_at``).
    """
    extra = [c for c in lines.columns if c not in ("source_file", "line_no", "line", "line_id")]
    prepared = spread_small_input(lines).select(
        "source_file", "line_no", "line", *extra,
        _strip_line(F.col("line"), F.col("line_no")).alias("_text"))
    headers = prepared.where(F.col("line_no") == 1).select(
        "source_file", F.col("_text").alias("_header"))
    headers = bounded_broadcast(headers, MAX_BROADCAST_FILES)
    data = prepared.join(headers, "source_file", "left").where(
        (F.col("line_no") != 1) & (F.col("_text") != "")
        & ~F.col("_text").eqNullSafe(F.col("_header")))
    prefixed = F.concat(F.lit(","), F.col("_text"))
    extracted = data.select(
        "source_file", "line_no", "line", *extra,
        prefixed.rlike(WELL_FORMED_LINE).alias("_ok"),
        prefixed.rlike(VALID_LINE).alias("_valid"),
        F.regexp_extract_all(prefixed, F.lit(EACH_FIELD), 1).alias("_raw"),
    )
    split = extracted.select(
        "source_file", "line_no", "line", *extra, "_valid",
        (F.col("_ok") & (F.size("_raw") == expected_fields)).alias("_shaped"),
        F.transform("_raw", _unquote).alias("_fields"),
    )
    typed = split.select(
        "source_file", "line_no", "line", *extra, "_shaped", "_valid", "_fields",
        *[F.when(F.col("_shaped") & F.col("_valid"), _typed(F.col("_fields")[i], dtype)).alias(name)
          for i, (name, dtype) in enumerate(FLIGHT_FIELDS)])
    # A valid int field can still hold a number too large for an int.
    fits = F.lit(True)
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS):
        if isinstance(dtype, T.IntegerType):
            fits = fits & (F.col(name).isNotNull() | _is_missing(F.col("_fields")[i]))
    reason = (F.when(~F.col("_shaped"), "field_count")
              .when(~F.col("_valid") | ~fits, "bad_number"))
    classified = typed.withColumn("reason", reason)
    outcome = F.when(F.col("reason").isNull(), OUTCOME_ACCEPTED).otherwise(OUTCOME_REJECTED)
    typed_cols = [F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n, _ in FLIGHT_FIELDS]
    return classified.select("source_file", "line_no", "line", *extra, outcome.alias("outcome"),
                             "reason", *typed_cols)


def _unquote(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes undone for a quoted field."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed records keyed by (source_file, line_no)."""
    extra = [c for c in classified.columns
             if c not in ("source_file", "line_no", "line", "outcome", "reason")
             and c not in dict(FLIGHT_FIELDS)]
    return classified.where(F.col("outcome") == OUTCOME_ACCEPTED).select(
        "source_file", F.col("line_no").cast("int"), *[n for n, _ in FLIGHT_FIELDS], *extra)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their original text and the reason."""
    return classified.where(F.col("outcome") == OUTCOME_REJECTED).select(
        "source_file", F.col("line_no").cast("int"), "line", "reason")


def write_ingest(classified: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write accepted and rejected lines in one pass, one folder per outcome."""
    classified.write.mode(mode).partitionBy("outcome").parquet(path)
