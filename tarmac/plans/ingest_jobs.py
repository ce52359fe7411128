"""CSV ingest jobs over delivered files held as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import FLIGHT_FIELDS
from tarmac.session import fresh_dir
from tarmac.sources import csv_lines
from tarmac.sources.tables import read_flight_lines


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every line of the delivered files, write accepted and rejected
    lines to a new ingest table (one pass, one folder per outcome), and return
    that table."""
    out = fresh_dir(spark, "ingest")
    lines = read_flight_lines(spark, data_dir).select("source_file", "line_no", "line")
    classified = csv_lines.classify_lines(lines)
    csv_lines.write_ingest(classified, out)
    return spark.read.schema(classified.schema).parquet(out)


def ingest_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight records from the lines that pass validation."""
    return csv_lines.accepted_records(run_ingest(spark, data_dir))


def quarantine_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that fail validation, with the reason."""
    return csv_lines.rejected_lines(run_ingest(spark, data_dir))


def _plain_regex(pattern: str) -> str:
    """The same pattern for engines without possessive quantifiers, whose ``$`` is the very end."""
    return pattern.replace("*+", "*").replace("++", "+").replace("?+", "?").replace(r"\z", "$")


def _classified_sql() -> str:
    """Every data line with its reason (NULL when accepted) and typed values."""
    fields = FLIGHT_FIELDS
    values, fits = [], []
    for i, (name, dtype) in enumerate(fields, start=1):
        f = f"f[{i}]"
        missing = f"{f} IN ('', 'NA')"
        if dtype.typeName() == "integer":
            values.append(f"CASE WHEN NOT {missing} THEN TRY_CAST(TRY_CAST({f} AS DECIMAL(38, 18)) "
                          f"AS INTEGER) END AS {name}")
            fits.append(f"({missing} OR TRY_CAST(TRY_CAST({f} AS DECIMAL(38, 18)) AS INTEGER) "
                        "IS NOT NULL)")
        elif dtype.typeName() == "double":
            values.append(f"CASE WHEN NOT {missing} THEN TRY_CAST({f} AS DOUBLE) END AS {name}")
        else:
            values.append(f"CASE WHEN NOT {missing} THEN {f} END AS {name}")
    well_formed = _plain_regex(csv_lines.WELL_FORMED_LINE)[1:-1]
    valid_line = _plain_regex(csv_lines.VALID_LINE)[1:-1]
    each_field = _plain_regex(csv_lines.EACH_FIELD)
    return f"""WITH l AS (
  SELECT source_file, line_no, line,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS t
  FROM flight_lines),
h AS (SELECT source_file, t AS header FROM l WHERE line_no = 1),
d AS (SELECT l.source_file, l.line_no, l.line, ',' || l.t AS p
      FROM l LEFT JOIN h ON l.source_file = h.source_file
      WHERE l.line_no <> 1 AND l.t <> '' AND l.t IS DISTINCT FROM h.header),
s AS (SELECT *, regexp_full_match(p, '{well_formed}') AS ok,
        regexp_full_match(p, '{valid_line}') AS valid,
        list_transform(regexp_extract_all(p, '{each_field}', 1),
          lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM d),
c AS (SELECT source_file, line_no, line,
        CASE WHEN NOT (ok AND len(f) = {len(fields)}) THEN 'field_count'
             WHEN NOT (valid AND {' AND '.join(fits)}) THEN 'bad_number' END AS reason,
        {', '.join(values)}
      FROM s)
"""


INGEST_FLIGHT_CSV_SQL = _classified_sql() + "SELECT source_file, line_no, " + ", ".join(
    n for n, _ in FLIGHT_FIELDS) + " FROM c WHERE reason IS NULL"

QUARANTINE_FLIGHT_LINES_SQL = _classified_sql() + \
    "SELECT source_file, line_no, line, reason FROM c WHERE reason IS NOT NULL"
