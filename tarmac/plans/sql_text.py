"""Building blocks for the DuckDB statements that state what the jobs return.

Means and rates are rounded in integer arithmetic (half away from zero): the
delays are whole minutes, so ``sum`` is exact, and DuckDB's ``round`` on a
double differs from Spark's on some ties.
"""

from __future__ import annotations

# Clean flights: not cancelled, usable arrival delay, severe flag.
CLEAN_FLIGHTS_CTE = """clean AS (
  SELECT *, CASE WHEN ArrDelay > 60 THEN 1 ELSE 0 END AS sev
  FROM flight_rows
  WHERE Cancelled = 0 AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
)"""

# A feed date text as a calendar date, NULL unless dd-mm-yyyy or yyyy-mm-dd.
PARSED_DATE_EXPR = """(CASE
  WHEN regexp_full_match(Date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(Date, '%d-%m-%Y') AS DATE)
  WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE)
END)"""


def rounded_mean(total: str, count: str, scale: int) -> str:
    """``round(total / count, scale)`` half away from zero for integer inputs."""
    m = 10 ** scale
    return (f"CAST(sign({total}) * ((2 * {m} * abs({total}) + {count}) // (2 * {count})) AS DOUBLE)"
            f" / {m}")


def kpi_select(keys: str, group_by: str, source: str = "clean", where: str = "") -> str:
    """Grouped KPI query: ``keys`` are output expressions, ``group_by`` the grouping."""
    return f"""SELECT {keys}, count(*) AS total_flights,
  CAST(sum(sev) AS BIGINT) AS delayed_flights,
  {rounded_mean('CAST(sum(ArrDelay) AS BIGINT)', 'count(*)', 2)} AS avg_delay_minutes,
  {rounded_mean('CAST(sum(sev) AS BIGINT)', 'count(*)', 4)} AS delay_rate
FROM {source} {where}
GROUP BY {group_by}"""


def with_clean(body: str) -> str:
    return f"WITH {CLEAN_FLIGHTS_CTE}\n{body}"
