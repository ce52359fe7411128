"""Jobs that look behind the delay figures: journeys, stands, comparisons and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import comparisons, connections, graph, stands, summaries
from tarmac.plans.sql_text import CLEAN_FLIGHTS_CTE, PARSED_DATE_EXPR
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_flight_rows, read_table


def _minute(hhmm: str) -> str:
    return f"({hhmm} // 100 * 60 + {hhmm} % 100)"


_LEAVES = _minute("CRSDepTime")
_ARRIVES = f"({_minute('CRSArrTime')} + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END)"
_FLOWN = "Cancelled = 0 AND NOT isnan(DepDelay) AND NOT isnan(ArrDelay)"


# --- journeys -------------------------------------------------------------------------

def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, when every airport can first be reached from the busiest one."""
    return connections.earliest_arrivals_from_hub(read_flight_rows(spark, data_dir))


EARLIEST_ARRIVALS_FROM_HUB_SQL = f"""WITH RECURSIVE hub AS (
  SELECT upper(trim(Origin, ' ')) AS code FROM flight_rows WHERE Origin IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
rows AS (
  SELECT {PARSED_DATE_EXPR} AS day, upper(trim(Origin, ' ')) AS origin, upper(trim(Dest, ' ')) AS dest,
    {_LEAVES} AS leaves, {_ARRIVES} AS arrives, DepDelay, ArrDelay, Cancelled
  FROM flight_rows WHERE {PARSED_DATE_EXPR} IS NOT NULL),
legs AS (
  SELECT day, false AS flown, origin, dest, leaves, arrives FROM rows
  UNION SELECT day, true, origin, dest, leaves + CAST(DepDelay AS BIGINT), arrives + CAST(ArrDelay AS BIGINT)
  FROM rows WHERE {_FLOWN}),
reached(day, flown, airport, moment) AS (
  SELECT day, flown, dest, arrives FROM legs WHERE origin = (SELECT code FROM hub)
  UNION
  SELECT r.day, r.flown, l.dest, l.arrives FROM reached r JOIN legs l
    ON l.day = r.day AND l.flown = r.flown AND l.origin = r.airport AND l.leaves >= r.moment + 30)
SELECT day AS flight_date, airport AS airport_code,
  CAST(day AS TIMESTAMP) + to_minutes(min(moment) FILTER (NOT flown)) AS scheduled_arrival,
  CAST(day AS TIMESTAMP) + to_minutes(min(moment) FILTER (flown)) AS actual_arrival
FROM reached WHERE airport <> (SELECT code FROM hub) GROUP BY day, airport"""


def route_choke_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many journeys between other airports depend on each airport."""
    return graph.route_dependence(read_flight_rows(spark, data_dir))


# --- aircraft on the ground -------------------------------------------------------------

def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft that stand at each airport at once, by day."""
    return stands.peak_aircraft_on_ground(read_flight_rows(spark, data_dir))


PEAK_AIRCRAFT_ON_GROUND_SQL = f"""WITH legs AS (
  SELECT DISTINCT TailNum, upper(trim(Origin, ' ')) AS origin, upper(trim(Dest, ' ')) AS dest,
    CAST({PARSED_DATE_EXPR} AS TIMESTAMP) + to_minutes({_LEAVES} + CAST(DepDelay AS BIGINT)) AS leaves,
    CAST({PARSED_DATE_EXPR} AS TIMESTAMP) + to_minutes({_ARRIVES} + CAST(ArrDelay AS BIGINT)) AS arrives
  FROM flight_rows
  WHERE {_FLOWN} AND TailNum NOT IN ('', 'UNKNOW') AND {PARSED_DATE_EXPR} IS NOT NULL),
stays AS (
  SELECT dest AS airport, arrives AS since, lead(leaves) OVER w AS until, lead(origin) OVER w AS onward
  FROM legs WINDOW w AS (PARTITION BY TailNum ORDER BY leaves, arrives, origin, dest)),
ground AS (SELECT airport, since, until FROM stays WHERE onward = airport AND until > since),
starts AS (
  SELECT airport, CAST(moment AS DATE) AS day, moment FROM (
    SELECT airport, unnest(list_append(generate_series(
      date_trunc('day', since) + INTERVAL 1 DAY, until - INTERVAL 1 MINUTE, INTERVAL 1 DAY), since)) AS moment
    FROM ground)),
counted AS (
  SELECT s.airport, s.day, s.moment, count(*) AS standing
  FROM (SELECT DISTINCT * FROM starts) s JOIN ground g
    ON g.airport = s.airport AND g.since <= s.moment AND s.moment < g.until
  GROUP BY ALL)
SELECT airport AS airport_code, day, CAST(max(standing) AS INTEGER) AS peak_aircraft,
  arg_min(moment, (-standing, moment)) AS peak_at
FROM counted GROUP BY airport, day"""


# --- comparisons ------------------------------------------------------------------------

def airline_delays_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's severe-delay rate beside that of others at the same airports and days."""
    return comparisons.airline_delays_against_peers(read_flight_rows(spark, data_dir))


AIRLINE_DELAYS_AGAINST_PEERS_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
own AS (SELECT UniqueCarrier AS carrier, Origin, {PARSED_DATE_EXPR} AS day, count(*) AS n, sum(sev) AS late
        FROM clean WHERE {PARSED_DATE_EXPR} IS NOT NULL GROUP BY ALL),
peers AS (SELECT a.carrier, a.Origin, a.day, a.n, a.late, sum(b.late) / sum(b.n) AS peer_rate
          FROM own a JOIN own b ON a.Origin = b.Origin AND a.day = b.day AND a.carrier <> b.carrier
          GROUP BY ALL)
SELECT carrier AS carrier_code, CAST(sum(n) AS BIGINT) AS compared_flights,
  sum(late) / sum(n) AS delay_rate, sum(n * peer_rate) / sum(n) AS peer_delay_rate
FROM peers GROUP BY carrier"""


def monthly_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each numeric feed column moved from month to month."""
    return comparisons.monthly_feed_drift(read_flight_rows(spark, data_dir))


_NUMERIC = ["DayOfWeek", "DepTime", "ArrTime", "CRSDepTime", "CRSArrTime", "FlightNum", "ActualElapsedTime",
            "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "Cancelled", "Diverted", *comparisons.CAUSES]

MONTHLY_FEED_DRIFT_SQL = f"""WITH long AS (
  UNPIVOT (SELECT date_trunc('month', {PARSED_DATE_EXPR}) AS month,
             {', '.join(f"coalesce(CAST({c} AS DOUBLE), 'nan'::DOUBLE) AS {c}" for c in _NUMERIC)}
           FROM flight_rows WHERE {PARSED_DATE_EXPR} IS NOT NULL)
  ON {', '.join(_NUMERIC)} INTO NAME name VALUE value),
months AS (SELECT month, name, count(*) AS n, count(*) FILTER (isnan(value)) AS missing FROM long GROUP BY ALL),
counts AS (SELECT month, name, value, count(*) AS n FROM long WHERE NOT isnan(value) GROUP BY ALL),
points AS (
  SELECT DISTINCT m.month, m.name, c.value FROM months m JOIN counts c
    ON c.name = m.name AND c.month IN (m.month, m.month - INTERVAL 1 MONTH)),
apart AS (
  SELECT p.month, p.name, p.value,
    sum(c.n) FILTER (c.month = p.month AND c.value <= p.value) AS now,
    sum(c.n) FILTER (c.month = p.month) AS now_all,
    sum(c.n) FILTER (c.month < p.month AND c.value <= p.value) AS before,
    sum(c.n) FILTER (c.month < p.month) AS before_all
  FROM points p JOIN counts c ON c.name = p.name AND c.month IN (p.month, p.month - INTERVAL 1 MONTH)
  GROUP BY ALL)
SELECT strftime(m.month, '%Y-%m') AS flight_month, m.name AS column_name, any_value(m.missing / m.n) AS missing_share,
  max(abs(coalesce(now, 0) / now_all - coalesce(before, 0) / before_all)) AS drift
FROM months m LEFT JOIN apart a ON a.month = m.month AND a.name = m.name GROUP BY m.month, m.name"""


def audit_flights_against_runway_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs on which the flight feed and the runway feed disagree."""
    return comparisons.audit_against_runway(read_flight_rows(spark, data_dir),
                                            read_table(spark, data_dir, "runway_times"))


def _too_early(first: str, second: str) -> str:
    return f"coalesce(({_minute(second)} - {_minute(first)} + 1440) % 1440 BETWEEN 1 AND 719, false)"


AUDIT_FLIGHTS_AGAINST_RUNWAY_RECORDS_SQL = f"""WITH records AS (
  SELECT * FROM runway_times
  QUALIFY row_number() OVER (PARTITION BY tail_number, flight_date, crs_dep_time ORDER BY movement_id DESC) = 1),
flights AS (
  SELECT TailNum, strftime({PARSED_DATE_EXPR}, '%Y-%m-%d') AS day, CRSDepTime, Cancelled, DepTime, ArrTime
  FROM flight_rows WHERE TailNum NOT IN ('', 'UNKNOW') AND {PARSED_DATE_EXPR} IS NOT NULL),
legs AS (
  SELECT coalesce(tail_number, TailNum) AS tail_number, coalesce(flight_date, day) AS flight_date,
    coalesce(crs_dep_time, CRSDepTime) AS crs_dep_time, bool_or(movement_id IS NOT NULL) AS record,
    bool_or(TailNum IS NOT NULL) AS flight, coalesce(bool_or(Cancelled = 0), false) AS flown,
    coalesce(bool_or(Cancelled = 1), false) AS cancelled,
    coalesce(bool_or(Cancelled = 0 AND ({_too_early('wheels_off', 'DepTime')}
                                        OR {_too_early('ArrTime', 'wheels_on')})), false) AS conflict
  FROM flights FULL JOIN records
    ON tail_number = TailNum AND flight_date = day AND crs_dep_time = CRSDepTime
  GROUP BY 1, 2, 3)
SELECT tail_number, flight_date, crs_dep_time, CASE
    WHEN NOT record AND flown THEN 'no_record' WHEN record AND NOT flight THEN 'no_flight'
    WHEN record AND NOT flown AND cancelled THEN 'cancelled_but_moved'
    WHEN record AND conflict THEN 'time_conflict' END AS finding
FROM legs WHERE finding IS NOT NULL"""


def delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of carrier, airport, hour and cause that are common among severe delays."""
    return comparisons.delay_patterns(read_flight_rows(spark, data_dir))


_CAUSE_MINUTES = [f"CASE WHEN isnan({c}) THEN 0 ELSE coalesce({c}, 0) END" for c in comparisons.CAUSES]

DELAY_PATTERNS_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
traits AS (
  SELECT UniqueCarrier AS carrier_code, Origin AS airport_code, CAST(CRSDepTime // 100 AS INTEGER) AS dep_hour,
    CASE greatest({', '.join(_CAUSE_MINUTES)}) WHEN 0 THEN NULL
      {' '.join(f"WHEN {value} THEN '{name}'" for name, value in zip(comparisons.CAUSES, _CAUSE_MINUTES))}
    END AS main_cause
  FROM clean WHERE sev = 1),
shown AS (
  SELECT carrier_code, airport_code, dep_hour, main_cause, count(*) AS flights,
    count(*) / (SELECT count(*) FROM traits) AS support,
    4 - grouping(carrier_code) - grouping(airport_code) - grouping(dep_hour) - grouping(main_cause) AS size,
    grouping(main_cause) = 0 AND main_cause IS NULL AS unnamed
  FROM traits GROUP BY CUBE (carrier_code, airport_code, dep_hour, main_cause)),
listed AS (SELECT * FROM shown WHERE size > 0 AND NOT unnamed
           AND flights * 100 >= (SELECT count(*) FROM traits)),
one AS (SELECT * FROM listed WHERE size = 1)
SELECT l.carrier_code, l.airport_code, l.dep_hour, l.main_cause, l.flights, l.support,
  l.support / (coalesce(a.support, 1) * coalesce(b.support, 1) * coalesce(c.support, 1) * coalesce(d.support, 1)) AS lift
FROM listed l LEFT JOIN one a ON a.carrier_code = l.carrier_code LEFT JOIN one b ON b.airport_code = l.airport_code
  LEFT JOIN one c ON c.dep_hour = l.dep_hour LEFT JOIN one d ON d.main_cause = l.main_cause"""


# --- delay summaries -----------------------------------------------------------------------

def delay_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay quantiles of every airport, month and year from a stored table of daily summaries."""
    path = fresh_dir(spark, "delay-summaries")
    daily = summaries.daily_delay_summaries(read_flight_rows(spark, data_dir))
    daily.write.parquet(path)
    date = F.col("flight_date")
    periods = F.explode(F.array(F.date_format(date, "yyyy-MM"), F.date_format(date, "yyyy")))
    return summaries.delay_quantiles(spark.read.schema(daily.schema).parquet(path), periods)
