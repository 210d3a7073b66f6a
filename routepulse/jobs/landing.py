"""Jobs of the landing stage and of feed health: download verdicts, landed days, landing
runs, the raw layer, lost late rows and arrival statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.jobs.common import ACCEPTED_CTE, ACCEPTED_FETCHES_CTE, accepted, day_sql, load
from routepulse.operators import arrival, landing
from routepulse.operators.guard import fetch_verdicts
from routepulse.plans import backfill
from routepulse.plans import landing as landing_runs
from routepulse.session import fresh_work_dir


def feed_fetch_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every download: accepted as CSV, or rejected with the first failing test."""
    return fetch_verdicts(load(spark, base_dir).feed_fetches)


def landed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch days present in the raw landing area, from its object listing."""
    return landing.landed_days(load(spark, base_dir).raw_listing)


def latest_feed_day(spark: SparkSession, base_dir: str) -> dt.date | None:
    """The latest day read from the accepted feed (one value computed on the cluster)."""
    row = landing.with_day(accepted(load(spark, base_dir))).agg(F.max("day")).first()
    return row[0] if row else None


def feed_day_slice(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Accepted rows of one day as delivered (latest feed day by default)."""
    day = day or latest_feed_day(spark, base_dir)
    t = load(spark, base_dir)
    return landing.batch_day_rows(accepted(t), F.lit(day).cast("date")).select(
        "fetch_id", "date", "time", "route_code", "duration", "distance", "temp", "realfeel", "humidity", "rsi_flag", "aqi"
    )


def land_daily_batch(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Land the day before ``as_of`` into a fresh raw folder and return the landed rows.

    Without ``as_of`` the batch day is the latest feed day, as when a replay catches up.
    """
    batch_day = (as_of - dt.timedelta(days=1)) if as_of else latest_feed_day(spark, base_dir)
    t = load(spark, base_dir)
    raw_root = fresh_work_dir(spark, "raw-traffic")
    return landing_runs.land_daily_batch(spark, accepted(t), t.raw_listing, raw_root, batch_day).rows


def land_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every unlanded day into a fresh raw folder and return the landed rows."""
    t = load(spark, base_dir)
    raw_root = fresh_work_dir(spark, "raw-traffic")
    return landing_runs.land_missing_days(spark, accepted(t), t.raw_listing, raw_root).rows


def backfill_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill a fresh raw folder as a daily job would have; reports every run."""
    t = load(spark, base_dir)
    return backfill.backfill_daily_runs(spark, t.feed_rows, t.feed_fetches, fresh_work_dir(spark, "raw-traffic"))


def raw_traffic_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the raw traffic folders hold once missing days are landed, late rows excluded."""
    t = load(spark, base_dir)
    return landing.as_raw_text(landing.raw_layer_rows(accepted(t), t.raw_listing))


def batch_status_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing status of every calendar day of the feed's span."""
    t = load(spark, base_dir)
    return landing.batch_status(accepted(t), t.raw_listing)


def late_rows_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed day, readings that arrived after the day was landed."""
    t = load(spark, base_dir)
    return landing.late_rows_lost(accepted(t), t.raw_listing)


def fetch_reliability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, downloads accepted and rejected by reason."""
    return arrival.fetch_reliability_daily(load(spark, base_dir).feed_fetches)


def fetch_arrival_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted download, rows delivered first and how many were for past days."""
    t = load(spark, base_dir)
    return arrival.fetch_arrival_stats(t.feed_rows, t.feed_fetches)


def arrival_delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of hours between a reading and its download."""
    return arrival.arrival_delay_histogram(accepted(load(spark, base_dir)))


def lateness_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and lost by a day-closing landing under candidate lateness bounds."""
    return arrival.lateness_coverage(accepted(load(spark, base_dir)))


def late_correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed day and route, how its mean duration would change with the late rows."""
    t = load(spark, base_dir)
    return landing.late_correction_impact(accepted(t), t.raw_listing)


# --- DuckDB restatements -----------------------------------------------------------------

FEED_FETCH_GUARD_SQL = r"""
WITH v AS (
  SELECT fetch_id, fetched_at, http_status,
    CASE WHEN http_status IS NULL OR NOT (http_status BETWEEN 200 AND 299) THEN 'status'
         WHEN coalesce(contains(lower(content_type), 'text/html'), false) THEN 'html_type'
         WHEN body_head IS NULL OR starts_with(regexp_replace(body_head, '^[\s\x{FEFF}]+', ''), '<') THEN 'html_body'
    END AS reason
  FROM feed_fetches)
SELECT fetch_id, fetched_at, http_status, reason IS NULL AS accepted, reason FROM v
"""

LANDED_KEY_SQL = r"regexp_full_match(object_key, 'daily_raw/traffic/date=\d{4}-\d{2}-\d{2}/traffic\.csv')"

LANDED_CTE = (
    r"""landed AS (
  SELECT CAST(try_strptime(substr(object_key, 24, 10), '%Y-%m-%d') AS DATE) AS batch_day, size_bytes, last_modified
  FROM raw_listing WHERE """
    + LANDED_KEY_SQL
    + """
)"""
)

LANDED_DAYS_SQL = "WITH " + LANDED_CTE + "\nSELECT * FROM landed WHERE batch_day IS NOT NULL"

DATED_CTE = (
    ACCEPTED_CTE
    + """,
dated AS (SELECT *, """
    + day_sql("date")
    + """ AS day FROM accepted),
"""
    + LANDED_CTE
)

_TEXT9 = "time, route_code, duration, distance, temp, realfeel, humidity, rsi_flag, aqi"

FEED_DAY_SLICE_SQL = (
    "WITH "
    + DATED_CTE
    + f"""
SELECT fetch_id, date, {_TEXT9} FROM dated WHERE day = (SELECT max(day) FROM dated)
"""
)

LAND_DAILY_BATCH_SQL = (
    "WITH "
    + DATED_CTE
    + f"""
SELECT strftime(day, '%Y-%m-%d') AS date, {_TEXT9} FROM dated
WHERE day = (SELECT max(day) FROM dated)
  AND day NOT IN (SELECT batch_day FROM landed WHERE batch_day IS NOT NULL)
"""
)

LAND_MISSING_DAYS_SQL = (
    "WITH "
    + DATED_CTE
    + f"""
SELECT strftime(day, '%Y-%m-%d') AS date, {_TEXT9} FROM dated
WHERE day IS NOT NULL AND day NOT IN (SELECT batch_day FROM landed WHERE batch_day IS NOT NULL)
"""
)

RAW_TRAFFIC_LAYER_SQL = (
    "WITH "
    + DATED_CTE
    + f"""
SELECT strftime(d.day, '%Y-%m-%d') AS date, {', '.join('d.' + c.strip() for c in _TEXT9.split(','))}
FROM dated d LEFT JOIN (SELECT * FROM landed WHERE batch_day IS NOT NULL) l ON d.day = l.batch_day
WHERE d.day IS NOT NULL
  AND (l.batch_day IS NULL OR d.fetched_at <= CAST(timezone('UTC', l.last_modified) AS TIMESTAMP))
"""
)

BATCH_STATUS_BY_DAY_SQL = (
    "WITH "
    + DATED_CTE
    + """,
per_day AS (SELECT day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY day),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day)
SELECT s.day AS batch_day, coalesce(p.n, 0) AS feed_rows, l.last_modified AS landed_at,
  CASE WHEN l.batch_day IS NOT NULL THEN 'already_landed' WHEN coalesce(p.n, 0) > 0 THEN 'written' ELSE 'empty' END AS status
FROM span s LEFT JOIN per_day p ON s.day = p.day
LEFT JOIN (SELECT * FROM landed WHERE batch_day IS NOT NULL) l ON s.day = l.batch_day
"""
)

LATE_ROWS_LOST_SQL = (
    "WITH "
    + DATED_CTE
    + """
SELECT d.day AS batch_day, count(*) AS late_rows, count(DISTINCT d.route_code) AS route_codes,
       min(d.fetched_at) AS first_fetched_at
FROM dated d JOIN (SELECT * FROM landed WHERE batch_day IS NOT NULL) l ON d.day = l.batch_day
WHERE d.fetched_at > CAST(timezone('UTC', l.last_modified) AS TIMESTAMP)
GROUP BY d.day
"""
)

FETCH_RELIABILITY_DAILY_SQL = (
    "WITH g AS ("
    + FEED_FETCH_GUARD_SQL
    + """)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS fetches, count(*) FILTER (WHERE accepted) AS accepted,
  count(*) FILTER (WHERE reason = 'status') AS status_errors,
  count(*) FILTER (WHERE reason = 'html_type') AS html_type,
  count(*) FILTER (WHERE reason = 'html_body') AS html_body
FROM g GROUP BY 1
"""
)

FETCH_ARRIVAL_STATS_SQL = (
    "WITH "
    + ACCEPTED_FETCHES_CTE
    + """,
r AS (SELECT r.fetch_id, """
    + day_sql("r.date")
    + """ AS day, f.fetched_at FROM feed_rows r JOIN ok_fetches f ON r.fetch_id = f.fetch_id),
a AS (SELECT fetch_id, count(*) AS new_rows,
        count(*) FILTER (WHERE day <= CAST(fetched_at AS DATE) - INTERVAL 2 DAY) AS late_rows,
        min(day) AS earliest_day, max(day) AS latest_day FROM r GROUP BY fetch_id)
SELECT f.fetch_id, f.fetched_at, coalesce(a.new_rows, 0) AS new_rows, coalesce(a.late_rows, 0) AS late_rows,
       a.earliest_day, a.latest_day
FROM ok_fetches f LEFT JOIN a ON f.fetch_id = a.fetch_id
"""
)

_TIME_OK = r"regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"

ARRIVAL_DELAY_HISTOGRAM_SQL = (
    "WITH "
    + DATED_CTE
    + """,
d AS (SELECT CAST(floor(date_diff('microsecond', day + CAST(time AS TIME), fetched_at) / 3600000000.0) AS BIGINT) AS delay_hours
      FROM dated WHERE day IS NOT NULL AND """
    + _TIME_OK
    + """),
h AS (SELECT delay_hours, count(*) AS rows FROM d GROUP BY delay_hours)
SELECT delay_hours, rows, CAST(sum(rows) OVER (ORDER BY delay_hours) AS DOUBLE) / sum(rows) OVER () AS cumulative_share FROM h
"""
)

LATENESS_COVERAGE_SQL = (
    "WITH "
    + DATED_CTE
    + """,
b AS (SELECT unnest([0, 1, 2, 3, 7]) AS l),
x AS (SELECT b.l, d.day, d.fetched_at >= d.day + INTERVAL 1 DAY + b.l * INTERVAL 1 DAY AS dropped
      FROM dated d, b WHERE d.day IS NOT NULL)
SELECT CAST(l AS INTEGER) AS lateness_days, count(*) FILTER (WHERE NOT dropped) AS kept_rows,
       count(*) FILTER (WHERE dropped) AS dropped_rows, count(DISTINCT day) FILTER (WHERE dropped) AS days_with_drops
FROM x GROUP BY l
"""
)

LATE_CORRECTION_IMPACT_SQL = (
    "WITH "
    + DATED_CTE
    + r""",
t AS (SELECT d.day AS batch_day, d.route_code, d.fetched_at > CAST(timezone('UTC', l.last_modified) AS TIMESTAMP) AS late,
             CASE WHEN regexp_full_match(d.duration, '[+-]?\d+') THEN TRY_CAST(d.duration AS INTEGER) END AS dur
      FROM dated d JOIN (SELECT * FROM landed WHERE batch_day IS NOT NULL) l ON d.day = l.batch_day
      WHERE d.day IS NOT NULL),
a AS (SELECT batch_day, route_code, count(*) FILTER (WHERE NOT late) AS landed_rows, count(*) FILTER (WHERE late) AS late_rows,
             CAST(avg(dur) FILTER (WHERE NOT late) AS DOUBLE) AS landed_avg, CAST(avg(dur) AS DOUBLE) AS corrected_avg
      FROM t GROUP BY batch_day, route_code)
SELECT batch_day, route_code, landed_rows, late_rows, landed_avg, corrected_avg, corrected_avg - landed_avg AS avg_change
FROM a WHERE late_rows > 0
"""
)

# Each run asks anew for the downloads up to its own; a day's writer is its first able run.
BACKFILL_DAILY_RUNS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """,
dated AS (SELECT fetch_id, fetched_at, """
    + day_sql("date")
    + """ AS day FROM accepted),
runs AS (
  SELECT f.fetch_id, f.fetched_at, CAST(f.fetched_at AS DATE) - 1 AS batch_day,
         f.fetch_id IN (SELECT fetch_id FROM ok_fetches) AS ok
  FROM feed_fetches f),
fed AS (
  SELECT r.fetch_id, r.fetched_at, r.batch_day, r.ok, count(d.day) AS n
  FROM runs r LEFT JOIN dated d ON d.day = r.batch_day AND (d.fetched_at, d.fetch_id) <= (r.fetched_at, r.fetch_id)
  GROUP BY ALL),
writers AS (
  SELECT batch_day, arg_min(fetch_id, (fetched_at, fetch_id)) AS writer, min((fetched_at, fetch_id)) AS began
  FROM fed WHERE ok AND n > 0 GROUP BY batch_day),
s AS (
  SELECT fed.*, CASE WHEN NOT ok THEN 'rejected' WHEN (fetched_at, fetch_id) > began THEN 'already_landed'
                     WHEN n = 0 THEN 'empty' ELSE 'written' END AS status
  FROM fed LEFT JOIN writers USING (batch_day))
SELECT fetch_id, fetched_at, CAST(batch_day AS DATE) AS batch_day, status,
       CASE WHEN status = 'written' THEN n ELSE 0 END AS rows_written
FROM s
"""
)
