"""Jobs over the typed accepted feed: trends, order statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routepulse.jobs.common import TYPED_CTE, load, typed_accepted
from routepulse.operators import congestion, distribution, trends


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_accepted(load(spark, base_dir))


def peak_hour_per_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, the clock hour with the longest mean travel time."""
    return trends.peak_hour(_typed(spark, base_dir))


def route_daily_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes ranked each day by mean travel time, slowest first."""
    return trends.route_daily_rank(_typed(spark, base_dir))


def rolling_7day_route_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and day, the mean travel time over that day and the six before it."""
    return trends.rolling_route_duration(_typed(spark, base_dir), days=7)


def daily_change_per_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of each route's mean travel time."""
    return trends.daily_change(_typed(spark, base_dir))


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean travel time per route by ISO weekday and hour of day."""
    return trends.weekday_hour_profile(_typed(spark, base_dir))


def congestion_anomaly_days(spark: SparkSession, base_dir: str, k: float = 2.0) -> DataFrame:
    """Days on which a route's mean travel time is unusually high for that route."""
    return trends.congestion_anomalies(_typed(spark, base_dir), k)


def reading_gaps(spark: SparkSession, base_dir: str, min_gap: int = 3600) -> DataFrame:
    """Stretches longer than ``min_gap`` seconds within a day without a reading of a route."""
    return trends.reading_gaps(_typed(spark, base_dir), min_gap)


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of a day in which a route stayed slower than usual for the hour."""
    return congestion.congestion_episodes(_typed(spark, base_dir))


def travel_time_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and hour, how much longer than in free flow a trip takes on average and on a bad day."""
    return congestion.travel_time_reliability(_typed(spark, base_dir))


def missing_route_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a reporting, labelled route sent no reading."""
    t = load(spark, base_dir)
    return trends.missing_route_days(typed_accepted(t), t.route_labels)


def duration_median_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median travel time per route."""
    return distribution.exact_median(_typed(spark, base_dir))


def duration_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile travel time per route."""
    return distribution.approx_percentiles(_typed(spark, base_dir))


def approx_distinct_routes_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct route codes reporting each day."""
    return distribution.approx_distinct_routes_per_day(_typed(spark, base_dir))


def duration_trimmed_mean_iterative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, the mean travel time after iterated three-sigma trimming."""
    return distribution.trimmed_mean(_typed(spark, base_dir))


def weather_duration_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, the correlation between air temperature and travel time."""
    return distribution.temperature_correlation(_typed(spark, base_dir))


def top_slowest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten slowest readings of each route, ties at the cut kept."""
    return distribution.top_slowest(_typed(spark, base_dir), k=10)


def route_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and pooled speed per route and hour of day."""
    return trends.speed_profile(_typed(spark, base_dir))


# --- DuckDB restatements -----------------------------------------------------------------

_RD = (
    "WITH "
    + TYPED_CTE
    + """,
rd AS (SELECT route_code, date, count(*) AS n, avg(duration) AS a FROM typed
       WHERE route_code IS NOT NULL AND date IS NOT NULL GROUP BY route_code, date)
"""
)

PEAK_HOUR_PER_ROUTE_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
h AS (SELECT route_code, CAST(hour(time) AS INTEGER) AS hr, CAST(avg(duration) AS DOUBLE) AS a, count(*) AS n
      FROM typed WHERE route_code IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY route_code ORDER BY a DESC, hr ASC) AS rn FROM h WHERE a IS NOT NULL)
SELECT route_code, hr AS peak_hour, a AS peak_avg_duration, n AS peak_records FROM r WHERE rn = 1
"""
)

ROUTE_DAILY_RANK_SQL = (
    _RD
    + """
SELECT date, route_code, CAST(a AS DOUBLE) AS avg_duration,
       CAST(rank() OVER (PARTITION BY date ORDER BY a DESC) AS INTEGER) AS rank
FROM rd WHERE a IS NOT NULL
"""
)

ROLLING_7DAY_ROUTE_DURATION_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
k AS (SELECT DISTINCT route_code, date FROM typed WHERE route_code IS NOT NULL AND date IS NOT NULL)
SELECT k.route_code, k.date, count(*) AS window_records, CAST(avg(t.duration) AS DOUBLE) AS rolling_avg_duration
FROM k JOIN typed t ON t.route_code = k.route_code AND t.date BETWEEN k.date - INTERVAL 6 DAY AND k.date
GROUP BY k.route_code, k.date
"""
)

DAILY_CHANGE_PER_ROUTE_SQL = (
    _RD
    + """
SELECT route_code, date, CAST(a AS DOUBLE) AS avg_duration,
       lag(date) OVER w AS prev_date, CAST(lag(a) OVER w AS DOUBLE) AS prev_avg_duration,
       CAST(a - lag(a) OVER w AS DOUBLE) AS change
FROM rd WINDOW w AS (PARTITION BY route_code ORDER BY date)
"""
)

WEEKDAY_HOUR_PROFILE_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT route_code, CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour_of_day,
       count(*) AS readings, CAST(avg(duration) AS DOUBLE) AS avg_duration
FROM typed WHERE route_code IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3
"""
)

CONGESTION_ANOMALY_DAYS_SQL = (
    _RD
    + """,
s AS (SELECT route_code, date, a AS daily_mean, avg(a) OVER (PARTITION BY route_code) AS route_mean,
             stddev_pop(a) OVER (PARTITION BY route_code) AS route_sd FROM rd WHERE a IS NOT NULL)
SELECT route_code, date, CAST(daily_mean AS DOUBLE) AS daily_mean, CAST(route_mean AS DOUBLE) AS route_mean,
       CAST(route_sd AS DOUBLE) AS route_sd
FROM s WHERE route_sd > 0 AND daily_mean > route_mean + 2 * route_sd
"""
)

READING_GAPS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
d AS (SELECT DISTINCT route_code, date, time FROM typed
      WHERE route_code IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL),
p AS (SELECT route_code, date, lag(time) OVER (PARTITION BY route_code, date ORDER BY time) AS gap_start,
             time AS gap_end FROM d)
SELECT route_code, date, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 3600
"""
)

CONGESTION_EPISODES_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
r AS (SELECT route_code, date, time, hour(time) AS h, duration FROM typed
      WHERE route_code IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL AND duration IS NOT NULL),
usual AS (SELECT route_code, h, median(duration) AS m FROM r GROUP BY ALL),
one AS (SELECT route_code, date, time, h, max(duration) AS duration FROM r GROUP BY ALL),
f AS (SELECT one.*, duration > 1.25 * m AS slow FROM one JOIN usual USING (route_code, h)),
p AS (SELECT *, coalesce(slow AND lag(slow) OVER w AND date_diff('second', lag(time) OVER w, time) <= 3600, false) AS goes_on
      FROM f WINDOW w AS (PARTITION BY route_code, date ORDER BY time)),
e AS (SELECT *, count_if(NOT goes_on) OVER (PARTITION BY route_code, date ORDER BY time) AS episode FROM p)
SELECT route_code, date, min(time) AS episode_start, max(time) AS episode_end, count(*) AS readings, max(duration) AS max_duration
FROM e WHERE slow GROUP BY route_code, date, episode HAVING count(*) >= 2
"""
)

TRAVEL_TIME_RELIABILITY_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
r AS (SELECT route_code, hour(time) AS hour_of_day, duration FROM typed
      WHERE route_code IS NOT NULL AND time IS NOT NULL AND duration IS NOT NULL),
free AS (SELECT route_code, quantile_disc(duration, 0.15) AS free_flow FROM r GROUP BY 1),
h AS (SELECT route_code, hour_of_day, count(*) AS readings, quantile_disc(duration, 0.95) AS p95_duration,
             CAST(sum(duration) AS DOUBLE) / count(*) AS mean FROM r GROUP BY 1, 2)
SELECT route_code, hour_of_day, readings, free_flow, p95_duration,
       CASE WHEN free_flow > 0 THEN mean / free_flow END AS travel_time_index,
       CASE WHEN free_flow > 0 THEN CAST(p95_duration AS DOUBLE) / free_flow END AS planning_time_index
FROM h JOIN free USING (route_code)
"""
)

MISSING_ROUTE_DAYS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
p AS (SELECT DISTINCT route_code, date FROM typed),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
known AS (SELECT DISTINCT route_code FROM route_labels
          WHERE route_code IS NOT NULL AND route_code IN (SELECT route_code FROM p))
SELECT k.route_code, s.day FROM known k, span s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.route_code = k.route_code AND p.date = s.day)
"""
)

DURATION_MEDIAN_EXACT_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT route_code, count(*) AS durations, CAST(median(duration) AS DOUBLE) AS median_duration
FROM typed WHERE route_code IS NOT NULL AND duration IS NOT NULL GROUP BY route_code
"""
)

WEATHER_DURATION_CORRELATION_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
c AS (SELECT route_code, count(*) AS pairs, corr(CAST(temp AS DOUBLE), CAST(duration AS DOUBLE)) AS r,
             var_pop(CAST(temp AS DOUBLE)) AS vt, var_pop(CAST(duration AS DOUBLE)) AS vd
      FROM typed WHERE route_code IS NOT NULL AND temp IS NOT NULL AND duration IS NOT NULL GROUP BY route_code)
SELECT route_code, pairs, CASE WHEN pairs >= 2 AND vt > 0 AND vd > 0 THEN r END AS correlation FROM c
"""
)

TOP_SLOWEST_READINGS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
r AS (SELECT route_code, date, time, duration,
             CAST(rank() OVER (PARTITION BY route_code ORDER BY duration DESC) AS INTEGER) AS rank
      FROM typed WHERE route_code IS NOT NULL AND duration IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""
)

ROUTE_SPEED_PROFILE_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT route_code, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(CAST(distance AS DOUBLE) / duration) AS avg_speed,
       sum(CAST(distance AS DOUBLE)) / sum(duration) AS pooled_speed
FROM typed WHERE route_code IS NOT NULL AND time IS NOT NULL AND duration > 0 AND distance > 0
GROUP BY 1, 2
"""
)
