"""Labelled readings and the travel summaries over the whole accepted feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.jobs.common import TYPED_CTE, exact_mean6_sql, load, typed_accepted
from routepulse.operators.enrich import enriched_readings
from routepulse.operators.summaries import (
    daily_hourly_profile as _daily_hourly_profile,
    daily_route_summary,
    hourly_traffic_summary,
    route_month_rollup,
)


def enrich_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted reading, typed, with its route's full label (NULL when unknown)."""
    t = load(spark, base_dir)
    return enriched_readings(typed_accepted(t), t.route_labels)


def gold_daily_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel statistics per route per day over the whole accepted feed."""
    return daily_route_summary(enrich_readings(spark, base_dir))


def gold_hourly_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel statistics per route per clock hour, pooled over all dates."""
    return hourly_traffic_summary(enrich_readings(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the daily summary in a repeatable order (a top-k, so Spark
    keeps only ``n`` rows per task before the final merge)."""
    summary = gold_daily_route_summary(spark, base_dir)
    order = [F.col(c).asc_nulls_first() for c in ("date", "route_code", "route_name")]
    return summary.orderBy(*order).limit(n)


def daily_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel statistics per route, day and hour, without pooling dates."""
    return _daily_hourly_profile(typed_accepted(load(spark, base_dir)))


def route_summary_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and mean duration per route per month, per route, and overall."""
    return route_month_rollup(typed_accepted(load(spark, base_dir)))


ENRICH_READINGS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT t.date, t.time, t.route_code, l.label_full AS route_name, t.duration, t.distance
FROM typed t LEFT JOIN route_labels l ON t.route_code = l.route_code
"""
)

GOLD_DAILY_ROUTE_SUMMARY_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
e AS (SELECT t.*, l.label_full AS route_name FROM typed t LEFT JOIN route_labels l ON t.route_code = l.route_code)
SELECT date, route_code, route_name, count(*) AS total_records,
       CAST(avg(duration) AS DOUBLE) AS avg_duration, min(duration) AS min_duration,
       max(duration) AS max_duration, """
    + exact_mean6_sql("distance")
    + """ AS avg_distance
FROM e GROUP BY date, route_code, route_name
"""
)

GOLD_HOURLY_TRAFFIC_SUMMARY_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
e AS (SELECT t.*, l.label_full AS route_name FROM typed t LEFT JOIN route_labels l ON t.route_code = l.route_code)
SELECT route_code, route_name, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS total_records,
       CAST(avg(duration) AS DOUBLE) AS avg_duration, min(duration) AS min_duration,
       max(duration) AS max_duration
FROM e GROUP BY route_code, route_name, CAST(hour(time) AS INTEGER)
"""
)

PREVIEW_ROWS_SQL = (
    "WITH g AS ("
    + GOLD_DAILY_ROUTE_SUMMARY_SQL
    + """)
SELECT * FROM g ORDER BY date ASC NULLS FIRST, route_code ASC NULLS FIRST,
  route_name ASC NULLS FIRST LIMIT 10
"""
)

DAILY_HOURLY_PROFILE_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT date, route_code, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS total_records,
       CAST(avg(duration) AS DOUBLE) AS avg_duration, max(duration) AS max_duration
FROM typed GROUP BY date, route_code, CAST(hour(time) AS INTEGER)
"""
)

ROUTE_SUMMARY_ROLLUP_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
m AS (SELECT route_code, CAST(date_trunc('month', date) AS DATE) AS month, duration FROM typed)
SELECT 'route_month' AS level, route_code, month, count(*) AS total_records, CAST(avg(duration) AS DOUBLE) AS avg_duration
FROM m GROUP BY route_code, month
UNION ALL
SELECT 'route', route_code, NULL, count(*), CAST(avg(duration) AS DOUBLE) FROM m GROUP BY route_code
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(avg(duration) AS DOUBLE) FROM m
"""
)
