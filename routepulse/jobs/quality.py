"""Data-quality jobs: repeated readings, codes without labels, repeated labels, parse
failures, the quarantine of unusable rows, feed volume, weather and surface flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.jobs.common import ACCEPTED_CTE, DEC_SQL, INT_SQL, TIME_SQL, TYPED_CTE, accepted, day_sql, load, typed_accepted
from routepulse.jobs.layers import session_lakehouse
from routepulse.operators import quality
from routepulse.operators.typing import bronze_traffic, split_quarantine
from routepulse.plans.layers import replace_bronze
from routepulse.schemas import FEED_TEXT_COLUMNS
from routepulse.session import fresh_work_dir
from routepulse.sinks.files import parquet_overwrite


def duplicate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings delivered more than once, with copies and distinct downloads."""
    return quality.duplicate_readings(accepted(load(spark, base_dir)))


def dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct reading with the time its first copy arrived."""
    return quality.dedup_readings(accepted(load(spark, base_dir)))


def unknown_route_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route codes in readings that no label carries, with counts and day range."""
    t = load(spark, base_dir)
    return quality.unknown_codes(accepted(t), t.route_labels)


def unused_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled routes that no accepted reading names."""
    t = load(spark, base_dir)
    return quality.unused_routes(accepted(t), t.route_labels)


def near_miss_route_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown codes that differ from one known code only in case or edge blanks."""
    t = load(spark, base_dir)
    return quality.near_miss_codes(accepted(t), t.route_labels)


def duplicate_route_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route codes with more than one label row."""
    return quality.duplicate_route_labels(load(spark, base_dir).route_labels)


def parse_failure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed column, missing fields and fields the bronze typing turns into NULL."""
    return quality.parse_failure_profile(accepted(load(spark, base_dir)))


def daily_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, distinct routes and missing durations per day of the feed."""
    return quality.daily_reading_counts(typed_accepted(load(spark, base_dir)))


def duration_by_surface_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean travel time per route and folded road-surface flag."""
    return quality.duration_by_surface_flag(typed_accepted(load(spark, base_dir)))


def station_daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weather per station, reached through route labels."""
    t = load(spark, base_dir)
    return quality.station_daily_weather(typed_accepted(t), t.route_labels)


def quarantine_bad_readings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write accepted rows that cannot be used, with their reasons, to a quarantine table
    and return its contents. The other rows are typed and loaded into bronze.traffic."""
    usable, bad = split_quarantine(accepted(load(spark, base_dir)))
    target = target or fresh_work_dir(spark, "quarantine")
    parquet_overwrite(bad.select("fetch_id", *FEED_TEXT_COLUMNS, "reasons"), target)
    replace_bronze(spark, session_lakehouse(spark), "traffic", bronze_traffic(usable))
    return spark.read.parquet(target)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, types and row count of each input table."""
    t = load(spark, base_dir)
    frames = {
        "feed_rows": t.feed_rows,
        "feed_fetches": t.feed_fetches,
        "route_labels": t.route_labels,
        "raw_listing": t.raw_listing,
    }
    out = None
    for name, df in frames.items():
        cols = F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.explode(cols).alias("c"), "row_count"
        ).select("table_name", "c.position", "c.column_name", "c.data_type", "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# --- DuckDB restatements -----------------------------------------------------------------

_TEXT10 = ", ".join(FEED_TEXT_COLUMNS)

DUPLICATE_READINGS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + f"""
SELECT {_TEXT10}, count(*) AS copies, count(DISTINCT fetch_id) AS fetches
FROM accepted GROUP BY {_TEXT10} HAVING count(*) > 1
"""
)

DEDUP_READINGS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + f"""
SELECT {_TEXT10}, min(fetched_at) AS first_fetched_at FROM accepted GROUP BY {_TEXT10}
"""
)

UNKNOWN_ROUTE_CODES_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT route_code, count(*) AS readings, min("""
    + day_sql("date")
    + """) AS first_day, max("""
    + day_sql("date")
    + """) AS last_day
FROM accepted
WHERE route_code IS NOT NULL AND route_code NOT IN (SELECT route_code FROM route_labels WHERE route_code IS NOT NULL)
GROUP BY route_code
"""
)

UNUSED_ROUTES_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT DISTINCT route_code, label_full FROM route_labels
WHERE route_code IS NOT NULL
  AND route_code NOT IN (SELECT route_code FROM accepted WHERE route_code IS NOT NULL)
"""
)

NEAR_MISS_ROUTE_CODES_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + r""",
u AS (SELECT route_code, count(*) AS readings FROM accepted
      WHERE route_code IS NOT NULL
        AND route_code NOT IN (SELECT route_code FROM route_labels WHERE route_code IS NOT NULL)
      GROUP BY route_code),
k AS (SELECT upper(regexp_replace(route_code, '^\s+|\s+$', '', 'g')) AS folded, min(route_code) AS matched_code
      FROM (SELECT DISTINCT route_code FROM route_labels WHERE route_code IS NOT NULL)
      GROUP BY 1 HAVING count(*) = 1)
SELECT u.route_code, k.matched_code, u.readings FROM u
JOIN k ON upper(regexp_replace(u.route_code, '^\s+|\s+$', '', 'g')) = k.folded
"""
)

DUPLICATE_ROUTE_LABELS_SQL = """
SELECT route_code, count(*) AS label_rows, count(DISTINCT label_full) AS distinct_labels
FROM route_labels WHERE route_code IS NOT NULL GROUP BY route_code HAVING count(*) > 1
"""

PARSE_FAILURE_PROFILE_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE v IS NULL) AS raw_null,
       count(*) FILTER (WHERE v IS NOT NULL AND typed_is_null) AS unparsable
FROM (
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS v, ({expr}) IS NULL AS typed_is_null FROM accepted"
        for c, expr in [
            ("date", day_sql("date")),
            ("time", TIME_SQL.format(c="time")),
            ("route_code", "route_code"),
            ("duration", INT_SQL.format(c="duration")),
            ("distance", DEC_SQL.format(c="distance", p=10)),
            ("temp", DEC_SQL.format(c="temp", p=5)),
            ("realfeel", DEC_SQL.format(c="realfeel", p=5)),
            ("humidity", DEC_SQL.format(c="humidity", p=5)),
            ("rsi_flag", "rsi_flag"),
            ("aqi", DEC_SQL.format(c="aqi", p=8)),
        ]
    )
    + """
) GROUP BY column_name
"""
)

DAILY_READING_COUNTS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT date, count(*) AS readings, count(DISTINCT route_code) AS routes,
       count(*) FILTER (WHERE duration IS NULL) AS null_durations
FROM typed GROUP BY date
"""
)

DURATION_BY_SURFACE_FLAG_SQL = (
    "WITH "
    + TYPED_CTE
    + r""",
f AS (SELECT route_code, nullif(lower(regexp_replace(rsi_flag, '^\s+|\s+$', '', 'g')), '') AS flag, duration
      FROM typed WHERE route_code IS NOT NULL)
SELECT route_code, flag, count(*) AS readings, CAST(avg(duration) AS DOUBLE) AS avg_duration FROM f GROUP BY 1, 2
"""
)

STATION_DAILY_WEATHER_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
s AS (SELECT DISTINCT route_code, accuweather_station AS station FROM route_labels
      WHERE route_code IS NOT NULL AND accuweather_station IS NOT NULL)
SELECT s.station, t.date, count(*) AS readings,
       CAST(sum(t.temp) AS DOUBLE) / count(t.temp) AS avg_temp,
       CAST(sum(t.humidity) AS DOUBLE) / count(t.humidity) AS avg_humidity,
       max(t.aqi) AS max_aqi
FROM typed t JOIN s ON t.route_code = s.route_code WHERE t.date IS NOT NULL GROUP BY 1, 2
"""
)

QUARANTINE_BAD_READINGS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """,
q AS (SELECT fetch_id, """
    + _TEXT10
    + """, list_filter([
        CASE WHEN ("""
    + day_sql("date")
    + """) IS NULL THEN 'date' END,
        CASE WHEN distance IS NOT NULL AND ("""
    + DEC_SQL.format(c="distance", p=10)
    + """) IS NULL THEN 'distance' END,
        CASE WHEN duration IS NOT NULL AND ("""
    + INT_SQL.format(c="duration")
    + """) IS NULL THEN 'duration' END,
        CASE WHEN ("""
    + TIME_SQL.format(c="time")
    + """) IS NULL THEN 'time' END], lambda x: x IS NOT NULL) AS reasons
  FROM accepted)
SELECT * FROM q WHERE len(reasons) > 0
"""
)

TABLE_PROFILE_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, row_count FROM (
  SELECT 'feed_rows' AS table_name, * FROM (VALUES (1, 'fetch_id', 'bigint'), (2, 'date', 'string'), (3, 'time', 'string'),
    (4, 'route_code', 'string'), (5, 'duration', 'string'), (6, 'distance', 'string'), (7, 'temp', 'string'),
    (8, 'realfeel', 'string'), (9, 'humidity', 'string'), (10, 'rsi_flag', 'string'), (11, 'aqi', 'string')) v(position, column_name, data_type),
    (SELECT count(*) AS row_count FROM feed_rows)
  UNION ALL
  SELECT 'feed_fetches', * FROM (VALUES (1, 'fetch_id', 'bigint'), (2, 'fetched_at', 'timestamp_ntz'), (3, 'http_status', 'int'),
    (4, 'content_type', 'string'), (5, 'body_head', 'string')) v(position, column_name, data_type),
    (SELECT count(*) FROM feed_fetches)
  UNION ALL
  SELECT 'route_labels', * FROM (VALUES (1, 'route_code', 'string'), (2, 'label_full', 'string'), (3, 'label_short', 'string'),
    (4, 'map_link', 'string'), (5, 'accuweather_station', 'string')) v(position, column_name, data_type),
    (SELECT count(*) FROM route_labels)
  UNION ALL
  SELECT 'raw_listing', * FROM (VALUES (1, 'object_key', 'string'), (2, 'size_bytes', 'bigint'), (3, 'last_modified', 'timestamp')) v(position, column_name, data_type),
    (SELECT count(*) FROM raw_listing)
)
"""
