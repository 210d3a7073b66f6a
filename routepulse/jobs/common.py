"""Shared inputs of the jobs, and the DuckDB text of the same inputs used by their tests.

Every job is a function ``job(spark, base_dir, ...)`` returning a lazy DataFrame over the
four Parquet tables in ``base_dir``. The ``*_SQL`` constants restate a job's result in
DuckDB SQL over views of the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators.guard import accepted_rows
from routepulse.operators.typing import type_traffic
from routepulse.sources.tables import FeedTables


def load(spark: SparkSession, base_dir: str) -> FeedTables:
    return FeedTables.load(spark, base_dir)


def accepted(tables: FeedTables) -> DataFrame:
    """Rows of accepted downloads: fetch_id, the ten text fields, fetched_at."""
    return accepted_rows(tables.feed_rows, tables.feed_fetches)


def typed_accepted(tables: FeedTables) -> DataFrame:
    """Accepted rows typed by the bronze rules (fetch_id and fetched_at kept)."""
    return type_traffic(accepted(tables))


# --- DuckDB restatements of the shared inputs (CTE bodies) -------------------------------

ACCEPTED_FETCHES_CTE = r"""
ok_fetches AS (
  SELECT fetch_id, fetched_at FROM feed_fetches
  WHERE http_status BETWEEN 200 AND 299
    AND NOT coalesce(contains(lower(content_type), 'text/html'), false)
    AND body_head IS NOT NULL
    AND NOT starts_with(regexp_replace(body_head, '^[\s\x{FEFF}]+', ''), '<')
)"""

ACCEPTED_CTE = (
    ACCEPTED_FETCHES_CTE
    + r""",
accepted AS (
  SELECT r.fetch_id, r.date, r.time, r.route_code, r.duration, r.distance, r.temp,
         r.realfeel, r.humidity, r.rsi_flag, r.aqi, f.fetched_at
  FROM feed_rows r JOIN ok_fetches f ON r.fetch_id = f.fetch_id
)"""
)

DAY_SQL = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
TIME_SQL = r"CASE WHEN regexp_full_match({c}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN strptime('1970-01-01 ' || {c}, '%Y-%m-%d %H:%M:%S') END"
INT_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?\d+') THEN TRY_CAST({c} AS INTEGER) END"
DEC_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?\d+(\.\d+)?') THEN TRY_CAST({c} AS DECIMAL({p},2)) END"


def day_sql(c: str) -> str:
    return DAY_SQL.format(c=c)


TYPED_CTE = (
    ACCEPTED_CTE
    + """,
typed AS (
  SELECT fetch_id, fetched_at,
    """
    + DAY_SQL.format(c="date")
    + """ AS date,
    """
    + TIME_SQL.format(c="time")
    + """ AS time,
    route_code,
    """
    + INT_SQL.format(c="duration")
    + """ AS duration,
    """
    + DEC_SQL.format(c="distance", p=10)
    + """ AS distance,
    """
    + DEC_SQL.format(c="temp", p=5)
    + """ AS temp,
    """
    + DEC_SQL.format(c="realfeel", p=5)
    + """ AS realfeel,
    """
    + DEC_SQL.format(c="humidity", p=5)
    + """ AS humidity,
    rsi_flag,
    """
    + DEC_SQL.format(c="aqi", p=8)
    + """ AS aqi
  FROM accepted
)"""
)


def exact_mean6_sql(col: str) -> str:
    """DuckDB: mean of a DECIMAL(.,2) column rounded half away from zero to 6 places, as DOUBLE."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT) * 10000"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(({s}) // {n} + CASE WHEN 2 * abs(({s}) % {n}) >= {n} "
        f"THEN sign({s}) ELSE 0 END AS DOUBLE) / 1000000.0 END"
    )
