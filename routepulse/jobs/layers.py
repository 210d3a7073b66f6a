"""Jobs that publish the bronze, silver and gold tables from the raw layer.

The raw layer is derived from the feed tables by the landing rules (rows of unlanded days
plus the rows each landed day's run saw), so these jobs need no files to exist first.
Tables live in the session catalog under namespaces bronze, silver and gold, stored below
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.jobs.common import TYPED_CTE, accepted, load
from routepulse.operators import landing
from routepulse.operators.enrich import enriched_readings
from routepulse.operators.summaries import daily_route_summary
from routepulse.operators.typing import bronze_traffic
from routepulse.plans import layers
from routepulse.schemas import FEED_TEXT_SCHEMA, ROUTES_SCHEMA, SILVER_TRAFFIC_COLUMNS
from routepulse.session import fresh_work_dir
from routepulse.sinks.catalog import staged_publish
from routepulse.sinks.files import csv_partition_write
from routepulse.sources.csv import partitioned_scan
from routepulse.sources.tables import FeedTables


def session_lakehouse(spark: SparkSession) -> layers.Lakehouse:
    """A lakehouse of its own for one job run, under the shared checkpoint folder.

    Its namespaces carry a run prefix, so the tables a job returns are never rewritten by
    another job of the same session before they are read.
    """
    root = fresh_work_dir(spark, "lakehouse")
    return layers.Lakehouse(root, prefix=f"run_{root.rsplit('-', 1)[-1]}_")


def raw_layer_text(t: FeedTables) -> DataFrame:
    """The raw traffic layer, as text, derived from the feed tables."""
    return landing.as_raw_text(landing.raw_layer_rows(accepted(t), t.raw_listing))


def bronze_traffic_of(t: FeedTables) -> DataFrame:
    return bronze_traffic(raw_layer_text(t))


def silver_traffic_of(t: FeedTables) -> DataFrame:
    return layers.silver_traffic_frame(bronze_traffic_of(t))


def load_bronze_traffic(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Type the raw traffic layer by the bronze rules and replace bronze.traffic.

    An unreadable date or time becomes NULL, or raises when ``strict``.
    """
    lake = session_lakehouse(spark)
    layers.replace_bronze(spark, lake, "traffic", bronze_traffic(raw_layer_text(load(spark, base_dir)), strict))
    return spark.table(lake.table("bronze", "traffic")).select(*FEED_TEXT_SCHEMA.names)


def load_bronze_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace bronze.routes with the routes, as text."""
    lake = session_lakehouse(spark)
    layers.replace_bronze(spark, lake, "routes", load(spark, base_dir).route_labels.select(*ROUTES_SCHEMA.names))
    return spark.table(lake.table("bronze", "routes"))


def build_silver_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the narrowed traffic as silver.traffic (replacing it) and return it."""
    lake = session_lakehouse(spark)
    lake.ensure(spark, "silver")
    t = load(spark, base_dir)
    staged_publish(spark, [layers.silver_traffic_target(lake, bronze_traffic_of(t))])
    return spark.table(lake.table("silver", "traffic")).select(*SILVER_TRAFFIC_COLUMNS)


def build_silver_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the routes within their widths as silver.routes (replacing it) and return it."""
    lake = session_lakehouse(spark)
    lake.ensure(spark, "silver")
    t = load(spark, base_dir)
    staged_publish(spark, [layers.silver_routes_target(lake, t.route_labels)])
    return spark.table(lake.table("silver", "routes"))


def publish_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage, check and publish both silver tables together; report the load counts."""
    t = load(spark, base_dir)
    return layers.publish_silver(spark, session_lakehouse(spark), bronze_traffic_of(t), t.route_labels)


def build_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish silver, then build and publish both gold summaries from the silver tables;
    returns the published hourly summary."""
    lake = session_lakehouse(spark)
    t = load(spark, base_dir)
    layers.publish_silver(spark, lake, bronze_traffic_of(t), t.route_labels)
    layers.build_gold(spark, lake, spark.table(lake.table("silver", "traffic")), spark.table(lake.table("silver", "routes")))
    return spark.table(lake.table("gold", "hourly_traffic_summary"))


def reconcile_daily(silver: DataFrame, gold_daily: DataFrame) -> DataFrame:
    """Per silver date: silver rows, rows the daily summary accounts for, and the excess
    (readings multiplied by repeated route labels)."""
    s = silver.groupBy("date").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold_daily.groupBy("date").agg(F.sum("total_records").alias("gold_rows"))
    return s.join(g, "date", "left").select(
        "date",
        "silver_rows",
        F.coalesce("gold_rows", F.lit(0).cast("long")).alias("gold_rows"),
        (F.coalesce("gold_rows", F.lit(0).cast("long")) - F.col("silver_rows")).alias("extra_rows"),
    )


def reconcile_gold_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check per day that the daily summary accounts for every silver reading."""
    t = load(spark, base_dir)
    silver = silver_traffic_of(t)
    gold_daily = daily_route_summary(enriched_readings(silver, t.route_labels))
    return reconcile_daily(silver, gold_daily)


def append_silver_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load silver traffic for the days already landed, then append the newly landed days
    (bound by name); returns the table after the append."""
    t = load(spark, base_dir)
    lake = session_lakehouse(spark)
    raw = landing.raw_layer_rows(accepted(t), t.raw_listing)
    landed = landing.landed_days(t.raw_listing).select(F.col("batch_day").alias("day"))
    old = raw.join(landed, "day", "left_semi")
    new = raw.join(landed, "day", "left_anti")
    initial = layers.silver_traffic_frame(bronze_traffic(landing.as_raw_text(old)))
    lake.ensure(spark, "silver")
    staged_publish(spark, [layers.silver_traffic_target(lake, initial)])
    batch = layers.silver_traffic_frame(bronze_traffic(landing.as_raw_text(new)))
    layers.append_silver_days(spark, lake, batch)
    return spark.table(lake.table("silver", "traffic")).select(*SILVER_TRAFFIC_COLUMNS)


def scan_landed_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw layer as headed CSV day folders, then read every folder back as one
    table with the declared text schema."""
    root = fresh_work_dir(spark, "raw-layer")
    csv_partition_write(raw_layer_text(load(spark, base_dir)), root)
    return partitioned_scan(spark, root, FEED_TEXT_SCHEMA)


SILVER_LAYER_SQL = (
    "WITH "
    + TYPED_CTE.replace("FROM accepted\n)", "FROM raw\n)")
    .replace(
        "typed AS (",
        """landed AS (
  SELECT CAST(try_strptime(substr(object_key, 24, 10), '%Y-%m-%d') AS DATE) AS batch_day, last_modified
  FROM raw_listing WHERE regexp_full_match(object_key, 'daily_raw/traffic/date=\\d{4}-\\d{2}-\\d{2}/traffic\\.csv')),
dated AS (SELECT a.*, CASE WHEN regexp_full_match(a.date, '\\d{4}-\\d{1,2}-\\d{1,2}') THEN CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) END AS day FROM accepted a),
raw AS (SELECT d.fetch_id, d.fetched_at, strftime(d.day, '%Y-%m-%d') AS date, d.time, d.route_code, d.duration, d.distance,
               d.temp, d.realfeel, d.humidity, d.rsi_flag, d.aqi
        FROM dated d LEFT JOIN (SELECT * FROM landed WHERE batch_day IS NOT NULL) l ON d.day = l.batch_day
        WHERE d.day IS NOT NULL AND (l.batch_day IS NULL OR d.fetched_at <= CAST(timezone('UTC', l.last_modified) AS TIMESTAMP))),
typed AS (""",
    )
)

LOAD_BRONZE_TRAFFIC_SQL = SILVER_LAYER_SQL + "\nSELECT date, time, route_code, duration, distance, temp, realfeel, humidity, rsi_flag, aqi FROM typed"

LOAD_BRONZE_ROUTES_SQL = "SELECT route_code, label_full, label_short, map_link, accuweather_station FROM route_labels"

BUILD_SILVER_TRAFFIC_SQL = SILVER_LAYER_SQL + "\nSELECT date, time, route_code, duration, distance FROM typed"

BUILD_SILVER_ROUTES_SQL = LOAD_BRONZE_ROUTES_SQL

BUILD_GOLD_SQL = (
    SILVER_LAYER_SQL
    + """,
e AS (SELECT t.*, l.label_full AS route_name FROM typed t LEFT JOIN route_labels l ON t.route_code = l.route_code)
SELECT route_code, route_name, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS total_records,
       CAST(avg(duration) AS DOUBLE) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM e GROUP BY route_code, route_name, CAST(hour(time) AS INTEGER)
"""
)

PUBLISH_SILVER_SQL = (
    SILVER_LAYER_SQL
    + """
SELECT 'silver.traffic' AS table_name, count(*) AS expected_rows, count(*) AS loaded_rows FROM typed
UNION ALL
SELECT 'silver.routes', count(*), count(*) FROM route_labels
"""
)

RECONCILE_GOLD_DAILY_SQL = (
    SILVER_LAYER_SQL
    + """
SELECT date, count(*) AS silver_rows, CAST(sum(greatest(labels, 1)) AS BIGINT) AS gold_rows,
       CAST(sum(greatest(labels, 1)) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT t.date, (SELECT count(*) FROM route_labels l WHERE l.route_code = t.route_code) AS labels FROM typed t)
GROUP BY date
"""
)

APPEND_SILVER_BATCH_SQL = BUILD_SILVER_TRAFFIC_SQL

SCAN_LANDED_FOLDERS_SQL = SILVER_LAYER_SQL.replace(",\ntyped AS (", ",\nunused AS (") + (
    "\nSELECT date, time, route_code, duration, distance, temp, realfeel, humidity, rsi_flag, aqi FROM raw"
)
