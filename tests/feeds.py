"""Small feed tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from routepulse.schemas import FEED_TEXT_COLUMNS

FEED_ROWS_SCHEMA = "fetch_id bigint, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
FETCHES_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, http_status int, content_type string, body_head string"
LABELS_SCHEMA = "route_code string, label_full string, label_short string, map_link string, accuweather_station string"
LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"

CSV_HEAD = "date,time,route_code,duration,distance,temp,realfeel,humidity,rsi_flag,aqi"

# The golden feed, worked by hand: an hour boundary, a duplicate row, an unknown code (Z),
# a NULL code, a row with no duration, a quoted comma in a label and an unparsable date.
GOLDEN_FEED = [
    ("2024-03-01", "08:00:00", "A", "30", "10.00", "25.5", "27.0", "60", "dry", "80"),
    ("2024-03-01", "08:59:59", "A", "40", "10.00", "26.0", "28.0", "58", "dry", "82"),
    ("2024-03-01", "09:00:00", "A", None, "10.01", None, None, None, None, None),
    ("2024-03-01", "23:59:59", "B", "12", "5.25", "21.0", "21.0", "75", "wet", "40"),
    ("2024-03-01", "23:59:59", "B", "12", "5.25", "21.0", "21.0", "75", "wet", "40"),
    ("2024-03-01", "00:00:00", "Z", "7", "2.00", "19.0", "19.0", "80", "dry", "35"),
    ("2024-03-02", "08:30:00", "A", "80", "10.50", "24.0", "25.0", "62", "wet", "70"),
    ("2024-03-02", "08:30:00", None, "5", "1.00", "24.0", "25.0", "62", "wet", "70"),
    ("not-a-date", "10:00:00", "A", "99", "9.99", "24.0", "25.0", "62", "dry", "70"),
]

GOLDEN_ROUTES = [
    ("A", "North Gate, Ring Road", "North", "https://example.com/a", "st-1"),
    ("B", "Lake Side", "Lake", "https://example.com/b", "st-2"),
    ("C", "Unused Route", "Unused", "https://example.com/c", "st-3"),
]


def write_tables(
    spark: SparkSession,
    folder: str,
    feed: list[tuple],
    routes: list[tuple],
    fetches: list[tuple] | None = None,
    listing: list[tuple] | None = None,
    fetch_id: int = 1,
) -> str:
    """Write the four input tables into ``folder`` and return it."""
    fetches = fetches or [(fetch_id, dt.datetime(2024, 3, 3, 6, 0, 0), 200, "text/csv", CSV_HEAD)]
    spark.createDataFrame([(fetch_id, *r) for r in feed], FEED_ROWS_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "feed_rows.parquet")
    )
    spark.createDataFrame(fetches, FETCHES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "feed_fetches.parquet"))
    spark.createDataFrame(routes, LABELS_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "route_labels.parquet"))
    spark.createDataFrame(listing or [], LISTING_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "raw_listing.parquet"))
    return folder


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
