"""Readers for the four input tables of the feed, stored as Parquet under one folder.

* ``feed_rows``: the feed's readings as delivered text, one row per line, tagged with the
  first download (``fetch_id``) that carried it. The large table.
* ``feed_fetches``: one row per download attempt (status, content type, body start).
* ``route_labels``: the route dimension, as text.
* ``raw_listing``: the objects already present in the raw landing area.

Reads are lazy; Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routepulse.schemas import FEED_TEXT_COLUMNS, ROUTES_SCHEMA

TABLES = ("feed_rows", "feed_fetches", "route_labels", "raw_listing")

# Declared schemas of the input tables; declaring them spares Spark reading file footers
# to resolve a schema each time a job starts.
INPUT_SCHEMAS = {
    "feed_rows": T.StructType(
        [T.StructField("fetch_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
    ),
    "feed_fetches": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("content_type", T.StringType()),
            T.StructField("body_head", T.StringType()),
        ]
    ),
    "route_labels": ROUTES_SCHEMA,
    "raw_listing": T.StructType(
        [
            T.StructField("object_key", T.StringType()),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("last_modified", T.TimestampType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table by name, read with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class FeedTables:
    """The four input tables of one feed, read lazily."""

    feed_rows: DataFrame
    feed_fetches: DataFrame
    route_labels: DataFrame
    raw_listing: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "FeedTables":
        return cls(*(read_table(spark, base_dir, name) for name in TABLES))
