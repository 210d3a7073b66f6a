"""Declared schemas of every layer, the column widths of the published tables and the
bronze source manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten text columns of the feed, in the order the CSV delivers them.
FEED_TEXT_COLUMNS = [
    "date",
    "time",
    "route_code",
    "duration",
    "distance",
    "temp",
    "realfeel",
    "humidity",
    "rsi_flag",
    "aqi",
]

FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS])

# Columns dropped between bronze and silver: the weather readings.
WEATHER_COLUMNS = ["temp", "realfeel", "humidity", "rsi_flag", "aqi"]

# Declared type of every traffic column once typed by the bronze rules.
BRONZE_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("time", T.TimestampNTZType(), True),
        T.StructField("route_code", T.StringType(), True),
        T.StructField("duration", T.IntegerType(), True),
        T.StructField("distance", T.DecimalType(10, 2), True),
        T.StructField("temp", T.DecimalType(5, 2), True),
        T.StructField("realfeel", T.DecimalType(5, 2), True),
        T.StructField("humidity", T.DecimalType(5, 2), True),
        T.StructField("rsi_flag", T.StringType(), True),
        T.StructField("aqi", T.DecimalType(8, 2), True),
    ]
)

SILVER_TRAFFIC_COLUMNS = ["date", "time", "route_code", "duration", "distance"]

SILVER_TRAFFIC_SCHEMA = T.StructType(
    [f for f in BRONZE_TRAFFIC_SCHEMA.fields if f.name in SILVER_TRAFFIC_COLUMNS]
)

ROUTE_COLUMNS = ["route_code", "label_full", "label_short", "map_link", "accuweather_station"]

ROUTES_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ROUTE_COLUMNS])

# Widths in characters of the published text columns; a longer value fails the load.
SILVER_TRAFFIC_WIDTHS = {"route_code": 100}
SILVER_ROUTE_WIDTHS = {
    "route_code": 100,
    "label_full": 500,
    "label_short": 200,
    "map_link": 1000,
    "accuweather_station": 500,
}
GOLD_WIDTHS = {"route_code": 100, "route_name": 500}

DAILY_SUMMARY_COLUMNS = [
    "date",
    "route_code",
    "route_name",
    "total_records",
    "avg_duration",
    "min_duration",
    "max_duration",
    "avg_distance",
]

HOURLY_SUMMARY_COLUMNS = [
    "route_code",
    "route_name",
    "hour_of_day",
    "total_records",
    "avg_duration",
    "min_duration",
    "max_duration",
]

DAILY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("route_code", T.StringType(), True),
        T.StructField("route_name", T.StringType(), True),
        T.StructField("total_records", T.LongType(), True),
        T.StructField("avg_duration", T.DoubleType(), True),
        T.StructField("min_duration", T.IntegerType(), True),
        T.StructField("max_duration", T.IntegerType(), True),
        T.StructField("avg_distance", T.DoubleType(), True),
    ]
)

HOURLY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("route_code", T.StringType(), True),
        T.StructField("route_name", T.StringType(), True),
        T.StructField("hour_of_day", T.IntegerType(), True),
        T.StructField("total_records", T.LongType(), True),
        T.StructField("avg_duration", T.DoubleType(), True),
        T.StructField("min_duration", T.IntegerType(), True),
        T.StructField("max_duration", T.IntegerType(), True),
    ]
)


def ddl(schema: T.StructType, widths: dict[str, int] | None = None) -> str:
    """Column list for CREATE TABLE, with VARCHAR(n) where a width is declared so that
    Spark rejects longer values on write instead of cutting them."""
    widths = widths or {}
    cols = []
    for f in schema.fields:
        if f.name in widths:
            cols.append(f"`{f.name}` VARCHAR({widths[f.name]})")
        else:
            cols.append(f"`{f.name}` {f.dataType.simpleString()}")
    return ", ".join(cols)


@dataclass(frozen=True)
class SourceEntry:
    """One bronze source: the table it becomes and the schema it is read with."""

    table_name: str
    text_schema: T.StructType
    typed_columns: tuple[str, ...]


# The bronze manifest: routes pass through as text, traffic is typed by the bronze rules.
BRONZE_MANIFEST = (
    SourceEntry("routes", ROUTES_SCHEMA, tuple(ROUTE_COLUMNS)),
    SourceEntry("traffic", FEED_TEXT_SCHEMA, tuple(FEED_TEXT_COLUMNS)),
)
