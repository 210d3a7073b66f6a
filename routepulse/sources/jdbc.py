"""JDBC source for any database with a JDBC driver on the classpath.

Reads can be split into parallel slices on a numeric, date or timestamp column; Spark adds
``OR column IS NULL`` to the first slice, so rows with a NULL slicing value are read too.
Timestamps are read back as zone-less values (``preferTimestampNTZ``), so a time of day
stored on 1970-01-01 does not shift with the session time zone. The matching writer is
:func:`routepulse.sinks.jdbc.jdbc_overwrite`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SLICES = 4


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole database table, optionally in ``num_partitions`` parallel slices over
    ``partition_column`` between the bounds (the bounds only shape the slices; rows
    outside them, and NULLs, are still read)."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
        .options(**(properties or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or SLICES))
        )
    return reader.load()


def jdbc_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Row count computed by the database itself (the count query is pushed down)."""
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT COUNT(*) AS n FROM {table}")
        .options(**(properties or {}))
        .load()
    )
    return int(df.first()[0])
