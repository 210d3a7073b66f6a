"""Rebalancing before a write, partition sizes and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin), e.g. for ``n`` writers."""
    return df.repartition(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition: (partition, rows), computed by the tasks themselves."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def row_count(df: DataFrame) -> DataFrame:
    """The ungrouped row count as a one-row DataFrame (``rows``)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
