"""Streaming summaries kept up to date as downloads arrive.

* The per-route, hour-of-day travel summary, as a stateful streaming aggregation. The
  state holds one row of partial aggregates per (route, label, hour), so it stays small
  however many readings stream in; each micro-batch overwrites the published summary.
* Alerts on route codes with no label, each code reported once, when it first appears.

Both keep their progress and state in the query checkpoint, so a restart neither loses nor
double-counts a download.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routepulse.functions.aggregates import count_rows
from routepulse.functions.parsing import hour_of_day
from routepulse.operators.typing import type_traffic
from routepulse.schemas import HOURLY_SUMMARY_COLUMNS



def _start(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_partials(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Streaming aggregation of typed, labelled rows per (route_code, route_name, hour):
    count, and sum, count, min and max of non-NULL durations."""
    labels = routes.where(F.col("route_code").isNotNull()).select(
        "route_code", F.col("label_full").alias("route_name")
    )
    typed = type_traffic(rows).join(labels, "route_code", "left")
    return typed.groupBy("route_code", "route_name", hour_of_day("time").alias("hour_of_day")).agg(
        count_rows().alias("total_records"),
        F.sum(F.col("duration").cast("long")).alias("dur_sum"),
        F.count("duration").alias("dur_n"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def finish_hourly(partials: DataFrame) -> DataFrame:
    return partials.withColumn(
        "avg_duration", F.when(F.col("dur_n") > 0, F.col("dur_sum") / F.col("dur_n"))
    ).select(*HOURLY_SUMMARY_COLUMNS)


@dataclass
class _Overwrite:
    target: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        finish_hourly(batch).write.mode("overwrite").parquet(self.target)


def start_hourly_summary(
    rows: DataFrame, routes: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``target`` (Parquet) equal to the hourly summary of every row streamed so far."""
    return _start(hourly_partials(rows, routes), _Overwrite(target), checkpoint, "complete", available_now)


@dataclass
class _NewCodes:
    target: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(
            "route_code", F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("first_fetched_at")
        )
        # Batch 0 has no earlier alerts (a replay of it rewrites its own folder); every later
        # batch finds the folders written before it, empty batches included.
        if batch_id > 0:
            known = _read_or_none(spark, self.target)
            if known is not None:
                fresh = fresh.join(known.where(F.col("batch") != batch_id).select("route_code"), "route_code", "left_anti")
        # A replayed batch ignores and rewrites its own folder, so a restart neither repeats nor loses a code.
        fresh.write.mode("overwrite").parquet(f"{self.target}/batch={batch_id}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def start_unknown_code_alerts(
    rows: DataFrame, routes: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append to ``target`` each route code that matches no label exactly, once, with the
    first download that carried it (earliest fetched_at, then smallest fetch_id)."""
    labels = routes.where(F.col("route_code").isNotNull()).select("route_code").distinct()
    unknown = rows.where(F.col("route_code").isNotNull()).join(labels, "route_code", "left_anti")
    first = unknown.groupBy("route_code").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    return _start(first, _NewCodes(target), checkpoint, "update", available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts written so far."""
    return spark.read.parquet(target).select("route_code", "first_fetch_id", "first_fetched_at")
