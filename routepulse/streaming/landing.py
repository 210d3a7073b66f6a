"""Continuous landing of the feed with a lateness bound, and the daily summary of each day
once it is closed.

Downloads arrive in time order. A row is kept when its download came before the end of its
day plus the lateness bound ``L`` (``fetched_at < day + 1 day + L``); later rows are
dropped. A day *closes* once the arrival clock (the latest ``fetched_at`` processed)
reaches ``day + 1 day + L``; from then on no row of that day can be kept.

Spark's event-time watermark advances with the event times it sees, while this rule
closes days on the arrival clock of the downloads, so closing is done in ``foreachBatch``:

1. the batch's kept rows are appended to a staging area partitioned by (date, batch); a
   replayed batch id overwrites its own partitions, so a restart never repeats rows;
2. every staged day whose close time the clock has passed and that has no output yet is
   written once: its rows to ``raw_root/date=<day>/`` and, optionally, its daily route
   summary to ``summary_root/date=<day>/``, each by a dynamic partition overwrite, so a
   replay rewrites identical files.

Progress lives in the stream's checkpoint, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routepulse.functions.parsing import day_start
from routepulse.operators.enrich import enriched_readings
from routepulse.operators.landing import with_day
from routepulse.operators.summaries import daily_route_summary
from routepulse.operators.typing import bronze_traffic
from routepulse.plans.landing import commit_days, days_in_root, unfinished_parts
from routepulse.schemas import FEED_TEXT_COLUMNS, FEED_TEXT_SCHEMA
from routepulse.session import observed
from routepulse.sinks.files import csv_partition_write, list_objects
from routepulse.sources.csv import partitioned_scan


def kept_within_lateness(rows: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Rows with a day whose download came before the day's end plus the lateness bound,
    with ``day`` and ``close_at`` (the day's closing instant) added."""
    close = F.timestamp_add("DAY", F.lit(1 + lateness_days), day_start("day"))
    return (
        with_day(rows)
        .where(F.col("day").isNotNull())
        .withColumn("close_at", close)
        .where(F.col("fetched_at") < F.col("close_at"))
    )


@dataclass
class DayCloser:
    """The ``foreachBatch`` function of the landing stream."""

    raw_root: str
    staging_root: str
    lateness_days: int = 1
    summary_root: str | None = None
    routes: DataFrame | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        kept = kept_within_lateness(batch.observe(seen, F.max("fetched_at").alias("clock")), self.lateness_days)
        staged = kept.select(
            F.col("day").cast("string").alias("date"),
            *[c for c in FEED_TEXT_COLUMNS if c != "date"],
            F.lit(batch_id).alias("batch"),
        )
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch")
            .parquet(self.staging_root)
        )
        clock = observed(seen).get("clock")
        if clock is not None:
            self.close_days(spark, clock)

    def close_days(self, spark: SparkSession, clock) -> None:
        """Write every staged, not yet written day whose closing instant is <= ``clock``.

        Due days are found from the folder listings of the staging area and the raw root,
        so no staged row is read until its day is written, and then only that day's files.
        """
        staged_days = _folder_days(spark, self.staging_root)
        written = days_in_root(spark, self.raw_root).select(F.col("batch_day").alias("day"))
        close = F.timestamp_add("DAY", F.lit(1 + self.lateness_days), F.col("day").cast("timestamp_ntz"))
        due = staged_days.where(close <= F.lit(clock)).join(written, "day", "left_anti")
        todo = sorted(r[0].isoformat() for r in due.collect())
        if not todo:
            return
        paths = [f"{self.staging_root}/date={d}" for d in todo]
        staged = spark.read.option("basePath", self.staging_root).parquet(*paths)
        rows = staged.withColumn("date", F.col("date").cast("string")).select(*FEED_TEXT_COLUMNS)
        unfinished = unfinished_parts(spark, self.raw_root)
        csv_partition_write(rows, self.raw_root)
        if self.summary_root is not None and self.routes is not None:
            summary = daily_route_summary(enriched_readings(bronze_traffic(rows), self.routes))
            (
                summary.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date")
                .parquet(self.summary_root)
            )
        commit_days(spark, self.raw_root, unfinished)  # last, so that a stop before it repeats both writes


def _folder_days(spark: SparkSession, root: str) -> DataFrame:
    """Days that have at least one staged Parquet file under ``root/date=<day>/``."""
    files = list_objects(spark, root, "*.parquet")
    day = F.regexp_extract("object_key", r"^date=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    return files.select(day.alias("day")).where(F.col("day").isNotNull()).distinct()


def start_landing(
    rows: DataFrame,
    raw_root: str,
    staging_root: str,
    checkpoint: str,
    lateness_days: int = 1,
    summary_root: str | None = None,
    routes: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing a stream of accepted feed rows (ten text fields plus ``fetched_at``).

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    keeps running on new downloads. Pass ``summary_root`` and ``routes`` to also emit each
    closed day's route summary.
    """
    closer = DayCloser(raw_root, staging_root, lateness_days, summary_root, routes)
    # An empty write creates the raw root if needed and replaces no day folder.
    csv_partition_write(rows.sparkSession.createDataFrame([], FEED_TEXT_SCHEMA), raw_root)
    writer = rows.writeStream.foreachBatch(closer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """The rows the landing stream has written, read back as text."""
    return partitioned_scan(spark, raw_root, FEED_TEXT_SCHEMA, date_in_file=False)


__all__ = ["DayCloser", "kept_within_lateness", "landed_rows", "start_landing"]
