"""Landing the cumulative feed into one raw folder per day, exactly once per day.

A row's *day* is its date text read leniently as year-month-day. A day is *landed* when the
raw area holds its exact object key ``<prefix>/date=yyyy-MM-dd/traffic.csv``; partial
uploads, markers, copies and other date spellings do not count. A landed day is never
reopened, so rows that reach the feed after their day was landed are lost to the raw
layer; :func:`late_rows_lost` counts them.

All joins here are against one row per day, which Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.aggregates import count_rows
from routepulse.functions.parsing import format_day, parse_day, parse_int32, utc_wall_clock
from routepulse.schemas import FEED_TEXT_COLUMNS


RAW_TRAFFIC_PREFIX = "daily_raw/traffic"
BATCH_FILE = "traffic.csv"


def landed_key_pattern(prefix: str = RAW_TRAFFIC_PREFIX, file_name: str = BATCH_FILE) -> str:
    """Regular expression of an exact landed key; group 1 is the folder's date."""
    return rf"^{_escape(prefix)}/date=(\d{{4}}-\d{{2}}-\d{{2}})/{_escape(file_name)}\z"


def _escape(text: str) -> str:
    return text.replace(".", r"\.")


def landed_days(listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """batch_day, size_bytes, last_modified of every exactly landed day in an object listing."""
    pattern = landed_key_pattern(prefix)
    folder_day = F.regexp_extract("object_key", pattern, 1)
    return (
        listing.where(F.col("object_key").rlike(pattern))
        .select(
            folder_day.try_cast("date").alias("batch_day"),
            "size_bytes",
            "last_modified",
        )
        .where(F.col("batch_day").isNotNull())
    )


def with_day(rows: DataFrame) -> DataFrame:
    """Adds ``day``, the row's date text read leniently; NULL when it names no real day."""
    return rows.withColumn("day", parse_day("date"))


def _landed_lookup(listing: DataFrame, prefix: str) -> DataFrame:
    landed = landed_days(listing, prefix).select(
        F.col("batch_day").alias("day"),
        utc_wall_clock("last_modified").alias("landed_at_utc"),
    )
    return landed


def as_raw_text(rows_with_day: DataFrame) -> DataFrame:
    """The ten text columns as landed: ``date`` rewritten as the day's yyyy-MM-dd text."""
    return rows_with_day.select(
        format_day("day").alias("date"), *[c for c in FEED_TEXT_COLUMNS if c != "date"]
    )


def raw_layer_rows(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """Rows the raw folders hold once missing days are landed (with ``day`` and ``fetched_at``).

    A row of an unlanded day is landed now; a row of a landed day is there only when its
    download came no later than the landed object (UTC wall clocks compared).
    """
    dated = with_day(accepted).where(F.col("day").isNotNull())
    joined = dated.join(_landed_lookup(listing, prefix), "day", "left")
    keep = F.col("landed_at_utc").isNull() | (F.col("fetched_at") <= F.col("landed_at_utc"))
    return joined.where(keep).drop("landed_at_utc")


def late_rows(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """Rows of landed days whose download came after the day's object was written."""
    dated = with_day(accepted).where(F.col("day").isNotNull())
    joined = dated.join(_landed_lookup(listing, prefix), "day", "inner")
    return joined.where(F.col("fetched_at") > F.col("landed_at_utc"))


def late_rows_lost(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """Per landed day with late rows: how many, over how many route codes, first arrival."""
    return (
        late_rows(accepted, listing, prefix)
        .groupBy(F.col("day").alias("batch_day"))
        .agg(
            count_rows().alias("late_rows"),
            F.count_distinct("route_code").alias("route_codes"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )


def days_with_late_rows(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """batch_day and feed_rows (all accepted rows of the day) of every landed day with late rows."""
    dated = with_day(accepted).where(F.col("day").isNotNull())
    joined = dated.join(_landed_lookup(listing, prefix), "day", "inner")
    late = F.count_if(F.col("fetched_at") > F.col("landed_at_utc"))
    per_day = joined.groupBy(F.col("day").alias("batch_day")).agg(count_rows().alias("feed_rows"), late.alias("late"))
    return per_day.where("late > 0").drop("late")


def batch_day_rows(accepted: DataFrame, day: Column) -> DataFrame:
    """Accepted rows whose day equals ``day`` (unreadable dates never match)."""
    return with_day(accepted).where(F.col("day") == day)


def batch_status(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """For every calendar day between the first and last feed day: feed rows, landed time
    and the status a landing run would report (already_landed, written or empty).

    Days without rows are filled in between one counted day and the next, so the feed is read
    once; that window runs over one row per calendar day.
    """
    per_day = (
        with_day(accepted)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(count_rows().alias("feed_rows"))
    )
    last = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day")
    filled = per_day.withColumn("last", last).select("*", F.explode(F.sequence("day", "last")).alias("at"))
    span = filled.select(F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("feed_rows")).alias("feed_rows"))
    landed = landed_days(listing, prefix).select(F.col("batch_day").alias("day"), F.col("last_modified").alias("landed_at"))
    counts = span.join(landed, "day", "left")
    feed_rows = F.coalesce(F.col("feed_rows"), F.lit(0).cast("long"))
    status = (
        F.when(F.col("landed_at").isNotNull(), F.lit("already_landed"))
        .when(feed_rows > 0, F.lit("written"))
        .otherwise(F.lit("empty"))
    )
    return counts.select(
        F.col("day").alias("batch_day"), feed_rows.alias("feed_rows"), "landed_at", status.alias("status")
    )


def late_correction_impact(accepted: DataFrame, listing: DataFrame, prefix: str = RAW_TRAFFIC_PREFIX) -> DataFrame:
    """Per landed day and route code with late rows: how the day's duration statistics
    would change if the rows that arrived after landing were included.

    landed_rows and late_rows count rows (NULL durations included); landed_avg and
    corrected_avg are the unrounded means of non-NULL durations without and with the late
    rows; avg_change is their difference. One pass over the dated feed: rows are tagged
    late or landed against the broadcast landed days and aggregated once.
    """
    dated = with_day(accepted).where(F.col("day").isNotNull())
    tagged = dated.join(_landed_lookup(listing, prefix), "day", "inner").withColumn(
        "late", F.col("fetched_at") > F.col("landed_at_utc")
    )
    duration = parse_int32("duration")
    late_d = F.when(F.col("late"), duration)
    kept_d = F.when(~F.col("late"), duration)
    per = tagged.groupBy(F.col("day").alias("batch_day"), "route_code").agg(
        F.count(F.when(~F.col("late"), 1)).alias("landed_rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.sum(kept_d.cast("long")).alias("kept_sum"),
        F.count(kept_d).alias("kept_n"),
        F.sum(late_d.cast("long")).alias("late_sum"),
        F.count(late_d).alias("late_n"),
    )
    landed_avg = F.when(F.col("kept_n") > 0, F.col("kept_sum") / F.col("kept_n"))
    all_n = F.col("kept_n") + F.col("late_n")
    corrected = F.when(
        all_n > 0, (F.coalesce(F.col("kept_sum"), F.lit(0)) + F.coalesce(F.col("late_sum"), F.lit(0))) / all_n
    )
    return per.where(F.col("late_rows") > 0).select(
        "batch_day",
        "route_code",
        "landed_rows",
        "late_rows",
        landed_avg.alias("landed_avg"),
        corrected.alias("corrected_avg"),
        (corrected - landed_avg).alias("avg_change"),
    )
