"""How readings arrive: download reliability, per-download arrival counts, delay
distribution and the cost of a lateness bound for day-closing landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.aggregates import count_rows
from routepulse.functions.parsing import day_start, parse_day, parse_time_of_day
from routepulse.operators.guard import fetch_verdicts


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _micros_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def fetch_reliability_daily(fetches: DataFrame) -> DataFrame:
    """Per calendar day of download: downloads, accepted ones and rejections by reason."""
    v = fetch_verdicts(fetches)

    def reason_count(r: str):
        return F.count(F.when(F.col("reason") == r, 1))

    return v.groupBy(F.to_date("fetched_at").alias("day")).agg(
        count_rows().alias("fetches"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        reason_count("status").alias("status_errors"),
        reason_count("html_type").alias("html_type"),
        reason_count("html_body").alias("html_body"),
    )


def fetch_arrival_stats(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per accepted download (also those that carried nothing): rows it delivered first,
    how many were for days at least two days past, and the day range among them."""
    ok = fetch_verdicts(fetches).where("accepted").select("fetch_id", "fetched_at")
    per_fetch = (
        rows.join(ok, "fetch_id")
        .withColumn("day", parse_day("date"))
        .groupBy("fetch_id")
        .agg(
            count_rows().alias("new_rows"),
            F.count(F.when(F.col("day") <= F.date_sub(F.to_date("fetched_at"), 2), 1)).alias("late_rows"),
            F.min("day").alias("earliest_day"),
            F.max("day").alias("latest_day"),
        )
    )
    zero = F.lit(0).cast("long")
    return ok.join(per_fetch, "fetch_id", "left").select(
        "fetch_id",
        "fetched_at",
        F.coalesce("new_rows", zero).alias("new_rows"),
        F.coalesce("late_rows", zero).alias("late_rows"),
        "earliest_day",
        "latest_day",
    )


def reading_instant(date_col: str = "date", time_col: str = "time"):
    """Day plus time of day of a text reading, as TIMESTAMP_NTZ; NULL when either is unreadable."""
    seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), parse_time_of_day(time_col)
    )
    return F.timestamp_add("SECOND", seconds, day_start(parse_day(date_col)))


def arrival_delay_histogram(accepted: DataFrame) -> DataFrame:
    """Rows per whole hour of delay between a reading and its download, with the
    cumulative share of rows up to each delay. The histogram is one row per distinct
    hour, so the running share is a window over a handful of rows."""
    instant = reading_instant()
    delay = F.floor(_micros_between(instant, F.col("fetched_at")) / F.lit(float(MICROS_PER_HOUR)))
    hist = (
        accepted.select(delay.cast("long").alias("delay_hours"))
        .where(F.col("delay_hours").isNotNull())
        .groupBy("delay_hours")
        .agg(count_rows().alias("rows"))
    )
    running = Window.orderBy("delay_hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return hist.select(
        "delay_hours",
        "rows",
        (F.sum("rows").over(running) / F.sum("rows").over(total)).alias("cumulative_share"),
    )


LATENESS_DAYS = (0, 1, 2, 3, 7)


def lateness_coverage(accepted: DataFrame, bounds: tuple[int, ...] = LATENESS_DAYS) -> DataFrame:
    """For each lateness bound L (days): rows a day-closing landing keeps (download before
    day end + L), rows it drops, and days with at least one drop.

    One pass: rows are counted per day for every bound at once, then the per-day counts
    (one small row per day) are unpivoted and summed.
    """
    day = parse_day("date")
    after_close = _micros_between(F.timestamp_add("DAY", F.lit(1), day_start(day)), F.col("fetched_at"))
    dated = accepted.select(day.alias("day"), after_close.alias("after_close")).where(F.col("day").isNotNull())
    per_day = dated.groupBy("day").agg(
        count_rows().alias("n"),
        *[F.count(F.when(F.col("after_close") >= F.lit(b * MICROS_PER_DAY), 1)).alias(f"d{b}") for b in bounds],
    )
    stacked = per_day.select(
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("lateness_days"), F.col(f"d{b}").alias("dropped")) for b in bounds])
        ).alias("s"),
    ).select("n", "s.lateness_days", "s.dropped")
    return stacked.groupBy("lateness_days").agg(
        (F.sum("n") - F.sum("dropped")).alias("kept_rows"),
        F.sum("dropped").alias("dropped_rows"),
        F.count(F.when(F.col("dropped") > 0, 1)).alias("days_with_drops"),
    )
