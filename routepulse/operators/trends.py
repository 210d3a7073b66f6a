"""Travel-time trends per route: daily ranks, rolling means, day-over-day change, peak
hours, weekly profiles, unusual days, reading gaps and missing days.

Windows always run over pre-aggregated rows (one per route and day, or per route, day and
distinct time), so a window partition is bounded by the calendar or the clock, never by
the number of readings of a hot route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.aggregates import count_rows, mean
from routepulse.functions.parsing import hour_of_day
from routepulse.session import cut_lineage


def route_day_stats(typed: DataFrame) -> DataFrame:
    """Per (route_code, date) with non-NULL keys: rows, sum and count of non-NULL durations."""
    return (
        typed.where(F.col("route_code").isNotNull() & F.col("date").isNotNull())
        .groupBy("route_code", "date")
        .agg(
            count_rows().alias("n"),
            F.sum(F.col("duration").cast("long")).alias("dur_sum"),
            F.count("duration").alias("dur_n"),
        )
    )


def route_daily_rank(typed: DataFrame) -> DataFrame:
    """Routes ranked per day by mean duration, slowest first; equal means share a rank."""
    daily = route_day_stats(typed).where(F.col("dur_n") > 0)
    daily = daily.withColumn("avg_duration", F.col("dur_sum") / F.col("dur_n"))
    w = Window.partitionBy("date").orderBy(F.col("avg_duration").desc())
    return daily.select("date", "route_code", "avg_duration", F.rank().over(w).alias("rank"))


def rolling_route_duration(typed: DataFrame, days: int = 7) -> DataFrame:
    """Per route and day with readings: rows and mean duration over that day and the
    ``days - 1`` calendar days before it, each reading weighted once."""
    daily = route_day_stats(typed).withColumn("day_no", F.unix_date("date"))
    w = Window.partitionBy("route_code").orderBy("day_no").rangeBetween(-(days - 1), 0)
    dur_n = F.sum("dur_n").over(w)
    return daily.select(
        "route_code",
        "date",
        F.sum("n").over(w).alias("window_records"),
        F.when(dur_n > 0, F.sum("dur_sum").over(w) / dur_n).alias("rolling_avg_duration"),
    )


def daily_change(typed: DataFrame) -> DataFrame:
    """Day-over-day change of each route's mean duration against its previous day with rows."""
    daily = route_day_stats(typed).withColumn(
        "avg_duration", F.when(F.col("dur_n") > 0, F.col("dur_sum") / F.col("dur_n"))
    )
    w = Window.partitionBy("route_code").orderBy("date")
    prev_avg = F.lag("avg_duration").over(w)
    return daily.select(
        "route_code",
        "date",
        "avg_duration",
        F.lag("date").over(w).alias("prev_date"),
        prev_avg.alias("prev_avg_duration"),
        (F.col("avg_duration") - prev_avg).alias("change"),
    )


def peak_hour(typed: DataFrame) -> DataFrame:
    """Per route, the hour with the highest mean duration (smallest hour on a tie)."""
    hourly = (
        typed.where(F.col("route_code").isNotNull() & F.col("time").isNotNull())
        .groupBy("route_code", hour_of_day("time").alias("hour"))
        .agg(mean("duration").alias("avg"), count_rows().alias("records"))
        .where(F.col("avg").isNotNull())
    )
    best = F.max(F.struct(F.col("avg"), (-F.col("hour")).alias("neg_hour"), F.col("records")))
    return hourly.groupBy("route_code").agg(best.alias("b")).select(
        "route_code",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.avg").alias("peak_avg_duration"),
        F.col("b.records").alias("peak_records"),
    )


def weekday_hour_profile(typed: DataFrame) -> DataFrame:
    """Rows and mean duration per route, ISO weekday (1 = Monday) and hour of day."""
    return (
        typed.where(F.col("route_code").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull())
        .groupBy(
            "route_code",
            (F.weekday("date") + 1).alias("weekday"),
            hour_of_day("time").alias("hour_of_day"),
        )
        .agg(count_rows().alias("readings"), mean("duration").alias("avg_duration"))
    )


def congestion_anomalies(typed: DataFrame, k: float = 2.0) -> DataFrame:
    """Days whose mean duration exceeds the route's mean of daily means by more than ``k``
    population standard deviations."""
    daily = (
        route_day_stats(typed)
        .where(F.col("dur_n") > 0)
        .select("route_code", "date", (F.col("dur_sum") / F.col("dur_n")).alias("daily_mean"))
    )
    w = Window.partitionBy("route_code")
    stats = daily.select(
        "route_code",
        "date",
        "daily_mean",
        F.avg("daily_mean").over(w).alias("route_mean"),
        F.stddev_pop("daily_mean").over(w).alias("route_sd"),
    )
    return stats.where(
        (F.col("route_sd") > 0) & (F.col("daily_mean") > F.col("route_mean") + F.lit(k) * F.col("route_sd"))
    )


def reading_gaps(typed: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive distinct reading times
    of a route within a day. A route-day holds at most 86,400 distinct times."""
    times = (
        typed.where(F.col("route_code").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull())
        .select("route_code", "date", "time")
        .distinct()
    )
    w = Window.partitionBy("route_code", "date").orderBy("time")
    paired = times.select(
        "route_code", "date", F.lag("time").over(w).alias("gap_start"), F.col("time").alias("gap_end")
    )
    gap = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end"))
    return paired.where(F.col("gap_start").isNotNull()).select(
        "route_code", "date", "gap_start", "gap_end", gap.alias("gap_seconds")
    ).where(F.col("gap_seconds") > min_gap_seconds)


def missing_route_days(typed: DataFrame, routes: DataFrame) -> DataFrame:
    """(route, day) pairs within the feed's span on which a labelled route that reports at
    all sent nothing.

    Rows without a route still widen the span, and a route whose dates are all unreadable still
    reports. The feed is read once, for its distinct routes and days; the span is two dates and
    the grid is generated per route.
    """
    present = cut_lineage(typed.select("route_code", F.col("date").alias("day")).distinct())
    lo, hi = present.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return present.limit(0)
    reporting = present.select("route_code").distinct()
    labelled = routes.where(F.col("route_code").isNotNull()).select("route_code").distinct()
    known = labelled.join(reporting, "route_code", "left_semi")
    grid = known.select("route_code", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    return grid.join(present, ["route_code", "day"], "left_anti")



def speed_profile(typed: DataFrame) -> DataFrame:
    """Per route and hour of day: readings with a positive distance and duration, their
    mean speed (distance per unit of duration) and the pooled speed (total distance over
    total duration), which weights long trips more. Speed separates congestion from route
    length, which duration alone mixes."""
    usable = typed.where(
        F.col("route_code").isNotNull()
        & F.col("time").isNotNull()
        & (F.col("duration") > 0)
        & (F.col("distance") > 0)
    )
    speed = F.col("distance").cast("double") / F.col("duration")
    return usable.groupBy("route_code", hour_of_day("time").alias("hour_of_day")).agg(
        count_rows().alias("readings"),
        F.avg(speed).alias("avg_speed"),
        (F.sum(F.col("distance").cast("double")) / F.sum(F.col("duration").cast("long"))).alias("pooled_speed"),
    )
