"""Congestion within a day and how reliable travel times are, judged by what is usual on a route.

Usual values are order statistics over counts of distinct durations, so a window holds no more
rows than a route has durations, however many readings it sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.parsing import hour_of_day


def _reached(group: list[str], percent: int) -> Column:
    """Whether at least ``percent`` of a group's readings have no more than the row's duration."""
    so_far = F.sum("n").over(Window.partitionBy(*group).orderBy("duration"))
    return 100 * so_far >= percent * F.sum("n").over(Window.partitionBy(*group))


def percentile(counts: DataFrame, group: list[str], percent: int, name: str) -> DataFrame:
    """The smallest duration that at least ``percent`` of a group's readings don't exceed, from (duration, n)."""
    return counts.withColumn("reached", _reached(group, percent)).where("reached").groupBy(*group).agg(F.min("duration").alias(name))


def usual_durations(readings: DataFrame) -> DataFrame:
    """Median duration of each route in each hour of day; of an even number, the mean of the middle two."""
    group = ["route_code", "hour_of_day"]
    counts = readings.groupBy(*group, "duration").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*group).orderBy("duration"))
    ranked = counts.select(*group, "duration", so_far.alias("so_far"), F.sum("n").over(Window.partitionBy(*group)).alias("all"))
    middle = [F.min(F.when(2 * F.col("so_far") >= F.col("all") + more, F.col("duration"))) for more in (0, 1)]
    return ranked.groupBy(*group).agg(((middle[0].cast("double") + middle[1]) / 2).alias("usual"))


def congestion_episodes(
    typed: DataFrame, factor: float = 1.25, min_readings: int = 2, max_gap: int = 3600
) -> DataFrame:
    """Runs of successive slow readings of a route within a day.

    A reading is slow when it takes more than ``factor`` times what is usual for the route in that
    hour; readings of the same moment count as one, the slowest. A run ends at a reading that isn't slow or
    after more than ``max_gap`` seconds without one. Returns route_code, date, episode_start, episode_end,
    readings and max_duration of the runs of at least ``min_readings``. Readings without a route,
    day, time or duration are left out.
    """
    readings = typed.select("route_code", "date", "time", hour_of_day("time").alias("hour_of_day"), "duration").dropna()
    moments = readings.groupBy("route_code", "date", "time", "hour_of_day").agg(F.max("duration").alias("duration"))
    judged = moments.join(usual_durations(readings), ["route_code", "hour_of_day"])
    judged = judged.withColumn("slow", F.col("duration") > factor * F.col("usual"))

    day = Window.partitionBy("route_code", "date").orderBy("time")  # at most one row for each second
    near = F.timestamp_diff("SECOND", F.lag("time").over(day), F.col("time")) <= max_gap
    goes_on = F.coalesce(F.lag("slow").over(day) & near, F.lit(False))
    runs = judged.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(day)).where("slow")
    episodes = runs.groupBy("route_code", "date", "run").agg(
        F.min("time").alias("episode_start"), F.max("time").alias("episode_end"), F.count("*").alias("readings"), F.max("duration").alias("max_duration")
    )
    return episodes.where(F.col("readings") >= min_readings).drop("run")


def travel_time_reliability(typed: DataFrame) -> DataFrame:
    """Travel time index and planning time index of each route in each hour of day.

    Free flow is what 15 % of a route's readings don't exceed, and a bad day what 95 % of an hour's
    don't. Returns route_code, hour_of_day, readings, free_flow, p95_duration, and the hour's mean
    and bad day divided by free flow (null if that is 0 or less).
    """
    readings = typed.select("route_code", hour_of_day("time").alias("hour_of_day"), "duration").dropna()
    hour = ["route_code", "hour_of_day"]
    counts = readings.groupBy(*hour, "duration").agg(F.count("*").alias("n"))
    free = percentile(counts.groupBy("route_code", "duration").agg(F.sum("n").alias("n")), ["route_code"], 15, "free_flow")
    means = counts.groupBy(*hour).agg(
        F.sum("n").alias("readings"), (F.sum(F.col("duration").cast("long") * F.col("n")) / F.sum("n")).alias("mean")
    )
    joined = means.join(percentile(counts, hour, 95, "p95_duration"), hour).join(free, "route_code")
    flowing = F.when(F.col("free_flow") > 0, F.col("free_flow"))
    return joined.select(
        *hour, "readings", "free_flow", "p95_duration",
        (F.col("mean") / flowing).alias("travel_time_index"), (F.col("p95_duration") / flowing).alias("planning_time_index"),
    )
