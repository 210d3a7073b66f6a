"""Distribution of travel times per route: exact and approximate percentiles, distinct
counts, a robust iterated mean, correlation with temperature and the slowest readings.

Order statistics are computed from per-(route, duration) counts. Durations are whole
numbers, so a route with any number of readings collapses to its distinct values before
the shuffle; windows then run over those counts, never over a hot route's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routepulse.functions.aggregates import count_rows
from routepulse.session import cut_lineage


def route_durations(typed: DataFrame) -> DataFrame:
    """Readings with a non-NULL route code and duration."""
    return typed.where(F.col("route_code").isNotNull() & F.col("duration").isNotNull())


def duration_counts(typed: DataFrame) -> DataFrame:
    """(route_code, duration, cnt): how often each duration occurs per route."""
    return route_durations(typed).groupBy("route_code", "duration").agg(count_rows().alias("cnt"))


def exact_median(typed: DataFrame) -> DataFrame:
    """Exact median duration per route (mean of the two middle values for an even count)."""
    counts = duration_counts(typed)
    w_cum = Window.partitionBy("route_code").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("route_code")
    ranked = counts.select(
        "route_code",
        "duration",
        F.sum("cnt").over(w_cum).alias("cum"),
        F.sum("cnt").over(w_all).alias("n"),
    )
    lower_rank = F.floor((F.col("n") + 1) / 2)
    upper_rank = F.floor(F.col("n") / 2) + 1
    return ranked.groupBy("route_code").agg(
        F.first("n").alias("durations"),
        (
            (F.min(F.when(F.col("cum") >= lower_rank, F.col("duration"))).cast("double")
             + F.min(F.when(F.col("cum") >= upper_rank, F.col("duration"))).cast("double"))
            / 2
        ).alias("median_duration"),
    )


def approx_percentiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile duration per route.

    A mergeable quantile sketch is built per map task and merged after the shuffle; its
    rank error is at most 1/``accuracy`` of the route's readings.
    """
    p = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        route_durations(typed)
        .groupBy("route_code")
        .agg(count_rows().alias("readings"), p.alias("p"))
        .select(
            "route_code",
            "readings",
            F.col("p")[0].alias("p50_duration"),
            F.col("p")[1].alias("p90_duration"),
            F.col("p")[2].alias("p99_duration"),
        )
    )


def approx_distinct_routes_per_day(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and the approximate number of distinct route codes per day (HyperLogLog++
    sketches, merged after the shuffle; ``rsd`` is the relative standard deviation)."""
    return (
        typed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(count_rows().alias("readings"), F.approx_count_distinct("route_code", rsd).alias("routes_approx"))
    )


def _moments(values: DataFrame) -> DataFrame:
    """Per route over the alive (duration, cnt) rows: kept count, mean and population
    standard deviation, the deviation taken around the mean in a second pass."""
    alive = values.where("alive")
    first = alive.groupBy("route_code").agg(
        F.sum("cnt").alias("kept"), (F.sum(F.col("duration") * F.col("cnt")) / F.sum("cnt")).alias("m")
    )
    spread = alive.join(first, "route_code").groupBy("route_code").agg(
        F.first("kept").alias("kept"),
        F.first("m").alias("m"),
        F.sqrt(F.sum(F.col("cnt") * F.pow(F.col("duration") - F.col("m"), 2)) / F.first("kept")).alias("s"),
    )
    return spread


def trimmed_mean(typed: DataFrame, z: float = 3.0) -> DataFrame:
    """Per route, repeatedly drop values more than ``z`` population standard deviations from
    the mean of the kept values, until a round drops nothing.

    Each round is a distributed pass over (route, duration, count, alive) rows, whose size
    is the number of distinct durations per route. Both that table and the one-row-per-route
    state are checkpointed each round so the plan does not grow with the round count.
    """
    values = cut_lineage(
        duration_counts(typed).select(
            "route_code", F.col("duration").cast("double").alias("duration"), "cnt", F.lit(True).alias("alive")
        )
    )
    state = cut_lineage(_moments(values).withColumn("rounds", F.lit(1)))
    while True:  # every round removes a value, so the rounds end
        bounds = state.select("route_code", "m", "s")
        tagged = values.join(bounds, "route_code")
        out = F.col("alive") & (F.abs(F.col("duration") - F.col("m")) > F.lit(z) * F.col("s"))
        changed = tagged.where(out).select("route_code").distinct()
        if changed.isEmpty():
            break
        values = cut_lineage(tagged.select("route_code", "duration", "cnt", (F.col("alive") & ~out).alias("alive")))
        moved = _moments(values.join(changed, "route_code", "left_semi")).select(
            "route_code",
            F.col("m").alias("m2"),
            F.col("s").alias("s2"),
            F.col("kept").alias("kept2"),
            F.lit(1).alias("stepped"),
        )
        state = cut_lineage(
            state.join(moved, "route_code", "left").select(
                "route_code",
                F.coalesce("kept2", "kept").alias("kept"),
                F.coalesce("m2", "m").alias("m"),
                F.coalesce("s2", "s").alias("s"),
                (F.col("rounds") + F.coalesce("stepped", F.lit(0))).alias("rounds"),
            )
        )
    totals = values.groupBy("route_code").agg(F.sum("cnt").alias("total"))
    return state.join(totals, "route_code").select(
        "route_code",
        F.col("m").alias("trimmed_mean"),
        F.col("s").alias("trimmed_sd"),
        F.col("kept").cast("long").alias("kept"),
        (F.col("total") - F.col("kept")).cast("long").alias("removed"),
        F.col("rounds").cast("int").alias("rounds"),
    )


def temperature_correlation(typed: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and duration per route over rows having both; NULL
    with fewer than two rows or when either value never changes."""
    pairs = typed.where(
        F.col("route_code").isNotNull() & F.col("temp").isNotNull() & F.col("duration").isNotNull()
    ).select("route_code", F.col("temp").cast("double").alias("t"), F.col("duration").cast("double").alias("d"))
    agg = pairs.groupBy("route_code").agg(
        count_rows().alias("pairs"),
        F.covar_pop("t", "d").alias("cov"),
        F.var_pop("t").alias("vt"),
        F.var_pop("d").alias("vd"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("vt") > 0) & (F.col("vd") > 0)
    r = F.col("cov") / (F.sqrt("vt") * F.sqrt("vd"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))  # rounding can pass 1 by a little
    return agg.select("route_code", "pairs", F.when(ok, bounded).alias("correlation"))


def top_slowest(typed: DataFrame, k: int = 10) -> DataFrame:
    """Readings ranked within their route by duration, longest first, keeping every reading
    whose rank (1 + readings strictly longer) is at most ``k``, so ties at the cut stay."""
    counts = duration_counts(typed)
    w = Window.partitionBy("route_code").orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "route_code", "duration", (F.coalesce(F.sum("cnt").over(w), F.lit(0)) + 1).alias("rank")
    ).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
    # The cut-offs are an aggregate of the feed: adaptive execution measures them at run
    # time and broadcasts them (at most k values per route), so no extra pass proves it.
    return route_durations(typed).join(ranks, ["route_code", "duration"]).select(
        "route_code", "date", "time", "duration", "rank"
    )
