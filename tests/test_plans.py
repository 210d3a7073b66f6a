"""Physical plans: dimensions broadcast, columns pruned at the scan, filters pushed down,
no Python evaluation in the hot path, and one exchange per summary."""

from __future__ import annotations

import pytest

from routepulse.jobs import analytics, gold, landing, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        gold.gold_daily_route_summary,
        gold.gold_hourly_traffic_summary,
        analytics.route_daily_rank,
        quality.unknown_route_codes,
        landing.raw_traffic_layer,
    ],
)
def test_no_python_and_broadcast_dimensions(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    df = gold.gold_hourly_traffic_summary(spark, sf0001)
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "feed_rows.parquet" in line][0]
    for unused in ("temp", "realfeel", "humidity", "rsi_flag", "aqi", "distance", "date"):
        assert f"{unused}:" not in scan.split("ReadSchema")[1], unused


def test_daily_summary_shuffles_once(spark, sf0001):
    plan = plan_of(gold.gold_daily_route_summary(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_landed_listing_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(landing.landed_days(spark, sf0001))
    assert "PushedFilters" in plan and "object_key" in plan


@pytest.mark.parametrize("job", [analytics.top_slowest_readings, quality.unused_routes])
def test_feed_aggregates_are_broadcast_once_measured(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    final = plan_of(df)
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final
    assert "BatchEvalPython" not in final and "ArrowEvalPython" not in final
