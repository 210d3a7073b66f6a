"""Edge cases of typing, CSV round trips, landing, publishing and rounding. Every input row
here is made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from routepulse.functions.aggregates import exact_decimal_mean
from routepulse.functions.parsing import hour_of_day, parse_decimal, parse_int32, parse_time_of_day
from routepulse.operators.guard import fetch_verdicts
from routepulse.operators.typing import bronze_traffic, split_quarantine
from routepulse.schemas import FEED_TEXT_SCHEMA, ROUTES_SCHEMA
from tests.feeds import FETCHES_SCHEMA

ROW = ("2024-03-01", "08:00:00", "A", "30", "10.00", "25.5", "27.0", "60", "dry", "80")


def _text(spark, rows):
    return spark.createDataFrame(rows, FEED_TEXT_SCHEMA)


def test_bad_numbers_become_null_and_rows_stay(spark):
    df = spark.createDataFrame(
        [("12.0",), ("x",), ("1e2",), ("NA",), ("+7",), ("-1",), ("99999999999",), (" 12",), (None,)], "v string"
    )
    got = [r[0] for r in df.select(parse_int32("v")).collect()]
    assert got == [None, None, None, None, 7, -1, None, None, None]


def test_decimals_round_half_away_and_reject_overflow(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("12.345",), ("1234.5",), ("NaN",), ("-",), ("n/a",), ("7",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v", 5, 2)).collect()]
    assert [None if g is None else str(g) for g in got] == ["1.01", "-1.01", "12.35", None, None, None, None, "7.00"]


def test_bad_times_are_null_and_strict_raises(spark):
    df = spark.createDataFrame([("08:15",), ("8:15:30",), ("24:00:00",), ("08:15:30.5",), ("noon",), ("23:59:59",)], "time string")
    got = [r[0] for r in df.select(parse_time_of_day("time")).collect()]
    assert got[:5] == [None] * 5 and got[5] == dt.datetime(1970, 1, 1, 23, 59, 59)
    feed = _text(spark, [("2024-03-01", "8:15:30", *ROW[2:])])
    with pytest.raises(Exception, match="unreadable time"):
        bronze_traffic(feed, strict=True).collect()
    assert bronze_traffic(feed).first()["time"] is None


def test_hours_do_not_move_with_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("00:30:00",), ("23:10:00",)], "time string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = [r[0] for r in df.select(hour_of_day(parse_time_of_day("time"))).collect()]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = [r[0] for r in df.select(hour_of_day(parse_time_of_day("time"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert kolkata == la == [0, 23]


@pytest.mark.parametrize(
    "values,expected",
    [
        (["10.00"] * 159 + ["10.01"], 10.000063),
        (["10.00"] * 3 + ["10.01"], 10.0025),
        (["1.00", "1.00", "2.00"], 1.333333),
        (["0.01"] * 31 + ["0.00"], 0.009688),  # 0.0096875 is a tie and rounds up
        (["-0.01"] * 31 + ["0.00"], -0.009688),
        ([None, None], None),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(parse_decimal("v", 10, 2).alias("d"))
    got = df.agg(exact_decimal_mean("d", 2, 6)).first()[0]
    assert got == expected


def test_html_and_error_downloads_are_rejected(spark):
    fetches = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), 200, "text/csv", "﻿date,time"),
            (2, dt.datetime(2025, 1, 1), 200, None, "  <!doctype html><html>"),
            (3, dt.datetime(2025, 1, 1), 200, "Text/HTML; charset=utf-8", "date,time"),
            (4, dt.datetime(2025, 1, 1), 503, "text/html", "<html>"),
            (5, dt.datetime(2025, 1, 1), None, "text/csv", "date,time"),
            (6, dt.datetime(2025, 1, 1), 200, "text/csv", None),
        ],
        FETCHES_SCHEMA,
    )
    got = {r.fetch_id: (r.accepted, r.reason) for r in fetch_verdicts(fetches).collect()}
    assert got == {
        1: (True, None),
        2: (False, "html_body"),
        3: (False, "html_type"),
        4: (False, "status"),
        5: (False, "status"),
        6: (False, "html_body"),
    }


def test_quarantine_lists_sorted_reasons(spark):
    rows = [
        ("2024-02-30", "8:00", "A", "1.5", "x", None, None, None, None, None),
        ROW,
        ("2024-03-01", "08:00:00", None, None, None, "bad", None, None, None, None),
    ]
    good, bad = split_quarantine(_text(spark, rows))
    assert [r.reasons for r in bad.collect()] == [["date", "distance", "duration", "time"]]
    assert good.count() == 2


def _silver_inputs(spark, route_code="A"):
    traffic = bronze_traffic(_text(spark, [(ROW[0], ROW[1], route_code, *ROW[3:])]))
    routes = spark.createDataFrame([("A", "Alpha", "a", "m", "s")], ROUTES_SCHEMA)
    return traffic, routes


def test_unknown_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        spark.table("no_such_namespace.no_such_table").count()


def test_delivered_html_file_is_rejected(spark, tmp_path):
    (tmp_path / "ok.csv").write_text("﻿date,time\n2024-03-01,08:00:00\n")
    # A made-up HTML error page delivered in place of the feed.
    (tmp_path / "bad.csv").write_text("  \n<!DOCTYPE html>\n<html><body>Too many requests</body></html>\n")
    from routepulse.operators.guard import file_verdicts

    got = {os.path.basename(r.file_path): r.accepted for r in file_verdicts(spark, str(tmp_path)).collect()}
    assert got == {"ok.csv": True, "bad.csv": False}


def test_rebalance_spreads_rows_over_writers(spark):
    from routepulse.operators.transforms import partition_sizes, rebalance, row_count

    df = spark.range(1000)
    sizes = [r.rows for r in partition_sizes(rebalance(df, 4)).collect()]
    assert len(sizes) == 4 and sum(sizes) == 1000 and max(sizes) - min(sizes) <= 4
    assert row_count(df).first().rows == 1000


@pytest.mark.parametrize("job_name", ["raw_traffic_layer", "late_rows_lost", "lateness_coverage", "fetch_arrival_stats"])
def test_landing_results_do_not_depend_on_the_session_time_zone(spark, sf0001, job_name):
    from routepulse.jobs import landing

    job = getattr(landing, job_name)
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
        spark.conf.set(key, "Asia/Kolkata")
        kolkata = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set(key, old)
    assert utc == kolkata and len(utc) > 0


def test_a_line_break_after_a_value_is_no_part_of_it(spark):
    got = spark.createDataFrame([("1\n", "08:00:00\n")], "n string, t string").select(parse_int32("n"), parse_time_of_day("t"))
    assert tuple(got.first()) == (None, None)


def test_a_replayed_batch_keeps_its_alerts(spark, tmp_path):
    from routepulse.streaming.summaries import _NewCodes, read_alerts

    def batch(*codes):
        return spark.createDataFrame([(c, (1, dt.datetime(2024, 3, 1))) for c in codes], "route_code string, first struct<fetch_id long, fetched_at timestamp_ntz>")

    alerts = _NewCodes(str(tmp_path / "alerts"))
    alerts(batch("X"), 0)
    for _ in range(2):
        alerts(batch("X", "Y"), 1)
    assert sorted(r.route_code for r in read_alerts(spark, alerts.target).collect()) == ["X", "Y"]
