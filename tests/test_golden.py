"""The hand-worked golden feed, landed on two days and carried through every layer."""

from __future__ import annotations

import datetime as dt

from routepulse.jobs import gold
from tests.feeds import GOLDEN_FEED, GOLDEN_ROUTES, rows, write_tables

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)

EXPECTED_DAILY = [
    (D1, "A", "North Gate, Ring Road", 3, 35.0, 30, 40, 10.003333),
    (D1, "B", "Lake Side", 2, 12.0, 12, 12, 5.25),
    (D1, "Z", None, 1, 7.0, 7, 7, 2.0),
    (D2, "A", "North Gate, Ring Road", 1, 80.0, 80, 80, 10.5),
    (D2, None, None, 1, 5.0, 5, 5, 1.0),
]

EXPECTED_HOURLY = [
    ("A", "North Gate, Ring Road", 8, 3, 50.0, 30, 80),
    ("A", "North Gate, Ring Road", 9, 1, None, None, None),
    ("B", "Lake Side", 23, 2, 12.0, 12, 12),
    ("Z", None, 0, 1, 7.0, 7, 7),
    (None, None, 8, 1, 5.0, 5, 5),
]


def _routes_csv(spark, folder):
    path = f"{folder}/routes"
    spark.createDataFrame(GOLDEN_ROUTES, "route_code string, label_full string, label_short string, map_link string, accuweather_station string") \
        .coalesce(1).write.option("header", "true").option("escape", '"').csv(path)
    return path


def test_golden_summaries_over_whole_feed_keep_unreadable_dates(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "tables"), GOLDEN_FEED, GOLDEN_ROUTES)
    daily = rows(gold.gold_daily_route_summary(spark, base))
    # The row dated 'not-a-date' has no day, so it forms the NULL-date group.
    assert (None, "A", "North Gate, Ring Road", 1, 99.0, 99, 99, 9.99) in daily
    assert len(daily) == 6
