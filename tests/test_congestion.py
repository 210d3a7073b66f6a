"""Congestion episodes and reliability, worked by hand."""

import datetime as dt

from routepulse.operators.congestion import congestion_episodes, travel_time_reliability

SCHEMA = "route_code string, date date, time timestamp_ntz, duration int"
DAY = dt.date(2024, 3, 1)


def at(text):
    return dt.datetime.fromisoformat(f"1970-01-01 {text}")


def test_episodes_end_at_a_usual_reading_and_after_a_long_gap(spark):
    usual = [("A", dt.date(2024, 2, 1), at(f"{h:02}:00:00"), 100) for h in range(24) for _ in range(9)]
    slow = ["08:00:00", "08:00:00", "09:00:00", "10:00:01", "10:10:00", "12:00:00", "13:10:00"]
    rows = [("A", DAY, at(t), 130 + i) for i, t in enumerate(slow)]
    rows += [("A", DAY, at("10:20:00"), 125), ("A", DAY, at("10:30:00"), 200), ("A", DAY, None, 900), (None, DAY, at("10:40:00"), 900)]
    found = congestion_episodes(spark.createDataFrame(usual + rows, SCHEMA)).collect()
    assert sorted((r.episode_start, r.episode_end, r.readings, r.max_duration) for r in found) == [
        (at("08:00:00"), at("09:00:00"), 2, 132),  # a gap of exactly an hour goes on, and a moment counts once
        (at("10:00:01"), at("10:10:00"), 2, 134),  # 125 is not above 1.25 times 100
    ]


def test_indexes_don_t_depend_on_the_unit(spark):
    rows = [("A", DAY, at(f"{h:02}:00:00"), 10 + d * h) for h in (7, 8) for d in range(20)] + [("B", None, at("07:00:00"), 0)]
    once, thrice = (
        {(r.route_code, r.hour_of_day): (r.travel_time_index, r.planning_time_index) for r in travel_time_reliability(df).collect()}
        for df in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(*r[:3], 3 * r[3]) for r in rows], SCHEMA))
    )
    assert once == thrice and once["B", 7] == (None, None)
    assert once["A", 7] == ((10 + 7 * 9.5) / 26, (10 + 7 * 18) / 26)
