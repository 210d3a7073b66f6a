"""Jobs without an exact SQL statement: approximate sketches checked against exact answers
within their stated error, the iterated trimmed mean against a brute-force loop, and the
models on held-out days."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from routepulse.jobs import analytics
from routepulse.operators.trends import missing_route_days
from tests.compare import duck
from routepulse.jobs.common import TYPED_CTE

ROUTE_DURATIONS_SQL = (
    "WITH "
    + TYPED_CTE
    + "\nSELECT route_code, duration FROM typed WHERE route_code IS NOT NULL AND duration IS NOT NULL"
)


def _durations(base):
    df = duck(base).execute(ROUTE_DURATIONS_SQL).df()
    return {code: np.sort(g["duration"].to_numpy(dtype=np.int64)) for code, g in df.groupby("route_code")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    values = _durations(base)
    got = {r.route_code: r for r in analytics.duration_percentiles_approx(spark, base).collect()}
    assert set(got) == set(values)
    for code, v in values.items():
        n = len(v)
        assert got[code].readings == n
        for q, answer in ((0.5, got[code].p50_duration), (0.9, got[code].p90_duration), (0.99, got[code].p99_duration)):
            r = math.ceil(q * n)
            below = int(np.searchsorted(v, answer, side="left"))
            at_most = int(np.searchsorted(v, answer, side="right"))
            assert answer in v
            assert below <= r + 0.01 * n and at_most >= r - 0.01 * n, (code, q, answer)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_routes_within_relative_error(spark, request, which):
    base = request.getfixturevalue(which)
    exact = dict(
        duck(base)
        .execute("WITH " + TYPED_CTE + "\nSELECT date, count(DISTINCT route_code) FROM typed WHERE date IS NOT NULL GROUP BY date")
        .fetchall()
    )
    got = {r.date: r.routes_approx for r in analytics.approx_distinct_routes_per_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, e in exact.items():
        assert abs(got[day] - e) <= max(1, 0.05 * e), (day, got[day], e)


def _trimmed(v: np.ndarray, z: float = 3.0):
    kept = v.astype(float)
    rounds = 1
    while True:
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= z * s
        if keep.all():
            return m, s, len(kept), len(v) - len(kept), rounds
        kept = kept[keep]
        rounds += 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trimmed_mean_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    values = _durations(base)
    got = {r.route_code: r for r in analytics.duration_trimmed_mean_iterative(spark, base).collect()}
    assert set(got) == set(values)
    for code, v in values.items():
        m, s, kept, removed, rounds = _trimmed(v)
        g = got[code]
        assert (g.kept, g.removed, g.rounds) == (kept, removed, rounds), code
        assert g.trimmed_mean == pytest.approx(m, rel=1e-9)
        assert g.trimmed_sd == pytest.approx(s, rel=1e-6, abs=1e-9)


def test_correlation_of_constant_and_of_two_readings(spark):
    from routepulse.operators.distribution import temperature_correlation

    rows = [("flat", 20.0, 5), ("flat", 20.0, 9), ("pair", 0.1, 7), ("pair", 0.3, 8), ("one", 1.0, 1)]  # made up
    got = temperature_correlation(spark.createDataFrame(rows, "route_code string, temp double, duration int"))
    assert {r.route_code: r.correlation for r in got.collect()} == {"flat": None, "pair": 1.0, "one": None}


def test_missing_days_count_unreadable_dates_and_rows_without_a_route(spark):
    rows = [("R1", dt.date(2025, 1, 1)), ("R2", None), (None, dt.date(2025, 1, 2))]
    typed = spark.createDataFrame(rows, "route_code string, date date")
    routes = spark.createDataFrame([("R1",), ("R2",), ("R2",), ("R3",)], "route_code string")
    found = sorted((r.route_code, r.day.day) for r in missing_route_days(typed, routes).collect())
    assert found == [("R1", 2), ("R2", 1), ("R2", 2)]
