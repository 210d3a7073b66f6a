"""The bronze typing rules against an independent pure-Python statement of the same rules,
on generated field texts: well-formed values, near misses and junk."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from routepulse.functions.parsing import parse_day, parse_decimal, parse_int32, parse_time_of_day

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=12)
SIGN = st.sampled_from(["", "+", "-"])
JUNK = st.text(alphabet="0123456789+-.eE :/aNx ", max_size=10)


def numbers():
    plain = st.builds(lambda s, a, b: f"{s}{a}" + (f".{b}" if b else ""), SIGN, DIGITS, st.one_of(st.just(""), DIGITS))
    return st.one_of(plain, JUNK, st.sampled_from(["NaN", "-", "n/a", "1e2", "12.", ".5", " 12", "12 "]))


def days():
    parts = st.builds(
        lambda y, m, d: f"{y}-{m}-{d}",
        st.integers(1, 10999).map(lambda y: f"{y:04d}" if y < 10000 else str(y)),
        st.integers(0, 13).map(lambda m: str(m) if m % 2 else f"{m:02d}"),
        st.integers(0, 32).map(lambda d: str(d) if d % 3 else f"{d:02d}"),
    )
    return st.one_of(parts, JUNK, st.sampled_from(["31/01/2025", "2025-1-9", "2025-02-29", "2024-02-29", "NA"]))


def times():
    hms = st.builds(
        lambda h, m, s, f: f"{h}:{m}:{s}",
        st.integers(0, 25).map(lambda h: f"{h:02d}" if h % 4 else str(h)),
        st.integers(0, 61).map(lambda m: f"{m:02d}"),
        st.integers(0, 61).map(lambda s: f"{s:02d}"),
        st.none(),
    )
    return st.one_of(hms, JUNK, st.sampled_from(["08:15", "08:15:30.5", "noon", "24:00:00"]))


def expect_int(text: str):
    if not re.fullmatch(r"[+-]?\d+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def expect_decimal(text: str, precision: int, scale: int):
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text):
        return None
    try:
        v = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def expect_day(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def expect_time(text: str):
    m = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d):([0-5]\d)", text)
    if not m:
        return None
    return dt.datetime(1970, 1, 1, int(m.group(1)), int(m.group(2)), int(m.group(3)))


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(numbers(), min_size=1, max_size=60))
def test_numbers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parse_int32("v"), parse_decimal("v", 10, 2), parse_decimal("v", 5, 2)).collect()
    for text, row in zip(texts, got):
        assert row[0] == expect_int(text), text
        assert row[1] == expect_decimal(text, 10, 2), text
        assert row[2] == expect_decimal(text, 5, 2), text


@SETTINGS
@given(st.lists(days(), min_size=1, max_size=60))
def test_days_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_day("v")).collect()]
    assert got == [expect_day(t) for t in texts]


@SETTINGS
@given(st.lists(times(), min_size=1, max_size=60))
def test_times_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_time_of_day("v")).collect()]
    assert got == [expect_time(t) for t in texts]
