"""Bronze typing of traffic rows and the quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.functions.parsing import (
    parse_day,
    parse_decimal,
    parse_int32,
    parse_time_of_day,
    strict as strict_parse,
)
from routepulse.schemas import FEED_TEXT_COLUMNS

# Decimal columns and their declared (precision, scale).
DECIMAL_COLUMNS = {
    "distance": (10, 2),
    "temp": (5, 2),
    "realfeel": (5, 2),
    "humidity": (5, 2),
    "aqi": (8, 2),
}


def typed_columns(strict: bool = False) -> dict[str, Column]:
    """Typed expression of every traffic column that the bronze rules convert.

    ``route_code`` and ``rsi_flag`` keep their text. With ``strict`` a bad date or time
    raises instead of becoming NULL, whatever the session's ANSI setting.
    """
    date = parse_day("date")
    time = parse_time_of_day("time")
    if strict:
        date = strict_parse(date, "date", "date")
        time = strict_parse(time, "time", "time")
    cols = {"date": date, "time": time, "duration": parse_int32("duration")}
    for name, (p, s) in DECIMAL_COLUMNS.items():
        cols[name] = parse_decimal(name, p, s)
    return cols


def type_traffic(df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the text traffic columns of ``df`` by their typed values, in place.

    Every row is kept; unreadable fields become NULL. Other columns (such as
    ``fetch_id`` or ``fetched_at``) pass through untouched.
    """
    return df.withColumns(typed_columns(strict))


def bronze_traffic(df: DataFrame, strict: bool = False) -> DataFrame:
    """The ten bronze traffic columns in declared order."""
    return type_traffic(df.select(*FEED_TEXT_COLUMNS), strict)


def quarantine_reasons(df: DataFrame) -> Column:
    """Sorted list of the reasons a text row cannot be used; empty when it can.

    'date' and 'time' when NULL or unreadable; 'duration' and 'distance' only when present
    but unreadable. Route code and weather fields never disqualify a row.
    """
    checks = [
        ("date", parse_day("date").isNull()),
        ("distance", F.col("distance").isNotNull() & parse_decimal("distance", 10, 2).isNull()),
        ("duration", F.col("duration").isNotNull() & parse_int32("duration").isNull()),
        ("time", parse_time_of_day("time").isNull()),
    ]
    # Listed in alphabetical order already, so the filtered array stays sorted.
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reasons`` array) of a text feed."""
    tagged = df.withColumn("reasons", quarantine_reasons(df))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return good, bad
