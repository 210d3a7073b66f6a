"""Column expressions that type the feed's text fields (the "bronze rules").

Every function returns a Spark ``Column`` built from built-in expressions, so typing
stays inside whole-stage code generation. A field that does not match its rule becomes
NULL; nothing is trimmed or repaired. The regular expressions are anchored, so text with
surrounding white space does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day: four-digit year, one- or two-digit month and day, '-' separators.
DAY_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# A time of day: two-digit hour 00-23, minute 00-59, second 00-59.
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# A plain decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """DATE of a 'yyyy-M-d' text naming a real calendar day, else NULL.

    '2025-1-9' and '2025-01-09' give the same day; '2025-02-30', '31/01/2025' and
    'not-a-date' give NULL.
    """
    c = _col(c)
    # Spark's own string-to-date cast reads [y]yyy-[m]m-[d]d and rejects impossible days;
    # the pattern pins the accepted form first.
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def parse_time_of_day(c: Column | str) -> Column:
    """TIMESTAMP_NTZ on 1970-01-01 at an 'HH:mm:ss' time of day, else NULL.

    A zone-less timestamp, so the hour never depends on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.concat(F.lit("1970-01-01 "), c).try_cast("timestamp_ntz"))


def truncate_to_date(c: Column | str) -> Column:
    """The calendar day of a timestamp (its wall clock date)."""
    return F.to_date(_col(c))


def parse_int32(c: Column | str) -> Column:
    """INT of a signed whole number within 32-bit range, else NULL ('12.0', '1e2' are NULL)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """DECIMAL(precision, scale) of a plain decimal number, rounded half away from zero.

    NULL when the text is not such a number ('NaN', '-', 'n/a') or is too wide for the type.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def strict(parsed: Column, raw: Column | str, what: str) -> Column:
    """Raise when a non-NULL field fails to parse, instead of giving NULL."""
    raw = _col(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)),
    ).otherwise(parsed)


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of a time of day; NULL when the time is NULL."""
    return F.hour(_col(c))


def format_day(c: Column | str) -> Column:
    """ISO 'yyyy-MM-dd' text of a DATE, as used in folder names and the landed date column."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def previous_day(as_of: Column | None = None) -> Column:
    """The batch day: the day before ``as_of`` (today when not given)."""
    return F.date_sub(F.current_date() if as_of is None else as_of, 1)


def utc_wall_clock(instant: Column | str) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of a zoned TIMESTAMP, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)


def day_start(day: Column | str) -> Column:
    """TIMESTAMP_NTZ at 00:00 of a DATE."""
    return _col(day).cast("timestamp_ntz")
