"""Scalar expressions over raw and silver flight columns.

Every function returns a Spark ``Column`` built from built-in functions, so
they stay inside whole-stage code generation and push nothing through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text with a four-digit year and one- or two-digit month and
# day, nothing before or after: the only FlightDate shape accepted.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Arrival delays strictly above this many minutes count as delayed.
DELAY_THRESHOLD_MINUTES = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(text: Column | str) -> Column:
    """Parse year-month-day text, padded or not; anything else gives null.

    A real calendar date is required (no 30 February), and the text must match
    ``DATE_TEXT_PATTERN`` exactly, so trailing spaces or five-digit years fail.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def strict_flight_date(text: Column | str) -> Column:
    """Like :func:`flight_date`, but text that is not a real date stops the job.

    A null stays null. ``raise_error`` fails the task that meets the row, so
    the check costs no extra pass and the write it feeds never commits.
    """
    t = _col(text)
    parsed = flight_date(t)
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid FlightDate on a flight that was not cancelled: "), t)))


def iso_day_of_week(date: Column | str) -> Column:
    """ISO weekday: Monday 1 through Sunday 7."""
    return (F.weekday(_col(date)) + 1).cast("int")


def hour_of(hhmm: Column | str) -> Column:
    """Scheduled hour from HHMM: floor division by 100, so 2400 gives 24."""
    return F.floor(_col(hhmm) / 100).cast("int")


def season_of(month: Column | str) -> Column:
    """1 for December-February, 2 March-May, 3 June-August, 4 September-November."""
    return (F.floor((_col(month) % 12) / 3) + 1).cast("int")


def route_of(origin: Column | str, dest: Column | str) -> Column:
    """Directional route ``ORIGIN-DEST``; null when either side is null."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def flight_key(date_text: Column | str, airline: Column | str, origin: Column | str,
               dest: Column | str, crs_dep_time: Column | str) -> Column:
    """Weak flight key: raw date text, carrier, airports and HHMM joined by ``_``.

    ``concat`` (not ``concat_ws``) so any null part makes the whole key null.
    The time is cast through bigint so it prints as a plain integer.
    """
    sep = F.lit("_")
    return F.concat(_col(date_text).cast("string"), sep, _col(airline), sep, _col(origin), sep,
                    _col(dest), sep, _col(crs_dep_time).cast("bigint").cast("string"))


def delayed_flag(arr_delay: Column | str, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1 when the delay is strictly above ``threshold``, else 0 (null stays null)."""
    return (_col(arr_delay) > F.lit(threshold)).cast("int")


def cancelled_is(flag: Column | str, value: float, dtype: str = "double") -> Column:
    """Test the Cancelled flag against 0 or 1 whatever its stored type.

    A double column is compared directly so the predicate reaches the Parquet
    scan; boolean or integer flags are cast first (a boolean cannot be compared
    with a number under ANSI rules).
    """
    c = _col(flag)
    if dtype != "double":
        c = c.cast("double")
    return c == F.lit(float(value))


def days_between_micros(later_ts: Column | str, day: Column | str) -> Column:
    """Whole days from a date's UTC midnight to a timestamp, rounded down.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    micros_per_day = 86_400_000_000
    diff = F.unix_micros(_col(later_ts)) - F.unix_date(_col(day)).cast("bigint") * micros_per_day
    return F.floor(diff / micros_per_day).cast("int")


def utc_iso_text(ts: Column | str, session_time_zone: str) -> Column:
    """ISO-8601 text of a timestamp in UTC, independent of the session zone."""
    shifted = F.to_utc_timestamp(_col(ts), session_time_zone)
    return F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def shortest_number_text(x: Column | str) -> Column:
    """A number as text without exponent or redundant zeros (9.0 -> ``9``, 5.0E-4 -> ``0.0005``).

    Doubles beyond 1e28 or closer to zero than 1e-20 keep their exponent.
    """
    number = _col(x)
    text = number.cast("string")
    size = F.abs(number.cast("double"))
    digits = F.coalesce(F.when(size >= 1, text.try_cast("decimal(38,10)").cast("string")),
                        F.when((size < 1) & (size >= 1e-20), text.try_cast("decimal(38,37)").cast("string")))
    plain = F.regexp_replace(digits, r"\.?0+$", "")
    return F.when(text.contains("E") & ~digits.contains("E"), plain).otherwise(F.regexp_replace(text, r"\.0$", ""))


def scheduled_departure(date: Column | str, hhmm: Column | str) -> Column:
    """Scheduled departure as a timestamp: the date's UTC midnight plus the HHMM time.

    Hours are ``floor(HHMM / 100)`` and minutes ``HHMM mod 100``, so 2400 is
    the next midnight. Built on epoch seconds, so the session zone plays no part.
    """
    t = _col(hhmm).cast("bigint")
    seconds = (F.unix_date(_col(date)).cast("bigint") * 86_400 + F.floor(t / 100) * 3_600
               + F.pmod(t, F.lit(100)) * 60)
    return F.timestamp_seconds(seconds)
