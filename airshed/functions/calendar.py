"""Calendar projections of reading times.

A reading's time is an instant given as milliseconds since 1970-01-01 UTC.
Reports group by the wall-clock calendar of a time zone: weekday, month name,
calendar year and a Sunday-start week number.  Everything here is a built-in
Column expression, so it stays inside whole-stage code generation and never
depends on ``spark.sql.session.timeZone``.

For UTC the calendar date is plain integer arithmetic on the epoch; other zones
go through ``convert_timezone`` on a ``timestamp_ntz`` value, which applies
daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first: the order of dayofweek() 1..7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Three-letter English month names, January first: the order of month() 1..12.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

MS_PER_DAY = 86_400_000

# Spark timestamps are microseconds in a 64-bit long, and dates are days in a
# 32-bit integer.  Instants further from 1970 than these have no timestamp, or a
# date that is moved by whole 400-year cycles, in which the calendar repeats.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
MAX_DATE_DAYS = 2_000_000_000
DAYS_PER_CYCLE = 146_097

# Midnight UTC of 1 January of the years 1 and 10000.
YEAR_1_MS = -62_135_596_800_000
YEAR_10000_MS = 253_402_300_800_000

_UTC_NAMES = frozenset({"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Zulu"})


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utc(tz: str) -> bool:
    return tz in _UTC_NAMES


def has_timestamp(epoch_ms: Column | str) -> Column:
    """Whether an instant fits Spark's timestamp range."""
    return _col(epoch_ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def in_common_years(epoch_ms: Column | str) -> Column:
    """Whether an instant lies in the UTC years 1 to 9999, which every calendar tool can show."""
    return _col(epoch_ms).between(YEAR_1_MS, YEAR_10000_MS - 1)


def local_time(epoch_ms: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock ``timestamp_ntz`` of an epoch-millisecond instant in ``tz``.

    NULL where Spark has no such timestamp; in zones other than UTC also within
    a day of either end of its range, where the shifted time may not fit.
    """
    ms = _col(epoch_ms)
    utc = F.timestamp_add("MILLISECOND", ms, _epoch_ntz())
    if is_utc(tz):
        return F.when(has_timestamp(ms), utc)
    limit = MAX_TIMESTAMP_MS - MS_PER_DAY
    return F.when(ms.between(-limit, limit), F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))


def local_date(epoch_ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond instant in ``tz``.

    In UTC this is floor division by a day, done exactly in integers; other
    zones take the date of :func:`local_time`, and the UTC date of instants
    that have no timestamp.  Every 64-bit instant has its true weekday, month,
    day and week.  Years more than five million away from 1970 do not fit a
    date; they are given as a year of equal calendar at the end of that range,
    so they never mix with nearer years.
    """
    ms = _col(epoch_ms)
    day = F.lit(MS_PER_DAY).cast("long")
    days = F.call_function("div", ms, day) - F.when(ms % day < 0, 1).otherwise(0)
    beyond = F.abs(days) - MAX_DATE_DAYS
    cycles = F.call_function("div", beyond + (DAYS_PER_CYCLE - 1), F.lit(DAYS_PER_CYCLE).cast("long"))
    moved = F.when(beyond <= 0, days).otherwise(days - F.signum(days).cast("long") * cycles * DAYS_PER_CYCLE)
    date = F.date_from_unix_date(moved.cast("int"))
    return date if is_utc(tz) else F.coalesce(F.to_date(local_time(ms, tz)), date)


def _name(names: tuple[str, ...], number: Column) -> Column:
    """The name with a number counted from 1; NULL for NULL."""
    return F.when(number.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), number))


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return weekday_name_of(F.dayofweek(_col(date)))


def month_name(date: Column | str) -> Column:
    """Three-letter English month name, e.g. ``Jan``."""
    return month_name_of(F.month(_col(date)))


def month_name_of(month_number: Column | str) -> Column:
    """Three-letter English name of a month number 1..12."""
    return _name(MONTH_NAMES, _col(month_number))


def weekday_name_of(day_of_week: Column | str) -> Column:
    """Full English name of a ``dayofweek`` number (1 = Sunday)."""
    return _name(WEEKDAY_NAMES, _col(day_of_week))


def calendar_year(date: Column | str) -> Column:
    """Calendar year of the date (not a week-based year)."""
    return F.year(_col(date))


def week_number(date: Column | str) -> Column:
    """Sunday-start week number in which week 1 holds 1 January.

    The week of a day is the week of the Saturday that ends it:
    ``(day of year of that Saturday - 1) div 7 + 1``, or 1 when that Saturday
    already lies in the next year.  Paired with the day's own calendar year,
    30 December 2019 is therefore week 1 of 2019.  ``weekofyear`` is ISO and
    gives different numbers.
    """
    d = _col(date)
    saturday = F.date_add(d, F.lit(7) - F.dayofweek(d))
    within_year = (F.floor((F.dayofyear(saturday) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")
    return F.when(F.year(saturday) > F.year(d), F.lit(1)).otherwise(within_year)
