"""Retention cutoffs in a fixed local time zone.

The retention day starts at local midnight in the configured zone (Asia/Yangon
by default, UTC+06:30).  Every function here returns a Column, so it applies
equally to a literal ``as_of`` (where Catalyst folds it to one timestamp and
pushes it into the Parquet scan) and to a column of invocation times.

All arithmetic goes through epoch microseconds and dates, never through the
session time zone, so the results are the same under any
``spark.sql.session.timeZone``.

Two boundary conventions are offered:

``as_coded``  (default) the cutoff is the local midnight that *starts day 2*
              of the month (month mode) or that *ends* the local date minus N
              days (day mode), i.e. 17:30 UTC on the 1st for Yangon.
``calendar``  24 hours earlier: the local midnight that starts the 1st, or
              that starts the local date minus N days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YANGON = "Asia/Yangon"
DAY_MICROS = 86_400_000_000
AS_CODED = "as_coded"
CALENDAR = "calendar"
BOUNDARIES = (AS_CODED, CALENDAR)
DEFAULT_MONTHS = 6
DEFAULT_DAYS = 3
DEFAULT_BATCH_SIZE = 10_000


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _check_boundary(boundary: str) -> None:
    if boundary not in BOUNDARIES:
        raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def local_date(instant, tz: str = YANGON) -> Column:
    """The calendar date of a timestamp on the clock of ``tz``."""
    local_us = F.unix_micros(F.from_utc_timestamp(_col(instant), tz))
    return F.date_from_unix_date(floor_div(local_us, DAY_MICROS).cast("int"))


def local_midnight(date, tz: str = YANGON) -> Column:
    """The instant at which ``date`` starts on the clock of ``tz``."""
    wall = F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(DAY_MICROS))
    return F.to_utc_timestamp(wall, tz)


def month_cutoff(as_of, months=DEFAULT_MONTHS, tz: str = YANGON,
                 boundary: str = AS_CODED) -> Column:
    """Start of the local month ``months`` before the local month of ``as_of``.

    ``as_coded`` shifts it one day later (midnight starting day 2).
    """
    _check_boundary(boundary)
    start = F.add_months(F.trunc(local_date(as_of, tz), "month"), -_col(months))
    day = F.date_add(start, 1) if boundary == AS_CODED else start
    return local_midnight(day, tz)


def day_cutoff(as_of, days=DEFAULT_DAYS, tz: str = YANGON,
               boundary: str = AS_CODED) -> Column:
    """Local midnight ``days`` days before the local date of ``as_of``.

    ``as_coded`` is the midnight that ends that day, ``calendar`` the one that
    starts it.
    """
    _check_boundary(boundary)
    n = _col(days)
    d = local_date(as_of, tz)
    day = F.date_sub(d, n - 1) if boundary == AS_CODED else F.date_sub(d, n)
    return local_midnight(day, tz)


def is_first_day(as_of, tz: str = YANGON) -> Column:
    """Whether ``as_of`` falls on day 1 of a month on the clock of ``tz``."""
    return F.dayofmonth(local_date(as_of, tz)) == 1


# A setting is a decimal number with optional sign, fraction and exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^[\s\ufeff]+|[\s\ufeff]+$"


def setting_number(setting) -> Column:
    """Read a raw text setting as a number: blank is 0, unreadable is null.

    Surrounding white space is ignored.  ``Infinity`` and other non-finite
    spellings read as null, which callers treat like any unusable value.
    """
    s = F.regexp_replace(_col(setting), _EDGE_SPACE, "")
    return (F.when(s == "", F.lit(0.0))
            .when(s.rlike(_DECIMAL_TEXT), s.cast("double")))


def parse_period(setting, default: int) -> Column:
    """Effective whole period from a raw setting.

    A finite value of at least 1 is floored; anything else (null, blank, 0,
    negative, unreadable, infinite) gives ``default``.  A period too long to
    count fails the job: it asks to keep everything, so no default may replace it.
    """
    n = setting_number(setting)
    too_long = F.raise_error(F.concat(F.lit("retention period is too long: "), _col(setting)))
    return (F.when(n >= 2147483648.0, too_long.cast("int"))
            .when(n >= 1, F.floor(n).cast("int")).otherwise(F.lit(default)))


def resolve_period(months_setting, days_setting) -> Column:
    """``struct(mode, period)`` from raw months and days settings.

    Any days setting that is not null and not empty wins (mode ``days``,
    default 3); otherwise months apply (mode ``months``, default 6).
    """
    days = _col(days_setting)
    use_days = days.isNotNull() & (days != "")
    return F.struct(
        F.when(use_days, F.lit("days")).otherwise(F.lit("months")).alias("mode"),
        F.when(use_days, parse_period(days, DEFAULT_DAYS))
        .otherwise(parse_period(_col(months_setting), DEFAULT_MONTHS)).alias("period"),
    )


def period_cutoff(as_of, mode, period, tz: str = YANGON,
                  boundary: str = AS_CODED) -> Column:
    """Cutoff for a per-row mode (``months``/``days``) and period."""
    m = _col(mode)
    return (F.when(m == "days", day_cutoff(as_of, period, tz, boundary))
            .otherwise(month_cutoff(as_of, period, tz, boundary)))


def utc_month(instant) -> Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session zone."""
    d = local_date(instant, "UTC")
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def epoch_millis(instant) -> Column:
    return F.unix_millis(_col(instant))


def iso_instant(text) -> Column:
    """Parse ISO-8601 text as an instant; text without an offset is UTC."""
    t = F.trim(_col(text))
    zoned = t.rlike(r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    return F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp")
