"""Time expressions.

Log times are epoch milliseconds.  They become ``timestamp_ntz`` values that
hold the UTC wall-clock time, so every calendar part below is independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds -> zone-free UTC wall-clock timestamp, millisecond precision."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), _epoch())


def to_epoch_millis(ts: Column | str) -> Column:
    """Inverse of :func:`from_epoch_millis` for a ``timestamp_ntz`` column.

    Built from zone-free parts (days since the epoch and the wall-clock time of
    day): ``timestamp_diff`` on ``timestamp_ntz`` goes through the session time
    zone and loses or gains an hour across a daylight-saving change.
    """
    t = _col(ts)
    days = F.unix_date(F.to_date(t)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * 86_400_000 + F.hour(t).cast("bigint") * 3_600_000
            + F.minute(t).cast("bigint") * 60_000 + F.floor(seconds * 1000).cast("bigint"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(from_epoch_millis(ms))


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday with 0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(_col(ts)) - 1


def iso_year(ts: Column | str) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    d = F.to_date(_col(ts))
    thursday = F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))
    return F.year(thursday)


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday = 0), as smallint."""
    t = _col(ts)
    parts = {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_sunday0(t),
    }
    return [expr.cast("smallint").alias(name) for name, expr in parts.items()]


def week_monday(ts: Column | str) -> Column:
    """Monday (date) of the ISO week holding ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def truncate_ntz(ts: Column | str, unit_ms: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``unit_ms`` milliseconds.

    ``date_trunc`` returns a zoned timestamp, which would tie the result to the
    session time zone; epoch arithmetic keeps the wall-clock value.
    """
    ms = to_epoch_millis(ts)
    return from_epoch_millis(F.floor(ms / unit_ms) * unit_ms)


def truncate_hour(ts: Column | str) -> Column:
    return truncate_ntz(ts, 3_600_000)


def file_date(path: Column | str) -> Column:
    """The YYYY-MM-DD date embedded in a log file name."""
    return F.to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1))
