"""Interval arithmetic and the text labels written next to the counts.

Windows are tumbling and aligned to the Unix epoch, so 10-minute windows start
on the hour and at :10, :20 ... Labels are always rendered in UTC, whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyyMMddHHmm"
SECOND_FORMAT = "yyyyMMddHHmmss"
HOUR_FORMAT = "yyyyMMddHH"
DAY_FORMAT = "yyyyMMdd"

HOUR_LEN = 10
DAY_LEN = 8


def interval_start(ts: Column, minutes: int = 10) -> Column:
    """Start of the ``minutes``-long tumbling window that holds ``ts``."""
    step = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_format(ts: Column, fmt: str) -> Column:
    """The leading digits of a timestamp's UTC date and time that ``fmt`` names.

    Built from a time without zone, so that no clock change of the session's
    zone can move it.
    """
    if not SECOND_FORMAT.startswith(fmt):
        raise ValueError(f"labels are leading parts of {SECOND_FORMAT}, got {fmt!r}")
    since = F.make_dt_interval(secs=F.floor(F.unix_micros(ts) / 1_000_000).cast("decimal(18,6)"))
    clock = F.lit("1970-01-01").cast("timestamp_ntz") + since
    return F.substring(F.translate(clock.cast("string"), "-: ", ""), 1, len(fmt))


def minute_label(ts: Column) -> Column:
    return utc_format(ts, MINUTE_FORMAT)


def end_minute_label(start: Column, minutes: int = 10) -> Column:
    """Label of the last minute of a window: start plus ``minutes - 1``."""
    return minute_label(start + F.make_interval(mins=F.lit(minutes - 1)))


def period_of(label: Column, length: int) -> Column:
    """Leading ``length`` characters of a label: 10 for the hour, 8 for the day."""
    return F.substring(label, 1, length)


def validate_period(period: str) -> str:
    """Accept a day (yyyyMMdd) or an hour (yyyyMMddHH); refuse anything else."""
    if not isinstance(period, str) or len(period) not in (DAY_LEN, HOUR_LEN) \
            or not period.isascii() or not period.isdigit():
        raise ValueError(f"period must be yyyyMMdd or yyyyMMddHH, got {period!r}")
    month, day = int(period[4:6]), int(period[6:8])
    hour = int(period[8:10]) if len(period) == HOUR_LEN else 0
    if not (1 <= month <= 12 and 1 <= day <= 31 and 0 <= hour <= 23):
        raise ValueError(f"period {period!r} is not a valid day or hour")
    return period
