"""Instants: the offer API writes ISO-8601 UTC strings with mixed precision.

The session zone is UTC (see ``offerlake.session``), so a parsed instant, its
calendar day and its text form are all UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(text: Column | str) -> Column:
    """``'2025-05-30T21:25:12Z'``, ``'…:12.000Z'`` and ``'…:12.123Z'`` to a timestamp.

    The fraction is kept, so ``…:00Z`` and ``…:00.000Z`` are the same instant.
    Text that is not an instant gives NULL instead of failing the job.
    """
    return F.try_to_timestamp(F.col(text) if isinstance(text, str) else text)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant, in UTC."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def cut_to_second(ts: Column) -> Column:
    """Drop the fraction of a second."""
    return F.date_trunc("second", ts)


def iso_z_text(ts: Column) -> Column:
    """Whole-second ISO text with a literal ``Z``, as the offer API expects it."""
    return F.date_format(cut_to_second(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a fraction (microsecond exact)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("double") / F.lit(3_600_000_000.0)
