"""Run windows and cutoff bounds.

A run dated R asks for the month to date of the day before: from the first day
of R-1's month through R-1. A run on the first of a month therefore covers the
whole previous month. Cutoffs are the last whole second of a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DayLike = str | dt.date


def as_date(day: DayLike) -> dt.date:
    """A day given as ``date`` or ISO text."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def window_of(run_date: DayLike) -> tuple[dt.date, dt.date]:
    """(first day, last day) of the request window of a run date."""
    end = as_date(run_date) - dt.timedelta(days=1)
    return end.replace(day=1), end


def window_end(run_date: Column) -> Column:
    """Last day of the window of a run-date column: the day before."""
    return F.date_sub(run_date, 1)


def window_start(run_date: Column) -> Column:
    """First day of the window of a run-date column: first of the day-before's month."""
    return F.trunc(F.date_sub(run_date, 1), "MM")


def request_bounds(run_date: Column) -> tuple[Column, Column]:
    """Request bounds of a run as text: ``yyyy-MM-dd 00:00:00`` and ``yyyy-MM-dd 23:59:59``."""
    return (
        F.date_format(window_start(run_date), "yyyy-MM-dd 00:00:00"),
        F.date_format(window_end(run_date), "yyyy-MM-dd 23:59:59"),
    )


def day_literal(day: DayLike) -> Column:
    """A DATE literal."""
    return F.lit(as_date(day))


def cutoff_bound(day: DayLike) -> Column:
    """``day 23:59:59`` as a TIMESTAMP_NTZ literal; later fractions of that second fall outside."""
    return F.expr(f"TIMESTAMP_NTZ '{as_date(day).isoformat()} 23:59:59'")


def end_of_day(day: Column) -> Column:
    """``day 23:59:59`` of a DATE column as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd 23:59:59"))


def cutoff_day_of(ts: Column) -> Column:
    """First day whose ``23:59:59`` cutoff includes the timestamp.

    The day of the timestamp, or the next day for the fraction of a second after
    ``23:59:59``.
    """
    day = F.to_date(ts)
    return F.when(ts > end_of_day(day), F.date_add(day, 1)).otherwise(day)
