"""Date helpers: run-date parameters and whole-day age arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def recency_start(as_of: _dt.date | str, days: int = 365) -> _dt.date:
    """First day of the month after the month of ``as_of - days``.

    A listing is recent when its last-seen month is later than the month of
    ``as_of - days``; as a lower bound on the timestamp that is this date, which
    the Parquet reader can use to skip row groups.
    """
    back = as_date(as_of) - _dt.timedelta(days=days)
    if back.month == 12:
        return _dt.date(back.year + 1, 1, 1)
    return _dt.date(back.year, back.month + 1, 1)


def years_between(later: Column | str, earlier: Column | str, scale: int = 2) -> Column:
    """Whole days from ``earlier`` to ``later`` over 365, half to even.

    Negative when ``later`` comes first; NULL when either date is NULL.  The
    division is decimal, never floating point.
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    days = F.datediff(a, b).cast("decimal(10,0)")
    return F.bround(days / F.lit(365).cast("decimal(3,0)"), scale).cast(f"decimal(10,{scale})")
