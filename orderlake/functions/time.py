"""Calendar helpers on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "month")


def _between(later, earlier) -> Column:
    """``later - earlier`` as an interval of seconds: wall-clock arithmetic, whatever the session's time zone."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (a - b).cast("interval second")


def whole_seconds_between(later, earlier) -> Column:
    """``later - earlier`` of zone-less timestamps in whole seconds, rounded toward zero (negative allowed)."""
    return _between(later, earlier).cast("bigint")


def micros_between(later, earlier) -> Column:
    """``later - earlier`` of zone-less timestamps in microseconds."""
    return (_between(later, earlier).cast("decimal(24,6)") * 1_000_000).cast("bigint")
