"""Money arithmetic in exact decimals.

The landing tables keep money as binary floating point.  Every figure a job
reports is first rounded half-up to cents, by casting to ``decimal(18,2)``
(Spark rounds the shortest decimal form of the double half-up), and only then
summed, so totals carry no float noise and agree to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY, MONEY_SUM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """A money value rounded half-up to cents, as ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def cents_sum(c) -> Column:
    """Sum of values rounded to cents each; 0 instead of NULL for no rows."""
    return F.coalesce(F.sum(cents(c)), zero_money()).cast(MONEY_SUM)


def mean_cents(total, count) -> Column:
    """``total / count`` rounded half-up to cents; NULL when ``count`` is 0."""
    t = _col(total)
    n = _col(count)
    return F.when(n > 0, F.round(t.cast(MONEY_SUM) / n, 2)).cast(MONEY)
