"""Row-level measures used by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import _col


def as_timestamp(value: dt.date | dt.datetime | str | Column) -> Column:
    """A literal wall-clock timestamp (dates mean midnight)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def total_cost(quantity: Column | str = "quantity", cost: Column | str = "storage_cost") -> Column:
    """quantity x cost with missing values as zero, rounded per row; never NULL."""
    zero = F.lit(0).cast("decimal(12,2)")
    exact = F.coalesce(_col(quantity), zero) * F.coalesce(_col(cost), zero)
    return F.round(exact, 2).cast("decimal(14,2)")


def summed_cost(kind: str = "decimal(24,2)") -> Column:
    """Sum of quantity x cost over rows; each product keeps its full width, so a large one stops no report."""
    zero = F.lit(0).cast("decimal(12,2)")
    return F.sum(F.round(F.coalesce("quantity", zero) * F.coalesce("storage_cost", zero), 2)).cast(kind)


def _second_of_month(t: Column) -> Column:
    return F.dayofmonth(t) * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def months_to_expiry(expires_at: Column | str, as_of) -> Column:
    """Signed complete months between ``as_of`` and the expiry.

    Counts calendar months between the earlier and the later instant and drops
    the last one when the later day-and-time of month comes before the earlier
    one; negative when already expired. NULL expiry stays NULL.
    """
    exp = _col(expires_at)
    ref = as_timestamp(as_of)
    lo = F.least(exp, ref)
    hi = F.greatest(exp, ref)
    n = (F.year(hi) * 12 + F.month(hi)) - (F.year(lo) * 12 + F.month(lo))
    n = n - F.when(_second_of_month(hi) < _second_of_month(lo), 1).otherwise(0)
    return F.when(exp.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(exp >= ref, n).otherwise(-n).cast("int")
    )


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
