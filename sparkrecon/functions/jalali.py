"""Solar Hijri (Jalali) calendar keys as Spark column expressions.

Business dates are integer keys ``YYYYMMDD`` and periods ``YYYYMM``. They are
never converted to ``DateType`` because valid Jalali days such as 14040231 are
not valid Gregorian dates. Conversions use the arithmetic 33-year leap cycle,
written as integer arithmetic on the day number so that they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between the Jalali day number 0 (the day before 0001-01-01 AP) and
# 1970-01-01, the origin of ``unix_date``.
_EPOCH_SHIFT = 492268
# Days in 33 Jalali years (8 of them leap years).
_CYCLE_DAYS = 12053


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jalali_date_key(day: Column | str) -> Column:
    """Gregorian date (or timestamp) column to a Jalali ``YYYYMMDD`` integer."""
    n = F.unix_date(F.to_date(_col(day))) + F.lit(_EPOCH_SHIFT)
    year = F.lit(1) + F.floor((n * 33 + 3) / _CYCLE_DAYS).cast("int")
    day_of_year = n - (F.lit(365) * (year - 1) + F.floor((year * 8 + 21) / 33).cast("int"))
    first_half = day_of_year < 186
    month = F.when(first_half, F.floor(day_of_year / 31) + 1).otherwise(
        F.floor((day_of_year - 186) / 30) + 7
    )
    dom = F.when(first_half, day_of_year % 31 + 1).otherwise((day_of_year - 186) % 30 + 1)
    return (year * 10000 + month * 100 + dom).cast("int")


def jalali_key_to_date(key: Column | str) -> Column:
    """Gregorian date of a Jalali ``YYYYMMDD`` integer key."""
    k = _col(key)
    y, m, d = F.floor(k / 10000), F.floor(k / 100) % 100, k % 100
    j = F.when(m <= 6, (m - 1) * 31 + d - 1).otherwise(186 + (m - 7) * 30 + d - 1)
    n = F.lit(365) * (y - 1) + F.floor((y * 8 + 21) / 33) + j
    return F.date_add(F.lit("1970-01-01").cast("date"), (n - _EPOCH_SHIFT).cast("int"))


def jalali_month_key(day: Column | str) -> Column:
    """Gregorian date (or timestamp) column to a Jalali ``YYYYMM`` integer."""
    return F.floor(jalali_date_key(day) / 100).cast("int")


def year_month(date_key: Column | str) -> Column:
    """``YYYYMM`` period of a ``YYYYMMDD`` key; NULL stays NULL."""
    return F.floor(_col(date_key) / 100).cast("int")


def jalali_year(date_key: Column | str) -> Column:
    """``YYYY`` of a ``YYYYMMDD`` key."""
    return F.floor(_col(date_key) / 10000).cast("int")


def previous_month(month_key: Column | str) -> Column:
    """The ``YYYYMM`` key before the given one; month 1 follows month 12."""
    m = _col(month_key)
    return F.when(m % 100 == 1, m - 89).otherwise(m - 1).cast("int")


# Driver-side helpers for run parameters (one value per run, not per row).


def to_jalali_key(day: _dt.date) -> int:
    """The same conversion as :func:`jalali_date_key` for one Python date."""
    n = (day - _dt.date(1970, 1, 1)).days + _EPOCH_SHIFT
    year = 1 + (33 * n + 3) // _CYCLE_DAYS
    j = n - (365 * (year - 1) + (8 * year + 21) // 33)
    if j < 186:
        month, dom = j // 31 + 1, j % 31 + 1
    else:
        month, dom = (j - 186) // 30 + 7, (j - 186) % 30 + 1
    return year * 10000 + month * 100 + dom


def from_jalali_key(key: int) -> _dt.date:
    """Gregorian date of a Jalali ``YYYYMMDD`` key (inverse of :func:`to_jalali_key`)."""
    year, month, dom = key // 10000, key // 100 % 100, key % 100
    if month <= 6:
        j = (month - 1) * 31 + dom - 1
    else:
        j = 186 + (month - 7) * 30 + dom - 1
    n = 365 * (year - 1) + (8 * year + 21) // 33 + j
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=n - _EPOCH_SHIFT)


def as_date(value: _dt.date | _dt.datetime | str) -> _dt.date:
    """Accept a date, a datetime or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_offset(ts: Column | str, as_of) -> Column:
    """Calendar days from ``as_of`` to the date of ``ts``; negative in the past."""
    return F.datediff(F.to_date(_col(ts)), F.lit(as_date(as_of))).cast("int")
