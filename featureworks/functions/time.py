"""Calendar parts and elapsed-day arithmetic on naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(ts))


def weekend_flag(ts) -> Column:
    """1 on Saturday or Sunday, else 0; a missing time gives 0."""
    return F.when(F.weekday(_col(ts)).isin(5, 6), 1).otherwise(0)


def business_hour_flag(ts) -> Column:
    """1 from 09:00:00 to 17:59:59 on any day, else 0; a missing time gives 0."""
    return F.when(F.hour(_col(ts)).between(9, 17), 1).otherwise(0)


def whole_days_between(start, end) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole 24-hour days, rounded down.

    Jan 1 23:00 to Jan 3 01:00 is 1 (``datediff`` would count midnights and give 2);
    a negative span rounds towards minus infinity. Exact for spans under 285 years.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
