"""Reporting periods.

Jobs group by the period start date, a cheap fixed-width key, and format it as a string label
only after aggregation.
"""

import datetime
from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime.date(1970, 1, 1)


class Period(StrEnum):
    """A reporting granularity, whose value is stored in ``period_type`` columns."""

    DAILY = "daily"
    WEEKLY = "weekly"
    MONTHLY = "monthly"
    LIFETIME = "lifetime"

    def start(self, date: Column) -> Column:
        """Truncate a date to the start of its period. Weeks start on Monday."""
        match self:
            case Period.DAILY:
                return date
            case Period.WEEKLY:
                return F.trunc(date, "week")
            case Period.MONTHLY:
                return F.trunc(date, "month")
            case Period.LIFETIME:
                return F.lit(EPOCH)

    def distance(self, start: Column | str, later_start: Column | str) -> Column:
        """Return the number of periods between two period start dates."""
        match self:
            case Period.WEEKLY:
                return (F.date_diff(later_start, start) / 7).cast("int")
            case Period.MONTHLY:
                years = F.year(later_start) - F.year(start)
                return years * 12 + F.month(later_start) - F.month(start)
            case _:
                return F.date_diff(later_start, start)

    def label(self, start: Column) -> Column:
        """Format the label: ``2025-01-18``, ISO week ``2025-03``, ``2025-01`` or ``all_time``."""
        match self:
            case Period.DAILY:
                return start.cast("string")
            case Period.WEEKLY:
                year = F.extract(F.lit("YEAROFWEEK"), start).cast("string")
                week = F.weekofyear(start).cast("string")
                return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(week, 2, "0"))
            case Period.MONTHLY:
                return F.substring_index(start.cast("string"), "-", 2)
            case Period.LIFETIME:
                return F.lit("all_time")

    def start_of_label(self, label: Column) -> Column:
        """Parse a period label into its start date; the inverse of :meth:`label`."""
        match self:
            case Period.WEEKLY:
                # January 4 always falls in the first ISO week of its year.
                jan_4 = F.make_date(
                    F.substring(label, 1, 4).cast("int"), F.lit(1), F.lit(4)
                )
                week_offset = F.substring(label, 6, 2).cast("int") - 1
                return self.start(F.date_add(jan_4, week_offset * 7))
            case _:
                return self.start(label.try_cast("date"))


CALENDAR_PERIODS = (Period.DAILY, Period.WEEKLY, Period.MONTHLY)


def on_or_after(column: str, since: datetime.date | None) -> Column:
    """Build the predicate ``column >= since``. ``None`` matches every row, including nulls."""
    return F.lit(True) if since is None else F.col(column) >= since


def month_id(date_column: str) -> Column:
    """Derive ``month_id`` (``YYYY-MM``) from a date column."""
    return Period.MONTHLY.label(F.col(date_column)).alias("month_id")


def explode_periods(date: Column, periods: Iterable[Period] = tuple(Period)) -> Column:
    """Explode a date into one (``period_type``, ``period_start``) row per period containing it."""
    period_structs = [
        F.struct(
            F.lit(period.value).alias("period_type"),
            period.start(date).alias("period_start"),
        )
        for period in periods
    ]
    return F.inline(F.array(*period_structs))


def period_id() -> Column:
    """Derive ``period_id`` for rows produced by :func:`explode_periods`."""
    period_type = F.col("period_type")
    start = F.col("period_start")
    labels = [
        F.when(period_type == period.value, period.label(start)) for period in Period
    ]
    return F.coalesce(*labels).alias("period_id")
