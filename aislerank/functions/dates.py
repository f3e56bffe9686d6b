"""Conversions between calendar dates and the warehouse's yyyymmdd integers ("date ids")."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofmonth, expr, when


def date_id(day: date) -> int:
    """Convert a Python date to a date id."""
    return day.year * 10000 + day.month * 100 + day.day


def parse_date_id(value: int) -> date:
    """Convert a date id to a Python date."""
    return date(value // 10000, value // 100 % 100, value % 100)


def month_end_before(day: date) -> date:
    """Return the last day of the previous month, relative to `day`."""
    return day.replace(day=1) - timedelta(days=1)


def month_ends_before(day: date, count: int) -> list[date]:
    """Return the last `count` month-end dates before `day`, oldest first."""
    month_ends = []
    for _ in range(count):
        day = month_end_before(day)
        month_ends.insert(0, day)
    return month_ends


def _date_parts_sql(column: str) -> tuple[str, str, str]:
    return (
        f"int({column} div 10000)",
        f"int({column} div 100 % 100)",
        f"int({column} % 100)",
    )


def is_valid_date_id(column: str) -> Column:
    """Check whether the column is a valid eight-digit Gregorian date; false for null.

    This runs on every sale, so it uses integer arithmetic instead of string parsing.
    """
    year, month, day = _date_parts_sql(column)
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    days_in_month = (
        f"if({month} = 2, if({is_leap}, 29, 28), if({month} IN (4, 6, 9, 11), 30, 31))"
    )
    return expr(
        f"{column} IS NOT NULL AND {column} >= 10000101 AND {column} <= 99991231"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"
    )


def date_id_to_date(column: str) -> Column:
    """Convert a column of valid date ids to dates.

    Invalid ids do not raise, because Spark may evaluate this before the filter that removes them.
    """
    year, month, day = _date_parts_sql(column)
    return expr(f"date_add(make_date({year}, pmod({month} - 1, 12) + 1, 1), {day} - 1)")


def date_id_to_date_or_null(column: str) -> Column:
    """Convert a date id column to dates, returning null for invalid ids."""
    return when(is_valid_date_id(column), date_id_to_date(column))


def to_date_id(day: Column | str) -> Column:
    """Convert a date column to date ids."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def to_month_id(column: str) -> Column:
    """Convert a date id column to yyyymm month ids."""
    return expr(f"int({column} div 100)")


def month_index(column: str) -> Column:
    """Convert a date id column to months since year 0, for month arithmetic."""
    year, month, _ = _date_parts_sql(column)
    return expr(f"{year} * 12 + {month} - 1")


def month_index_to_id(column: str) -> Column:
    """Convert a `month_index` column to yyyymm month ids."""
    return expr(f"int({column} div 12 * 100 + {column} % 12 + 1)")


def arrival_delay_days(date_column: str) -> Column:
    """Return calendar days from the sale date to `loaded_at`, or null for an invalid sale date."""
    return datediff(col("loaded_at").cast("date"), date_id_to_date_or_null(date_column))


def is_late_arriving(date_column: str) -> Column:
    """Check whether an order line was loaded more than one calendar day after its sale date."""
    return arrival_delay_days(date_column) > 1
