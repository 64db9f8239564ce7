"""Calendar columns derived from an order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_key(date: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(date, "yyyy-MM")


def add_calendar(df: DataFrame, date_col: str = "date", iso_year: bool = False) -> DataFrame:
    """Add month ('2024-04'), month_name ('Apr 2024'), ISO week, year and day name.

    By default the ISO week is paired with the calendar year, so 2024-12-30
    is (2024, week 1); with ``iso_year`` the year is the ISO week-numbering
    year, giving (2025, week 1).
    """
    d = F.col(date_col)
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return df.withColumns({
        "month": month_key(d),
        "month_name": F.date_format(d, "MMM yyyy"),
        "week": F.weekofyear(d),
        "year": year.cast("int"),
        "dow": F.date_format(d, "EEEE"),
    })


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def month_index(month: Column) -> Column:
    """Months since year 0 for a 'yyyy-MM' key, for month differences."""
    return (F.substring(month, 1, 4).cast("int") * F.lit(12)
            + F.substring(month, 6, 2).cast("int"))


def month_start(month: Column) -> Column:
    """First day of a 'yyyy-MM' month."""
    return F.to_date(F.concat(month, F.lit("-01")))
