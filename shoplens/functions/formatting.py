"""Report formatting: rupee short labels, thousands separators and percents, all in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(col: Column, places: int) -> Column:
    """A double as text with ``places`` decimals, rounded from its binary value; null and NaN give null."""
    value = col.cast("double")
    return F.when(~F.isnan(value), F.call_function("format_number", value, F.lit("0." + "0" * places)))


def format_inr(col: Column) -> Column:
    """Short rupee label: '₹50.06 Cr' (>= 1e7), '₹2.5L' (>= 1e5), '₹1.5K' (>= 1e3), else '₹999'.

    Below 1,000 the value is truncated toward zero; null or non-numeric input
    gives '₹0'.
    """
    value = F.nanvl(col.try_cast("double"), F.lit(0.0))
    return (F.when(value >= 1e7, F.concat(F.lit("₹"), fixed(value / 1e7, 2), F.lit(" Cr")))
            .when(value >= 1e5, F.concat(F.lit("₹"), fixed(value / 1e5, 1), F.lit("L")))
            .when(value >= 1e3, F.concat(F.lit("₹"), fixed(value / 1e3, 1), F.lit("K")))
            .otherwise(F.concat(F.lit("₹"), F.coalesce(value, F.lit(0.0)).cast("long").cast("string"))))


def thousands(col: Column) -> Column:
    """An integer with comma thousands separators, e.g. '1,234,567'."""
    return F.format_number(col.cast("long"), 0)


def percent_label(col: Column, places: int = 1, signed: bool = False) -> Column:
    """A percentage as text, e.g. '12.5%' or '+3.25%'."""
    text = fixed(col, places)
    if signed:
        text = F.when(col >= 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(col.isNotNull(), F.concat(text, F.lit("%")))


def two_place_text(col: Column) -> Column:
    """A value already rounded to 2 places in its shortest form keeping one decimal.

    50.0 -> '50.0', 3.10 -> '3.1', 50.06 -> '50.06'. Exact at any magnitude
    (no exponent notation), unlike casting the double to text.
    """
    text = F.regexp_replace(col.cast("decimal(38,2)").cast("string"), "0+$", "")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
