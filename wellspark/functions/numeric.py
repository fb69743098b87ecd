"""Numeric column expressions. Results are the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import quoted


def float_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with floating-point semantics: x/0 is infinity with the sign of x, and 0/0 is NaN."""
    dividend = dividend.cast("double")
    divisor = divisor.cast("double")
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is greater than 0, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def is_positive(value: Column) -> Column:
    """Return whether the value is finite and positive. Spark orders NaN above infinity, so NaN is excluded too."""
    return (value > 0) & (value < math.inf)


def log_volume(volume: Column) -> Column:
    """Return ln(1 + volume), treating a negative, null or non-finite volume as 0."""
    return F.when(is_positive(volume), F.log1p(volume)).otherwise(0.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null stays null and NaN becomes the upper bound."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def days_in_year(year: Column) -> Column:
    """Return 365 or 366. Uses arithmetic because an incorrectly filed year may not form a valid date."""
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    return F.when(is_leap, 366).otherwise(365)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, names)]
