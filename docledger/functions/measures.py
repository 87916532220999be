"""Arithmetic on amounts and times that does not depend on session settings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    month,
    trunc,
    try_divide,
    unix_micros,
    unix_seconds,
    year,
)

from docledger.schema import MONEY_TYPE

SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; null if ``whole`` is zero."""
    return try_divide(_to_column(part).cast("double"), _to_column(whole).cast("double"))


def zero_if_null(value: Column | str) -> Column:
    """The value, with null counted as zero."""
    return coalesce(value, lit(0))


def utc_day(instant: Column | str) -> Column:
    """The UTC date of a timestamp, in any session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return trunc(utc_day(instant), "month")


def month_index(day: Column | str) -> Column:
    """A running count of calendar months, so that differences are distances in months."""
    return year(day) * 12 + month(day) - 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """The signed time from ``start`` to ``end`` in seconds, with fractions."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def to_cents(amount: Column | str) -> Column:
    """An amount as a whole decimal number of cents, so that products and remainders stay exact."""
    return (_to_column(amount) * 100).cast("decimal(18,0)")


def from_cents(cents: Column | str) -> Column:
    """A whole number of cents as an amount."""
    return (_to_column(cents).cast("decimal(19,0)") / 100).cast(MONEY_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """The exact whole part of a division of decimals."""
    return call_function("div", dividend, divisor)
