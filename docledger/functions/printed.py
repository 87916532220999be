"""Parse dates, numbers and currencies as printed on documents. Unparseable text returns null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    try_to_date,
    upper,
    when,
)

from docledger.functions.keys import translate
from docledger.schema import MEASURE_TYPE

_YEAR_PATTERN = "(?!0000)[0-9]{4}"

# Maps the regex for each supported date format to its Spark datetime pattern.
_DATE_FORMATS = {
    f"{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}": "yyyy-M-d",
    f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}": "M/d/yyyy",
    f"[0-9]{{1,2}}[.][0-9]{{1,2}}[.]{_YEAR_PATTERN}": "d.M.yyyy",
    f"[A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR_PATTERN}": "MMM d, yyyy",
    f"[A-Za-z]{{4,9}} [0-9]{{1,2}}, {_YEAR_PATTERN}": "MMMM d, yyyy",
    f"[0-9]{{1,2}} [A-Za-z]{{3}} {_YEAR_PATTERN}": "d MMM yyyy",
    f"[0-9]{{1,2}} [A-Za-z]{{4,9}} {_YEAR_PATTERN}": "d MMMM yyyy",
}

_PLAIN_NUMBER_PATTERN = r"\A[0-9]++(?:\.[0-9]{1,2})?\z"
_DIGIT_SPAN_PATTERN = r"\A[^0-9]*+([0-9](?:[0-9., ']*[0-9])?+)[^0-9]*+\z"
_THOUSANDS_SEPARATOR_PATTERN = r"[.,](?=[0-9]*+[.,]|[0-9]{3}\z)"


def printed_date(text: Column) -> Column:
    """Parse ``2024-03-09``, ``03/09/2024``, ``9.3.2024``, ``Mar 9, 2024`` or ``9 March 2024``."""
    return coalesce(
        *[
            when(text.rlike(rf"\A{regex}\z"), try_to_date(text, date_format))
            for regex, date_format in _DATE_FORMATS.items()
        ]
    )


def printed_number(text: Column) -> Column:
    """Parse numbers like ``$1,234.50``, ``1.234,50 EUR`` or ``(3.00)`` to four decimal places.

    The last dot or comma is the decimal separator, unless exactly three digits follow it. A minus
    sign or an opening parenthesis anywhere makes the number negative.
    """
    span = replace(
        replace(regexp_extract(text, _DIGIT_SPAN_PATTERN, 1), lit(" ")), lit("'")
    )
    digits = replace(
        regexp_replace(span, _THOUSANDS_SEPARATOR_PATTERN, ""), lit(","), lit(".")
    )
    sign = when(text.contains("-") | text.contains("("), "-").otherwise("")
    plain = when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
    return plain.when(text.rlike(_DIGIT_SPAN_PATTERN), concat(sign, digits)).try_cast(
        MEASURE_TYPE
    )


def printed_integer(text: Column) -> Column:
    """Parse a string of one to nine digits as an integer."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def parse_currency(text: Column, aliases: Mapping[str, str]) -> Column:
    """Resolve a name or symbol via ``aliases`` (lowercase keys), or accept a three-letter code."""
    code = when(text.rlike(r"\A[A-Za-z]{3}\z"), upper(text))
    return coalesce(translate(lower(text), aliases), code)
