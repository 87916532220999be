"""Typed accessors for the JSON extraction answer stored for each document.

An answer looks like ``{"response": {"<field>": {"value": ...}, "line_items": [{"<item field>":
{"value": ...}}]}}``. Model output is unreliable, so every accessor returns null for missing or
malformed values instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_substr,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from docledger.functions.binding import let
from docledger.functions.keys import translate

RESPONSE_PATH = "$[0].response"
ITEMS_PATH = f"{RESPONSE_PATH}.line_items"

# Matches a JSON number or a quoted numeric string. Only JSON numbers may have an exponent.
_NUMBER_PATTERN = (
    r"\A-?[0-9]++(?:\.[0-9]++)?(?:E-?[0-9]{1,3})?\z"
    r'|(?<=\A") *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *(?="\z)'
)
_TIME_OF_DAY_PATTERN = r"[T ] *[0-9]{1,2}(?::[0-9]{1,2}){1,2}|T(?:[0-9]{2}){1,3}"
_TIMEZONE_PATTERN = r"(?: ?[A-Z]{1,5})?(?: ?[+-][0-9]{1,2}(?::?[0-9]{2})?)?"
_TIME_PATTERN = (
    rf"(?:{_TIME_OF_DAY_PATTERN})(?:[.,][0-9]+)?(?: ?[AaPp][Mm])?{_TIMEZONE_PATTERN}"
)
_DATE_PATTERN = rf"\A *(?!0000)[0-9]{{4}}(?:-[0-9]{{1,2}}(?:-[0-9]{{1,2}}(?:{_TIME_PATTERN})?)?)? *\z"

# Maps Spark variant type names to JSON types.
_JSON_KINDS = {
    "VOID": "null",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_answer(text: Column | str) -> Column:
    """Parse an answer into the variant that this module's paths expect, or null if invalid JSON.

    Spark ignores anything after the first JSON value. To reject trailing content, the text is
    wrapped in an array whose second element must be its checksum, which trailing text cannot forge.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), checksum, lit('"]')))
    return let(
        wrapped, lambda parsed: when(text_at(parsed, "$[1]") == checksum, parsed)
    )


def header_path(field_name: str) -> str:
    """Return the JSON path of a header field in a parsed answer."""
    return f"{RESPONSE_PATH}.{field_name}.value"


def item_path(field_name: str) -> str:
    """Return the JSON path of a field within one element of :func:`get_line_items`."""
    return f"$.{field_name}.value"


def get_line_items(answer: Column) -> Column:
    """Return the line items as an array of variants, or null if they are not a JSON array."""
    return try_variant_get(answer, ITEMS_PATH, "array<variant>")


def text_at(node: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string, serializing non-string values as JSON."""
    return try_variant_get(node, path, "string")


def date_at(node: Column, path: str) -> Column:
    """Extract a valid ``YYYY``, ``YYYY-M`` or ``YYYY-M-D`` date, ignoring any time component."""
    return regexp_substr(text_at(node, path), lit(_DATE_PATTERN)).try_cast("date")


def extract_decimal(node: Column, path: str, decimal_type: str) -> Column:
    """Parse a number or numeric string from its JSON text, rounding half-up; null on overflow."""
    json_text = to_json(try_variant_get(node, path, "variant"))
    return regexp_substr(json_text, lit(_NUMBER_PATTERN)).try_cast(decimal_type)


def integer_at(node: Column, path: str) -> Column:
    """Extract a digit string or number as an int, truncating any fraction; null on overflow."""
    is_digits = coalesce(text_at(node, path), lit("0")).rlike(r"\A[0-9]+\z")
    is_number = json_kind(try_variant_get(node, path, "variant")) == "number"
    return when(is_digits | is_number, try_variant_get(node, path, "int"))


def json_kind(node: Column) -> Column:
    """Return the JSON type (null, string, number, boolean, array, object); SQL null if missing."""
    return translate(regexp_extract(schema_of_variant(node), "^[A-Z]+", 0), _JSON_KINDS)
