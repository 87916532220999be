"""Mask payment card numbers in text before it is stored."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

MIN_CARD_NUMBER_LENGTH = 13
VISIBLE_DIGITS = 4

# A digit is masked if it is part of a card-length digit sequence that ends at least four digits
# later. All quantifiers are bounded, so matching takes linear time even on very long digit runs.
_CARD_DIGITS_PATTERN = "[0-9][ -]?" * (MIN_CARD_NUMBER_LENGTH - 1) + "[0-9]"
_MASKED_DIGIT_PATTERN = (
    f"[0-9](?=(?:[ -]?[0-9]){{{VISIBLE_DIGITS},{MIN_CARD_NUMBER_LENGTH - 1}}}"
    f"(?<={_CARD_DIGITS_PATTERN}))"
)


def mask_card_numbers(text: Column | str) -> Column:
    """Replace all but the last four digits of every run of 13 or more digits with ``*``.

    Digits may be separated by single spaces or hyphens, which are preserved. The checksum is not
    validated, since a card number with one misread digit is still sensitive.
    """
    return regexp_replace(text, _MASKED_DIGIT_PATTERN, "*")
