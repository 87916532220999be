"""Text feature extraction for the document models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
)

from docledger.operators.parse import ELEMENTS
from docledger.schema import TEXT

# A label ends at a colon, or at two or more spaces if OCR dropped the colon.
_LABELLED_LINE_PATTERN = r"(?s)\A *+([^:]*+(?=:)|.*?\S(?=  ++\S)|):?(.*)"


def text_lines() -> Column:
    """Split each non-blank text line into a lowercase ``label`` (may be empty) and a ``value``."""

    def split_line(text: Column) -> Column:
        label, value = (
            trim(regexp_extract(text, _LABELLED_LINE_PATTERN, group))
            for group in (1, 2)
        )
        return struct(lower(label).alias("label"), value.alias("value"))

    lines = F.filter(ELEMENTS, lambda e: (e["type"] == TEXT) & (trim(e["text"]) != ""))
    return transform(lines["text"], split_line)


def words(text: Column) -> Column:
    """Extract words of two or more letters."""
    return regexp_extract_all(text, lit(r"\p{L}{2,}"), 0)


def char_ngrams(text: Column) -> Column:
    """Extract 4-grams of letters and spaces, which are robust to typos and OCR errors."""
    normalized = regexp_replace(concat(lit(" "), text, lit(" ")), r"\P{L}+", " ")
    return regexp_extract_all(normalized, lit("(?=(....))"), 1)


def word_shape(value: Column) -> Column:
    """Reduce a value to its shape, e.g. ``INV-9`` for a document number or ``a`` for a name.

    Short prefixes are preserved because they distinguish types of document number.
    """
    digits_collapsed = regexp_replace(value, r"[0-9][0-9.,']*+", "9")
    return regexp_replace(digits_collapsed, r"\p{L}{4}[^0-9]*+", "a")
