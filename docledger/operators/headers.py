"""Silver headers: cast and normalize fields, recalculate totals and assign a validation status."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    lower,
    struct,
    trim,
    upper,
)

from docledger.functions.answers import get_line_items
from docledger.functions.binding import with_columns_evaluated_once
from docledger.functions.masking import mask_card_numbers
from docledger.functions.measures import zero_if_null
from docledger.functions.rules import Rules, first_matching_outcome
from docledger.operators.conversion import (
    EXTRACTION_COLUMN,
    header_value,
    with_parsed_extraction,
)
from docledger.scaling.joins import lookup
from docledger.schema import (
    BUSINESS_TYPES,
    DEFAULT_TOLERANCE,
    FILE_COLUMNS,
    HEADER_FIELDS,
    HEADER_NAMES,
    MONEY_TYPE,
    NUMBER_FIELD_BY_TYPE,
    VALID,
)

# Candidate fields for the business document number, in order of precedence.
_NUMBER_FIELDS = ("document_number", *NUMBER_FIELD_BY_TYPE.values())
_AMOUNT_FIELDS = tuple(field.name for field in HEADER_FIELDS if field.kind == "number")
_VALIDATED_COLUMNS = ("document_type", "business_document_number", *_AMOUNT_FIELDS)
_REVIEW_COLUMN = "_review"

# Normalization steps per field. Issuers write discounts with either sign, but a discount always
# reduces the total.
_FIELD_NORMALIZERS = {
    "document_type": (trim, lower),
    "currency": (trim, upper),
    "discount_amount": (F.abs,),
    **dict.fromkeys((*_NUMBER_FIELDS, "seller_name", "buyer_name"), (trim,)),
}

BUSINESS_COLUMNS = ("document_type", "business_document_number", *HEADER_NAMES[1:])
PAYLOAD_COLUMNS = ("line_items", "parsed_document", "extracted_document")
DOCUMENT_COLUMNS = (
    *FILE_COLUMNS,
    "ingested_at",
    "parsed_at",
    "extracted_at",
    "processed_at",
    *BUSINESS_COLUMNS,
    "calculated_total",
    "total_variance",
    "validation_status",
    *PAYLOAD_COLUMNS,
)


def normalize_headers(extracted: DataFrame, strict: bool = False) -> DataFrame:
    """Add the :data:`BUSINESS_COLUMNS` and ``line_items`` from each extraction.

    Values that cannot be cast become null, so a malformed record never stops a stream. With
    ``strict``, they fail the job instead.
    """
    return (
        with_parsed_extraction(extracted, strict)
        .withColumns(_normalized_columns())
        .drop(EXTRACTION_COLUMN)
    )


def validate_documents(
    extracted: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    strict: bool = False,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Normalize and validate each extraction, returning all :data:`DOCUMENT_COLUMNS`.

    Fields used by the validation rules are evaluated once. Other fields are evaluated only if
    selected downstream. ``corrections`` has one row of header fields per ``document_id``; its
    non-null values override the extracted ones.
    """
    if corrections is not None:
        overrides = corrections.select(
            "document_id", struct(*HEADER_NAMES).alias(_REVIEW_COLUMN)
        )
        extracted = lookup(extracted, overrides, ["document_id"])
    other_columns = dict(_normalized_columns(corrections is not None))
    validated_columns = {name: other_columns.pop(name) for name in _VALIDATED_COLUMNS}
    return (
        with_columns_evaluated_once(
            with_parsed_extraction(extracted, strict), **validated_columns
        )
        .withColumns(other_columns | _total_check_columns())
        .withColumn(
            "validation_status", first_matching_outcome(header_rules(tolerance), VALID)
        )
        .withColumn("processed_at", current_timestamp())
        .selectExpr(*DOCUMENT_COLUMNS)
    )


def header_rules(tolerance: Decimal = DEFAULT_TOLERANCE) -> Rules:
    """Return the rules that exclude a document from gold. Decimal overflow counts as a mismatch."""
    document_type = col("document_type")
    total = col("total_amount")
    is_within_tolerance = coalesce(col("total_variance") <= tolerance, lit(False))
    return {
        "MISSING_DOCUMENT_TYPE": document_type.isNull(),
        "UNSUPPORTED_DOCUMENT_TYPE": ~document_type.isin(*BUSINESS_TYPES),
        "MISSING_DOCUMENT_NUMBER": isnull("business_document_number"),
        "MISSING_TOTAL_AMOUNT": total.isNull(),
        "INVALID_TOTAL_AMOUNT": total < 0,
        "TOTAL_MISMATCH": total.isNotNull() & ~is_within_tolerance,
    }


def mask_payment_methods(headers: DataFrame) -> DataFrame:
    """Return non-null payment methods with card numbers masked, plus a ``was_masked`` flag."""
    payment_method = col("payment_method")
    masked = mask_card_numbers(payment_method)
    return headers.filter(payment_method.isNotNull()).select(
        "document_id",
        "source_file_path",
        masked.alias("payment_method"),
        (masked != payment_method).alias("was_masked"),
    )


@cache
def _normalized_columns(reviewed: bool = False) -> dict[str, Column]:
    values = {field.name: header_value(field) for field in HEADER_FIELDS}
    if reviewed:
        values = {
            name: coalesce(col(_REVIEW_COLUMN)[name], value)
            for name, value in values.items()
        }
    for name, normalizers in _FIELD_NORMALIZERS.items():
        for normalize in normalizers:
            values[name] = normalize(values[name])
    return values | {
        "business_document_number": coalesce(
            *[values[name] for name in _NUMBER_FIELDS]
        ),
        "line_items": get_line_items(col(EXTRACTION_COLUMN)),
    }


@cache
def _total_check_columns() -> dict[str, Column]:
    gross_amount = (
        zero_if_null("subtotal")
        + zero_if_null("tax_amount")
        + zero_if_null("shipping_amount")
    )
    calculated_total = (gross_amount - zero_if_null("discount_amount")).try_cast(
        MONEY_TYPE
    )
    variance = F.abs(col("total_amount") - calculated_total).try_cast(MONEY_TYPE)
    return {"calculated_total": calculated_total, "total_variance": variance}
