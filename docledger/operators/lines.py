"""Silver lines: one typed row per item, with quantity times price checked against the amount."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    trim,
)

from docledger.functions.binding import with_columns_evaluated_once
from docledger.functions.rules import first_matching_outcome
from docledger.operators.conversion import item_value
from docledger.schema import DEFAULT_TOLERANCE, ITEM_FIELDS, MONEY_TYPE, VALID

LINE_COLUMNS = (
    "document_id",
    "document_type",
    "business_document_number",
    "line_number",
    "description",
    "quantity",
    "unit_price",
    "line_amount",
    "calculated_line_amount",
    "line_amount_variance",
    "line_validation_status",
    "currency",
)

_VALIDATED_COLUMNS = ("description", "quantity", "unit_price", "line_amount")


def build_document_lines(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the :data:`LINE_COLUMNS` for every line item, regardless of validation status."""
    return validate_lines(documents, tolerance).select(*LINE_COLUMNS)


def normalize_lines(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``line_items`` into one row per item, with typed fields and the document's columns.

    ``line_position`` is 1-based and is the fallback for a missing ``line_number``. With
    ``keep_empty``, a document without items produces one row with a null position.
    """
    return (
        _explode_line_items(documents, keep_empty)
        .withColumns(_typed_line_columns())
        .drop("_offset", "_item")
    )


def validate_lines(
    documents: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    keep_empty: bool = False,
) -> DataFrame:
    """Return :func:`normalize_lines` rows with recalculated amounts and ``line_validation_status``.

    The amount check is skipped when quantity or unit price is null. Decimal overflow in their
    product counts as a mismatch.
    """
    other_columns = dict(_typed_line_columns())
    validated_columns = {name: other_columns.pop(name) for name in _VALIDATED_COLUMNS}
    calculated_amount = (col("quantity") * col("unit_price")).try_cast(MONEY_TYPE)
    variance = F.abs(col("line_amount") - calculated_amount).try_cast(MONEY_TYPE)
    has_quantity_and_price = isnotnull("quantity") & isnotnull("unit_price")
    is_within_tolerance = coalesce(col("line_amount_variance") <= tolerance, lit(False))
    rules = {
        "MISSING_DESCRIPTION": isnull("description"),
        "MISSING_LINE_AMOUNT": isnull("line_amount"),
        "LINE_AMOUNT_MISMATCH": has_quantity_and_price & ~is_within_tolerance,
    }
    amount_check_columns = {
        "calculated_line_amount": calculated_amount,
        "line_amount_variance": variance,
    }
    return (
        with_columns_evaluated_once(
            _explode_line_items(documents, keep_empty), **validated_columns
        )
        .withColumns(other_columns | amount_check_columns)
        .withColumn("line_validation_status", first_matching_outcome(rules, VALID))
        .drop("_offset", "_item")
    )


def _explode_line_items(documents: DataFrame, keep_empty: bool) -> DataFrame:
    explode = posexplode_outer if keep_empty else posexplode
    return documents.select("*", explode("line_items").alias("_offset", "_item")).drop(
        "line_items"
    )


@cache
def _typed_line_columns() -> dict[str, Column]:
    values = {field.name: item_value(col("_item"), field) for field in ITEM_FIELDS}
    position = col("_offset") + 1
    return {
        "line_position": position,
        "line_number": coalesce(values["line_number"], position),
        "description": trim(values["description"]),
        "quantity": values["quantity"],
        "unit_price": values["unit_price"],
        "line_amount": values["amount"],
    }
