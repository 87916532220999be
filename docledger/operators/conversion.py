"""Cast extracted values to their target types and report conversion failures."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    assert_true,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from docledger.functions import answers
from docledger.functions.binding import with_columns_evaluated_once
from docledger.schema import HEADER_FIELDS, ITEM_FIELDS, MEASURE_TYPE, MONEY_TYPE, Field
from docledger.sources.vocabulary import Vocabulary

EXTRACTION_COLUMN = "_answer"

_FALLIBLE_KINDS = ("date", "number", "integer")

# Maps each value column of :func:`explode_extracted_values` to its data type and field kinds.
_VALUE_COLUMNS = {
    "text_value": ("string", ("string", "currency")),
    "number_value": (MEASURE_TYPE, ("number", "integer")),
    "date_value": ("date", ("date",)),
}


def extraction_json(extracted: DataFrame) -> Column:
    """Return ``extracted_document`` as a JSON string, serializing it if stored as a variant."""
    is_variant = isinstance(
        extracted.schema["extracted_document"].dataType, VariantType
    )
    return to_json("extracted_document") if is_variant else col("extracted_document")


def with_parsed_extraction(extracted: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the extraction JSON once and add it as :data:`EXTRACTION_COLUMN`.

    With ``strict``, the job fails on the first conversion failure and reports it in the error
    message (see :func:`conversion_failures`).
    """
    parsed = with_columns_evaluated_once(
        extracted,
        **{EXTRACTION_COLUMN: answers.parse_answer(extraction_json(extracted))},
    )
    if not strict:
        return parsed
    failure = to_json(get(_row_conversion_failures(), 0))
    message = format_string(
        "cannot convert a value of %s: %s", "source_file_path", failure
    )
    return parsed.filter(assert_true(failure.isNull(), message).isNull())


def header_value(field: Field, decimal_type: str = MONEY_TYPE) -> Column:
    """Return the typed value of a header field from :data:`EXTRACTION_COLUMN`."""
    return _read_typed_value(
        col(EXTRACTION_COLUMN),
        answers.header_path(field.name),
        field.kind,
        decimal_type,
    )


def item_value(item: Column, field: Field) -> Column:
    """Return a typed line item field, with scale 2 for ``amount`` and 4 for other decimals."""
    decimal_type = MONEY_TYPE if field.name == "amount" else MEASURE_TYPE
    return _read_typed_value(
        item, answers.item_path(field.name), field.kind, decimal_type
    )


def select_extracted_fields(
    extracted: DataFrame,
    passthrough_columns: Sequence[str] = ("document_id", "source_file_path"),
) -> DataFrame:
    """Select ``passthrough_columns`` and the extracted fields, typed but not normalized."""
    items = answers.get_line_items(col(EXTRACTION_COLUMN))
    return with_parsed_extraction(extracted).select(
        *passthrough_columns,
        *[
            header_value(field, MEASURE_TYPE).alias(field.name)
            for field in HEADER_FIELDS
        ],
        coalesce(array_size(items), lit(0)).alias("line_count"),
    )


def explode_extracted_values(extracted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per file path and non-null field value, including custom vocabulary fields."""

    def build_entries(
        node: Column, get_path: Callable, fields: Sequence[Field], position: Column
    ) -> Column:
        def build_entry(field: Field) -> Column:
            value = _read_typed_value(
                node, get_path(field.name), field.kind, MEASURE_TYPE
            )
            columns = [
                (value if field.kind in kinds else lit(None))
                .cast(data_type)
                .alias(name)
                for name, (data_type, kinds) in _VALUE_COLUMNS.items()
            ]
            name = lit(field.name).alias("field_name")
            return struct(position.cast("int").alias("line_position"), name, *columns)

        return array(*map(build_entry, fields))

    header_entries = build_entries(
        col(EXTRACTION_COLUMN), answers.header_path, vocabulary.header_fields, lit(None)
    )
    item_entries = transform(
        answers.get_line_items(col(EXTRACTION_COLUMN)),
        lambda item, offset: build_entries(
            item, answers.item_path, vocabulary.item_fields, offset + 1
        ),
    )
    entries = concat(header_entries, coalesce(flatten(item_entries), array()))
    file_extractions = extracted.select(
        "source_file_path",
        "document_id",
        extraction_json(extracted).alias("extracted_document"),
    )
    return (
        with_parsed_extraction(file_extractions.distinct())
        .select("source_file_path", "document_id", inline(entries))
        .select(
            "source_file_path",
            "line_position",
            "field_name",
            "document_id",
            *_VALUE_COLUMNS,
        )
        .dropna(how="all", subset=list(_VALUE_COLUMNS))
    )


def conversion_failures(extracted: DataFrame) -> DataFrame:
    """Return one row per file path and non-null raw value that becomes null when cast."""
    failures = with_parsed_extraction(extracted).select(
        "source_file_path", "document_id", inline(_row_conversion_failures())
    )
    return failures.select(
        "source_file_path", "field_name", "line_position", "document_id", "raw_value"
    ).distinct()


def _read_typed_value(node: Column, path: str, kind: str, decimal_type: str) -> Column:
    if kind == "number":
        return answers.extract_decimal(node, path, decimal_type)
    readers = {"date": answers.date_at, "integer": answers.integer_at}
    return readers.get(kind, answers.text_at)(node, path)


@cache
def _row_conversion_failures() -> Column:
    """Return a row's failures as structs of ``field_name``, ``line_position`` and ``raw_value``."""
    extraction = col(EXTRACTION_COLUMN)
    items = answers.get_line_items(extraction)

    def check_conversion(
        name: str, raw: Column, typed: Column, position: Column | None = None
    ) -> Column:
        details = struct(
            lit(name).alias("field_name"),
            lit(position).cast("int").alias("line_position"),
            raw.alias("raw_value"),
        )
        return when(typed.isNull() & raw.isNotNull(), details)

    def check_header_field(field: Field) -> Column:
        raw = answers.text_at(extraction, answers.header_path(field.name))
        return check_conversion(field.name, raw, header_value(field))

    def check_item(item: Column, offset: Column) -> Column:
        def check_item_field(field: Field) -> Column:
            raw = answers.text_at(item, answers.item_path(field.name))
            return check_conversion(
                field.name, raw, item_value(item, field), offset + 1
            )

        return array(
            *[
                check_item_field(field)
                for field in ITEM_FIELDS
                if field.kind in _FALLIBLE_KINDS
            ]
        )

    document_failures = array(
        check_conversion(
            "extracted_document", col("extracted_document").cast("string"), extraction
        ),
        check_conversion(
            "line_items", answers.text_at(extraction, answers.ITEMS_PATH), items
        ),
        *[
            check_header_field(field)
            for field in HEADER_FIELDS
            if field.kind in _FALLIBLE_KINDS
        ],
    )
    item_failures = coalesce(flatten(transform(items, check_item)), array())
    return array_compact(concat(document_failures, item_failures))
