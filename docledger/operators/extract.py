"""Rule-based extraction of titles, ``Label: value`` lines and item tables using a vocabulary.

All logic is built from array expressions over a single document's elements. It needs no shuffle,
state or Python UDF, and works the same in batch and streaming queries.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    current_timestamp,
    flatten,
    forall,
    get,
    inline,
    instr,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    posexplode,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)

from docledger.functions.binding import with_columns_evaluated_once, let
from docledger.functions.keys import non_blank, translate
from docledger.functions.masking import mask_card_numbers
from docledger.functions.printed import (
    parse_currency,
    printed_date,
    printed_integer,
    printed_number,
)
from docledger.operators.parse import ELEMENTS, has_elements
from docledger.schema import OTHER, NUMBER_FIELD_BY_TYPE, TABLE_ROW, TEXT, Field
from docledger.sources.vocabulary import Vocabulary

_ROW_KEYS = ("document_id", "source_file_path")


def extract_fields(parsed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``extracted_document`` (header fields and line items as JSON) and ``extracted_at``."""
    return serialize_extractions(
        with_columns_evaluated_once(parsed, findings=_build_findings(vocabulary)),
        vocabulary,
    )


def serialize_extractions(
    raw_extractions: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Replace the ``findings`` column with ``extracted_document`` and ``extracted_at``.

    ``findings`` holds the ``document_type`` and the raw text, keyed by field name, of the header
    ``fields`` and each of the ``items``. The output JSON uses ISO dates, currency codes and plain
    numbers, with card numbers masked in the payment method.
    """
    return raw_extractions.withColumns(
        {
            "extracted_document": _build_extraction(vocabulary),
            "extracted_at": current_timestamp(),
        }
    ).drop("findings")


def classify_documents(parsed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's type and the title used to classify it.

    A title must match an entire line, so an invoice that mentions its purchase order is still
    classified as an invoice.
    """
    with_title = parsed.withColumn("title", _find_title(vocabulary))
    document_type = _document_type(col("title"), vocabulary)
    return with_title.select(*_ROW_KEYS, document_type.alias("document_type"), "title")


def labelled_fields(parsed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per document and header field, with the first match's raw value and page."""
    kind_by_label = {
        label: field.kind for label, field in vocabulary.header_labels.items()
    }
    return parsed.select(*_ROW_KEYS, inline(_first_match_per_field(vocabulary))).select(
        *_ROW_KEYS,
        "field_name",
        translate(col("label"), kind_by_label).alias("field_type"),
        "raw_value",
        "page",
    )


def extract_canonical_values(fields: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse the date, number and currency rows of :func:`labelled_fields` into typed columns."""
    column_by_kind = {
        "date": "date_value",
        "number": "number_value",
        "currency": "currency_code",
    }
    kind = col("field_type")
    raw_value = col("raw_value")
    return fields.filter(kind.isin(*column_by_kind)).select(
        *_ROW_KEYS,
        "field_name",
        "raw_value",
        *[
            when(kind == name, _convert(raw_value, name, vocabulary)).alias(column)
            for name, column in column_by_kind.items()
        ],
    )


def line_items(parsed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one typed row per line item, supporting any column order and multi-page tables."""
    items = parsed.select(
        *_ROW_KEYS, posexplode(item_cells(vocabulary)).alias("offset", "cells")
    )
    cells = col("cells")
    return items.select(
        *_ROW_KEYS,
        (col("offset") + 1).alias("line_position"),
        cells["_page"].alias("page"),
        *[value.alias(name) for name, value in _item_values(cells, vocabulary).items()],
    )


def unreadable_fields(vocabulary: Vocabulary, field_names: Sequence[str]) -> Column:
    """Return an array of the header fields in ``field_names`` that are missing or fail to parse."""
    kind_by_name = {field.name: field.kind for field in vocabulary.header_fields}

    def name_if_unreadable(matches: Column, name: str) -> Column:
        raw_value = _lookup_by_key(matches["field_name"], name, matches["raw_value"])
        return when(_convert(raw_value, kind_by_name[name], vocabulary).isNull(), name)

    return let(
        _first_match_per_field(vocabulary),
        lambda matches: array_compact(
            array(*[name_if_unreadable(matches, name) for name in field_names])
        ),
    )


def labelled_lines() -> Column:
    """Parse ``Label: value`` lines into a lowercase ``label``, a ``raw_value`` and a ``page``."""

    def parse_line(element: Column) -> Column:
        text = element["text"]
        return struct(
            lower(trim(substring_index(text, ":", 1))).alias("label"),
            trim(substr(text, instr(text, ":") + 1)).alias("raw_value"),
            element["page"].alias("page"),
        )

    with_colon = F.filter(
        ELEMENTS, lambda e: (e["type"] == TEXT) & e["text"].contains(":")
    )
    return F.filter(
        transform(with_colon, parse_line), lambda line: line["raw_value"] != ""
    )


@lru_cache(maxsize=8)
def _build_findings(vocabulary: Vocabulary) -> Column:
    field_entries = transform(
        _first_match_per_field(vocabulary),
        lambda match: struct(match["field_name"], match["raw_value"]),
    )
    return struct(
        _document_type(_find_title(vocabulary), vocabulary).alias("document_type"),
        map_from_entries(field_entries).alias("fields"),
        item_cells(vocabulary).alias("items"),
    )


@lru_cache(maxsize=8)
def _build_extraction(vocabulary: Vocabulary) -> Column:
    items = transform(
        "findings.items",
        lambda item: struct(*_wrap_in_value_structs(_item_values(item, vocabulary))),
    )
    response = struct(
        *_wrap_in_value_structs(_header_values(vocabulary)), items.alias("line_items")
    )
    response_json = to_json(
        struct(response.alias("response")), {"ignoreNullFields": "false"}
    )
    return when(isnotnull("findings"), response_json)


def _map_labels_to_field_names(labels: Mapping[str, Field]) -> dict[str, str]:
    return {label: field.name for label, field in labels.items()}


def _find_title(vocabulary: Vocabulary) -> Column:
    def is_title(element: Column) -> Column:
        return (element["type"] == TEXT) & lower(trim(element["text"])).isin(
            *vocabulary.titles
        )

    return get(F.filter(ELEMENTS, is_title), 0)["text"]


def _document_type(title: Column, vocabulary: Vocabulary) -> Column:
    matched_type = translate(lower(trim(title)), vocabulary.titles)
    return when(has_elements(), coalesce(matched_type, lit(OTHER)))


def _first_match_per_field(vocabulary: Vocabulary) -> Column:
    """Return the first :func:`labelled_lines` match per header field, with its ``field_name``."""
    name_by_label = _map_labels_to_field_names(vocabulary.header_labels)
    mapped_lines = transform(
        labelled_lines(),
        lambda line: line.withField(
            "field_name", translate(line["label"], name_by_label)
        ),
    )
    return let(
        mapped_lines,
        lambda lines: let(
            lines["field_name"],
            lambda field_names: transform(
                array_compact(array_distinct(field_names)),
                lambda name: _lookup_by_key(field_names, name, lines),
            ),
        ),
    )


def _lookup_by_key(keys: Column, key: Column | str, values: Column) -> Column:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null."""
    return get(values, array_position(keys, key).cast("int") - 1)


def item_cells(vocabulary: Vocabulary) -> Column:
    """Return a document's line items as structs of ``_page`` and the raw text of each item field.

    A header row defines the columns for all rows up to the next header. Rows whose cell count
    differs from their header's are skipped.
    """
    name_by_label = _map_labels_to_field_names(vocabulary.column_labels)

    def parse_row(element: Column, index: Column) -> Column:
        cells = transform(split(element["text"], r"\|"), lambda cell: trim(cell))
        return struct(
            index.alias("place"), element["page"].alias("page"), cells.alias("cells")
        )

    def is_header_row(row: Column) -> Column:
        return forall(row["cells"], lambda cell: lower(cell).isin(*name_by_label))

    def build_item(row: Column, columns: Column) -> Column:
        field_names = [field.name for field in vocabulary.item_fields]
        cells = [
            _lookup_by_key(columns, name, row["cells"]).alias(name)
            for name in field_names
        ]
        return struct(row["page"].alias("_page"), *cells)

    def extract_table_items(
        rows: Column, header: Column, next_header: Column
    ) -> Column:
        end = coalesce(next_header["place"], array_size(rows))
        body = F.slice(rows, header["place"] + 2, end - header["place"] - 1)
        column_count = array_size(header["cells"])
        items = F.filter(body, lambda row: array_size(row["cells"]) == column_count)
        return let(
            transform(
                header["cells"], lambda cell: translate(lower(cell), name_by_label)
            ),
            lambda columns: transform(items, lambda row: build_item(row, columns)),
        )

    def extract_all_items(rows: Column) -> Column:
        return let(
            F.filter(rows, is_header_row),
            lambda headers: flatten(
                transform(
                    headers,
                    lambda h, i: extract_table_items(rows, h, get(headers, i + 1)),
                )
            ),
        )

    table_rows = F.filter(
        ELEMENTS, lambda e: (e["type"] == TABLE_ROW) & e["text"].isNotNull()
    )
    return let(transform(table_rows, parse_row), extract_all_items)


def _convert(raw_value: Column, kind: str, vocabulary: Vocabulary) -> Column:
    if kind == "currency":
        return parse_currency(raw_value, vocabulary.currencies)
    parsers = {
        "date": printed_date,
        "number": printed_number,
        "integer": printed_integer,
    }
    return parsers.get(kind, non_blank)(raw_value)


def _header_values(vocabulary: Vocabulary) -> dict[str, Column]:
    document_type = col("findings.document_type")
    raw_fields = col("findings.fields")
    values = {
        field.name: _convert(raw_fields[field.name], field.kind, vocabulary)
        for field in vocabulary.header_fields
    }
    fallback_numbers = [
        when(document_type == name, values[field])
        for name, field in NUMBER_FIELD_BY_TYPE.items()
    ]
    return values | {
        "document_type": document_type,
        "document_number": coalesce(values["document_number"], *fallback_numbers),
        "payment_method": mask_card_numbers(values["payment_method"]),
    }


def _item_values(raw_item: Column, vocabulary: Vocabulary) -> dict[str, Column]:
    return {
        f.name: _convert(raw_item[f.name], f.kind, vocabulary)
        for f in vocabulary.item_fields
    }


def _wrap_in_value_structs(values: Mapping[str, Column]) -> list[Column]:
    return [struct(value.alias("value")).alias(name) for name, value in values.items()]
