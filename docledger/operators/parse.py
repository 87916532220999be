"""Parse binary file content into pages of text on the executors, without a shuffle."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    current_timestamp,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type

from docledger.decoders import TEXT_DECODERS, Decoder
from docledger.scaling.ranking import first_per_key
from docledger.schema import FILE_COLUMNS, PARSED_DOCUMENT_SCHEMA, TABLE_ROW, TEXT

ELEMENTS = "parsed_document.elements"


def parse_documents(
    bronze: DataFrame,
    decoders: Mapping[str, Decoder] = TEXT_DECODERS,
    scan_decoder: Decoder | None = None,
) -> DataFrame:
    """Replace each file's binary content with a ``parsed_document`` column.

    The decoder is selected from ``decoders`` by file extension. ``scan_decoder``, typically OCR,
    is a fallback used only when that yields no text. If both fail, the row has an ``error``.
    """
    arrow_type = to_arrow_type(PARSED_DOCUMENT_SCHEMA)

    @arrow_udf(PARSED_DOCUMENT_SCHEMA)
    def parse(extensions: pa.Array, contents: pa.Array) -> pa.Array:
        documents = [
            _parse_file(content.as_py(), [decoders.get(extension), scan_decoder])
            for extension, content in zip(extensions.to_pylist(), contents, strict=True)
        ]
        return pa.array(documents, arrow_type)

    return bronze.select(
        *FILE_COLUMNS,
        "ingested_at",
        parse("file_extension", "document_content").alias("parsed_document"),
        current_timestamp().alias("parsed_at"),
    )


def has_elements() -> Column:
    """Return whether the parsed document has at least one element."""
    return coalesce(array_size(ELEMENTS) > 0, lit(False))


def parse_failed() -> Column:
    """Return whether parsing produced an error or no elements."""
    return col("parsed_document.error").isNotNull() | ~has_elements()


def get_readable_documents(parsed: DataFrame) -> DataFrame:
    """Deduplicate rows with parsed elements by ``document_id``, keeping the first by file path."""
    return first_per_key(
        parsed.where(has_elements()), ["document_id"], ["source_file_path"]
    )


def flatten_parse_results(parsed: DataFrame) -> DataFrame:
    """Flatten each parse result into a failure flag, error message, counts and full text."""
    elements = coalesce(ELEMENTS, array())
    return parsed.select(
        *FILE_COLUMNS,
        parse_failed().alias("parse_failed"),
        col("parsed_document.error").alias("parse_error"),
        col("parsed_document.page_count").alias("page_count"),
        array_size(elements).alias("element_count"),
        array_size(F.filter(elements, lambda e: e["type"] == TABLE_ROW)).alias(
            "table_row_count"
        ),
        array_join(f"{ELEMENTS}.text", "\n").alias("text"),
    )


def _parse_file(content: bytes, decoders: Sequence[Decoder | None]) -> dict:
    errors = []
    for decoder in filter(None, decoders):
        try:
            return _build_parsed_document(decoder(content))
        except (ImportError, FileNotFoundError, MemoryError):
            # Missing dependencies and out-of-memory errors are cluster problems, not bad files.
            raise
        except Exception as error:
            errors.append(f"{type(error).__name__}: {error}")
    message = "; ".join(errors) or "no decoder for this format"
    return {"error": message.encode("utf-8", "replace")}


def _build_parsed_document(pages: Sequence[Sequence[str]]) -> dict:
    lines = [
        (page, line)
        for page, page_lines in enumerate(pages, 1)
        for line in page_lines
        if line
    ]
    if not lines:
        raise ValueError("no text found")
    elements = [
        (
            index,
            page,
            TABLE_ROW if "|" in line else TEXT,
            line.encode("utf-8", "replace"),
        )
        for index, (page, line) in enumerate(lines)
    ]
    return {"page_count": len(pages), "elements": elements}
