"""Bronze layer: ingest supported files and assign each a content-based document ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, octet_length

from docledger.functions.paths import content_id, file_extension, file_name, is_hidden
from docledger.functions.rules import Rules, first_matching_outcome

# File formats ingested from the watched directory.
SUPPORTED_EXTENSIONS = (
    "pdf",
    "png",
    "jpg",
    "jpeg",
    "tif",
    "tiff",
    "doc",
    "docx",
    "ppt",
    "pptx",
)


def drop_rules(extensions: Sequence[str] = SUPPORTED_EXTENSIONS) -> Rules:
    """Return the rules that exclude a file from ingestion, keyed by reason."""
    return {
        "HIDDEN": is_hidden("path"),
        "EMPTY": octet_length("content") == 0,
        "UNSUPPORTED_EXTENSION": ~file_extension("path").isin(*extensions),
    }


def ingest(
    files: DataFrame, extensions: Sequence[str] = SUPPORTED_EXTENSIONS
) -> DataFrame:
    """Return one row per accepted file. Files with identical content share a ``document_id``."""
    return files.filter(first_matching_outcome(drop_rules(extensions)).isNull()).select(
        content_id("content").alias("document_id"),
        col("path").alias("source_file_path"),
        file_name("path").alias("source_file_name"),
        file_extension("path").alias("file_extension"),
        octet_length("content").cast("long").alias("file_size_bytes"),
        col("modification_time").alias("source_modified_at"),
        col("content").alias("document_content"),
        current_timestamp().alias("ingested_at"),
    )
