"""Deduplicate documents that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from docledger.operators.gold import filter_by_type, valid_documents
from docledger.scaling.ranking import first_per_key

# Sort keys that order the copies of a document by arrival.
ARRIVAL_ORDER = ("ingested_at", "source_file_path")


def get_earliest_copies(documents: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each document, regardless of validation status."""
    return first_per_key(documents, ["document_id"], ARRIVAL_ORDER)


def get_valid_originals(
    documents: DataFrame, *document_types: str, deduplicated: bool = False
) -> DataFrame:
    """Deduplicate, then keep valid documents of the given types. Most reports start from this.

    Set ``deduplicated`` if ``documents`` already comes from :func:`get_earliest_copies`, so that
    several reports can share that step. The flag means the same in every report that accepts it.
    """
    originals = documents if deduplicated else get_earliest_copies(documents)
    return filter_by_type(valid_documents(originals), *document_types)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return a summary of each document's earliest copy, with its count of distinct file paths."""
    summary_columns = (
        "document_type",
        "business_document_number",
        "seller_name",
        "currency",
        "total_amount",
        "validation_status",
    )
    # Rows with the same path are identical. Deduplicating by path first reduces skew from
    # documents with many copies.
    distinct_copies = documents.select(
        "document_id", *ARRIVAL_ORDER, *summary_columns
    ).distinct()
    aggregated = distinct_copies.groupBy("document_id").agg(
        F.min(struct(*ARRIVAL_ORDER, *summary_columns)).alias("first"),
        count("*").alias("copy_count"),
    )
    return aggregated.select("document_id", "copy_count", "first.*").select(
        "document_id", "source_file_path", "ingested_at", "copy_count", *summary_columns
    )
