"""Operators for correcting or re-extracting a subset of the stored documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from docledger.operators.gold import valid_documents
from docledger.scaling.joins import lookup
from docledger.schema import HEADER_FIELDS, MONEY_TYPE

_STORED_TYPES = {"date": "date", "number": MONEY_TYPE}


def merge_reviews(existing: DataFrame | None, reviews: DataFrame) -> DataFrame:
    """Upsert ``reviews`` into the existing corrections, returning one row per ``document_id``.

    Each header field holds its latest non-null label, or null if it has none. ``reviews`` may
    contain any subset of the header fields. Conflicts between its rows resolve to the maximum label.
    """
    label_columns = [
        (reviews[field.name] if field.name in reviews.columns else lit(None))
        .try_cast(_STORED_TYPES.get(field.kind, "string"))
        .alias(field.name)
        for field in HEADER_FIELDS
    ]
    labels = reviews.select("document_id", *label_columns, lit(True).alias("is_new"))
    if existing is not None:
        labels = labels.unionByName(existing.withColumn("is_new", lit(False)))
    latest_labels = [
        F.max(when(isnotnull(name), struct("is_new", name)))[name].alias(name)
        for name, _, _ in HEADER_FIELDS
    ]
    return labels.groupBy("document_id").agg(*latest_labels)


def get_valid_extractions(documents: DataFrame) -> DataFrame:
    """Return one row per valid document path, with its stored extraction in the ``kept`` struct."""
    extraction_struct = struct("extracted_document", "extracted_at").alias("kept")
    extractions = valid_documents(documents).select(
        "source_file_path", extraction_struct
    )
    return extractions.dropDuplicates(["source_file_path"])


def extract_or_reuse(
    parsed: DataFrame,
    valid_extractions: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``extract`` to ``parsed``, reusing results from :func:`get_valid_extractions` by path.

    The parsed text of reused rows is nulled out during ``extract``, so they incur no rule
    evaluation or model calls.
    """
    is_reused = isnotnull("kept")
    parsed_document = col("parsed_document")
    masked = lookup(parsed, valid_extractions, ["source_file_path"]).withColumns(
        {"whole": parsed_document, "parsed_document": when(~is_reused, parsed_document)}
    )
    extraction_columns = [
        when(is_reused, col("kept")[name]).otherwise(col(name)).alias(name)
        for name in ("extracted_document", "extracted_at")
    ]
    restored = extract(masked).withColumn("parsed_document", col("whole"))
    return restored.select(*parsed.columns, *extraction_columns)
