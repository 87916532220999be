"""Queries for individual parsing and extraction steps, and extraction quality reports."""

from pyspark.sql import DataFrame, SparkSession

from docledger.analytics import extraction_quality
from docledger.decoders import Decoder
from docledger.decoders.scans import needs_recognition
from docledger.learning.label_matcher import LabelMatcher
from docledger.operators import conversion, extract, headers
from docledger.operators.ingest import ingest
from docledger.operators.model_extraction import ResponseCache, Model
from docledger.operators.parse import parse_documents, flatten_parse_results
from docledger.queries import inputs
from docledger.sources.scratch import create_scratch_dir
from docledger.sources.vocabulary import Vocabulary


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the type of each parsed document from its title."""
    aliases = inputs.read(spark, data_dir, inputs.VALUE_ALIASES)
    vocabulary = Vocabulary.from_tables(value_aliases=aliases)
    return extract.classify_documents(inputs.read_parsed(spark, data_dir), vocabulary)


def extract_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw value and page number of each header field."""
    return extract.labelled_fields(
        inputs.read_parsed(spark, data_dir),
        inputs.load_label_vocabulary(spark, data_dir),
    )


def extract_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items from each document's tables."""
    return extract.line_items(
        inputs.read_parsed(spark, data_dir),
        inputs.load_label_vocabulary(spark, data_dir),
    )


def canonical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw date, amount and currency strings to dates, numbers and currency codes."""
    vocabulary = inputs.vocabulary(spark, data_dir)
    fields = extract.labelled_fields(inputs.read_parsed(spark, data_dir), vocabulary)
    return extract.extract_canonical_values(fields, vocabulary)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored extraction to cleaned, typed header fields."""
    return inputs.load_headers(spark, data_dir).select(
        "document_id", "source_file_path", *headers.BUSINESS_COLUMNS
    )


def mask_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method with card numbers masked."""
    return headers.mask_payment_methods(inputs.load_headers(spark, data_dir))


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted values that cannot be cast and would fail a run in strict mode."""
    return conversion.conversion_failures(inputs.read_extracted(spark, data_dir))


def parse_scanned_documents(
    spark: SparkSession, data_dir: str, decoder: Decoder = needs_recognition
) -> DataFrame:
    """Parse every file, falling back to ``decoder`` for files without a text layer.

    Pass an OCR decoder to read those files. By default each yields an error row, never partial text.
    """
    bronze = ingest(inputs.read(spark, data_dir, inputs.FIRST_DELIVERY))
    return flatten_parse_results(parse_documents(bronze, scan_decoder=decoder))


def extract_fields_with_model(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Extract fields from the parsed documents, calling ``model`` once per distinct document.

    The default model tolerates misread labels and missing colons. Pass a persistent ``store_path``
    to cache responses across runs.
    """
    vocabulary = inputs.load_label_vocabulary(spark, data_dir)
    cache = ResponseCache(
        spark,
        store_path or create_scratch_dir(spark),
        model or LabelMatcher(vocabulary),
        vocabulary,
    )
    return conversion.select_extracted_fields(
        cache.extract(inputs.read_parsed(spark, data_dir))
    )


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that appear in documents but are missing from the vocabulary."""
    return extraction_quality.unknown_labels(
        inputs.read_parsed(spark, data_dir),
        inputs.load_label_vocabulary(spark, data_dir),
    )


def extraction_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the stored extractions."""
    return extraction_quality.profile_schema_drift(
        inputs.read_extracted(spark, data_dir)
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each field by document type."""
    return extraction_quality.compute_field_fill_rates(
        inputs.load_headers(spark, data_dir)
    )


def extraction_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting extracted values across identical files."""
    return extraction_quality.find_extraction_conflicts(
        inputs.read_extracted(spark, data_dir)
    )


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rule-based extraction against reviewers' labels."""
    return extraction_quality.evaluate_extraction_accuracy(
        inputs.read_parsed(spark, data_dir),
        inputs.read(spark, data_dir, inputs.REVIEWS),
        inputs.vocabulary(spark, data_dir),
    )
