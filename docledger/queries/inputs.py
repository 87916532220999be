"""Input table readers and shared preparation steps for the queries."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros, when

from docledger.operators import gold
from docledger.operators.headers import normalize_headers, validate_documents
from docledger.plans.job import DocumentJob
from docledger.plans.target import Settings, Target
from docledger.sources.archive import unpack_files
from docledger.sources.datasets import Dataset
from docledger.sources.scratch import create_scratch_dir
from docledger.sources.vocabulary import Vocabulary

FIRST_DELIVERY = "inbox_files"
SECOND_DELIVERY = "later_files"
DELIVERIES = (FIRST_DELIVERY, SECOND_DELIVERY)
PARSED = "parsed_documents"
EXTRACTED = "extracted_documents"
SETTLEMENTS = "settlement_documents"
REVIEWS = "document_reviews"
LINE_LABELS = "line_labels"
FIELD_LABELS = "field_labels"
VALUE_ALIASES = "value_aliases"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return Dataset(data_dir, name).read(spark)


def read_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed documents, the input to extraction."""
    return read(spark, data_dir, PARSED)


def read_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted documents, the input to validation."""
    return read(spark, data_dir, EXTRACTED)


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary of field labels, document titles and currency names."""
    return Vocabulary.from_tables(
        read(spark, data_dir, FIELD_LABELS), read(spark, data_dir, VALUE_ALIASES)
    )


def load_label_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load a vocabulary of field labels only, without value aliases."""
    return Vocabulary.from_tables(read(spark, data_dir, FIELD_LABELS))


def load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracted documents as normalized, typed headers."""
    return normalize_headers(read_extracted(spark, data_dir))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``silver_documents`` rows from the extracted documents."""
    return validate_documents(read_extracted(spark, data_dir))


def load_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``gold_documents`` rows from the extracted documents."""
    return gold.valid_documents(load_documents(spark, data_dir))


def load_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``gold_vendor_spend`` rows from the extracted documents."""
    return gold.vendor_spend(load_valid_documents(spark, data_dir))


def create_scratch_target(spark: SparkSession) -> Target:
    """Create an empty target environment in a scratch directory."""
    scratch_dir = create_scratch_dir(spark)
    return Target(
        f"{scratch_dir}/inbox", f"docledger_{uuid.uuid4().hex}", f"{scratch_dir}/tables"
    )


def create_job_from_parsed(
    spark: SparkSession,
    data_dir: str,
    vocab: Vocabulary,
    tables: Sequence[str] | None = None,
) -> DocumentJob:
    """Create a job on a scratch target with the parsed documents as its input."""
    sources = {"silver_parsed_documents": Dataset(data_dir, PARSED)}
    return DocumentJob(
        spark,
        create_scratch_target(spark),
        Settings(vocab),
        given=sources,
        tables=tables,
    )


def stage_delivery(
    spark: SparkSession, data_dir: str, delivery: str, target: Target
) -> None:
    """Unpack an archived delivery into the target's source directory."""
    unpack_files(read(spark, data_dir, delivery), target.source_path)


def run_after_each_delivery(
    job: DocumentJob, data_dir: str, deliveries: Sequence[str | None]
) -> Column:
    """Stage each delivery and run the job. A ``None`` entry runs it with no new files.

    Return a column that maps a row's ``ingested_at`` to its 1-based ingestion run number.
    """
    ingested_at = unix_micros("ingested_at")
    run_cases = []
    for run_number, delivery in enumerate(deliveries, 1):
        if delivery:
            stage_delivery(job.spark, data_dir, delivery, job.target)
        job.update()
        (max_ingested_at,) = (
            job.read("bronze_documents").agg(F.max(ingested_at)).first()
        )
        run_cases.append(when(ingested_at <= lit(max_ingested_at), run_number))
    return coalesce(*run_cases)
