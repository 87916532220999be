"""Reports on documents that fail validation or pass with data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from docledger.analytics import validation
from docledger.plans.review import publish_review_table
from docledger.queries import inputs


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows excluded from gold to a review table; return them without the raw extraction."""
    rejected = publish_review_table(
        inputs.load_documents(spark, data_dir), inputs.create_scratch_target(spark)
    )
    return rejected.drop("extracted_document")


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize document and line item validation failures per vendor."""
    return validation.build_vendor_quality_scorecard(
        inputs.load_documents(spark, data_dir)
    )


def total_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely cause of each total that does not add up."""
    return validation.diagnose_total_mismatches(inputs.load_documents(spark, data_dir))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how alternative tolerances affect which documents qualify for the gold layer."""
    return validation.sweep_tolerances(inputs.load_documents(spark, data_dir))


def lines_versus_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid document's line items sum to its subtotal."""
    return validation.check_line_subtotals(inputs.load_documents(spark, data_dir))
