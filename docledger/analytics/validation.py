"""Diagnose document validation failures and run additional data quality checks."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from docledger.functions.keys import vendor_key
from docledger.functions.measures import zero_if_null, safe_divide
from docledger.functions.rules import all_matching_outcomes, first_matching_outcome
from docledger.operators.copies import get_earliest_copies, get_valid_originals
from docledger.operators.headers import header_rules
from docledger.operators.lines import validate_lines
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import most_frequent
from docledger.schema import (
    BUSINESS_TYPES,
    DEFAULT_TOLERANCE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    VALID,
)
from docledger.sources.scratch import scratch_table

SWEEP_TOLERANCES = tuple(map(Decimal, ("0.00", "0.01", "0.02", "0.05", "0.10", "1.00")))
MAX_ROUNDING_DIFFERENCE = Decimal("0.10")


def get_rejected_documents(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return rows excluded from the gold layer, with all failed rules and the extraction output.

    ``has_valid_copy`` flags rows that need no review because another copy passed validation.
    """
    details = struct(
        "source_file_path",
        "document_type",
        "business_document_number",
        "seller_name",
        "total_amount",
        "total_variance",
        "validation_status",
        all_matching_outcomes(header_rules(tolerance)).alias("failed_rules"),
        col("parsed_document.error").alias("parse_error"),
        "extracted_document",
    )
    is_valid = col("validation_status") == VALID
    # Materialize so each extraction result is parsed once. Valid rows store only their ID and flag.
    result_columns = is_valid.alias("is_valid"), when(~is_valid, details).alias(
        "details"
    )
    validation_results = scratch_table(documents.select("document_id", *result_columns))
    valid_ids = validation_results.filter("is_valid").select(
        "document_id", lit(True).alias("found")
    )
    rejected = validation_results.filter("NOT is_valid").select(
        "document_id", "details.*"
    )
    flagged = lookup(rejected, valid_ids.distinct(), ["document_id"])
    return flagged.withColumn("has_valid_copy", isnotnull("found")).drop("found")


def build_vendor_quality_scorecard(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Count document and line validation failures per vendor, with the most common reason."""
    status = col("validation_status")
    status_counts = (
        validate_lines(get_earliest_copies(documents), tolerance, keep_empty=True)
        .groupBy(vendor_key(), "validation_status")
        .agg(
            count_if(zero_if_null("line_position") <= 1).alias("documents"),
            *_line_counts(),
        )
    )
    rejected_count = zero_if_null(F.sum(when(status != VALID, col("documents"))))
    return status_counts.groupBy("vendor_key").agg(
        F.sum("documents").alias("document_count"),
        rejected_count.alias("rejected_count"),
        safe_divide(rejected_count, F.sum("documents")).alias("rejected_rate"),
        most_frequent(when(status != VALID, status), "documents").alias("top_failure"),
        F.sum("line_count").alias("line_count"),
        F.sum("failed_line_count").alias("failed_line_count"),
    )


def diagnose_total_mismatches(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """The likely cause of each total that does not add up, to tell misreadings from real errors."""
    total = col("total_amount")
    calculated_total = col("calculated_total")
    difference = (total - calculated_total).try_cast(MONEY_TYPE)
    cause_rules = {
        "OVERFLOW": difference.isNull(),
        "NO_SUBTOTAL": isnull("subtotal"),
        "ROUNDING": F.abs(difference) <= MAX_ROUNDING_DIFFERENCE,
        "DECIMAL_POINT_LOST": total == calculated_total * 100,
        "TAX_COUNTED_TWICE": F.abs(difference + col("tax_amount")) <= tolerance,
        "DISCOUNT_COUNTED_TWICE": F.abs(difference - col("discount_amount"))
        <= tolerance,
        "TAX_MISSING": isnull("tax_amount") & (difference > 0),
    }
    mismatches = get_earliest_copies(documents).filter(
        col("validation_status") == "TOTAL_MISMATCH"
    )
    cause = first_matching_outcome(cause_rules, "UNEXPLAINED").alias("cause")
    return mismatches.select(
        "document_id", total, calculated_total, difference.alias("gap"), cause
    )


def sweep_tolerances(
    documents: DataFrame, tolerances: Sequence[Decimal] = SWEEP_TOLERANCES
) -> DataFrame:
    """Compute the row count and amount that would reach gold at each tolerance, in one pass."""

    def build_metrics(tolerance: Decimal) -> Column:
        is_within_tolerance = col("total_variance") <= tolerance
        passed_amount = zero_if_null(
            F.sum(when(is_within_tolerance, col("total_amount")))
        )
        return struct(
            lit(tolerance).cast(MONEY_TYPE).alias("allowed_gap"),
            "document_type",
            "currency",
            count_if(is_within_tolerance).alias("passed_count"),
            (count("*") - count_if(is_within_tolerance)).alias("failed_count"),
            passed_amount.alias("passed_amount"),
        )

    candidates = documents.filter(
        col("validation_status").isin(VALID, "TOTAL_MISMATCH")
    )
    group_metrics = candidates.groupBy("document_type", "currency").agg(
        array(*map(build_metrics, tolerances)).alias("outcomes")
    )
    return group_metrics.select(inline("outcomes"))


def check_line_subtotals(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Check whether each valid document's line amounts sum to its subtotal."""
    line_total = F.sum("line_amount")
    difference = (line_total - col("subtotal")).cast(MONEY_SUM_TYPE)
    status_rules = {
        "NO_LINES": count("line_position") == 0,
        "NO_SUBTOTAL": isnull("subtotal"),
        "INCOMPLETE_LINES": count("line_amount") < count("line_position"),
        "SUBTOTAL_MISMATCH": F.abs(difference) > tolerance,
    }
    lines = validate_lines(
        get_valid_originals(documents, *BUSINESS_TYPES), tolerance, keep_empty=True
    )
    return lines.groupBy("document_id", "document_type", "subtotal").agg(
        *_line_counts(),
        line_total.alias("line_total"),
        difference.alias("gap"),
        first_matching_outcome(status_rules, "CONSISTENT").alias("check_status"),
    )


def _line_counts() -> list[Column]:
    has_failed = isnotnull("line_position") & (col("line_validation_status") != VALID)
    return [
        count("line_position").alias("line_count"),
        count_if(has_failed).alias("failed_line_count"),
    ]
