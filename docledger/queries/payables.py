"""Accounts payable controls for purchase orders, payments, duplicates and related documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docledger.analytics import (
    case_files,
    credits,
    duplicates,
    matching,
    orders,
    payments,
    suggestions,
)
from docledger.operators.headers import validate_documents
from docledger.plans.review import publish_payment_run
from docledger.queries import inputs

YEAR_END = date(2024, 12, 31)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reconciliation by vendor and status, counting each invoice once."""
    return matching.summarize_reconciliation(
        inputs.load_valid_documents(spark, data_dir)
    )


def po_not_found_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why referenced purchase orders were not found."""
    return matching.diagnose_po_not_found(inputs.load_documents(spark, data_dir))


def po_cumulative_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running invoiced total for each purchase order."""
    return orders.compute_cumulative_billing(inputs.load_documents(spark, data_dir))


def open_purchase_orders(
    spark: SparkSession, data_dir: str, report_date: date = YEAR_END
) -> DataFrame:
    """Find purchase orders that are not yet fully invoiced."""
    return orders.find_open_purchase_orders(
        inputs.load_documents(spark, data_dir), report_date
    )


def line_level_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match invoice line items against purchase order line items."""
    return orders.match_line_items(inputs.load_documents(spark, data_dir))


def suggest_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest order for each invoice without one."""
    return suggestions.suggest_purchase_orders(inputs.load_documents(spark, data_dir))


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoice against its purchase order and receipts."""
    return payments.three_way_match(inputs.load_documents(spark, data_dir))


def payables_aging(
    spark: SparkSession, data_dir: str, report_date: date = YEAR_END
) -> DataFrame:
    """Compute unpaid amounts per vendor by aging bucket."""
    return payments.compute_payables_aging(
        inputs.load_documents(spark, data_dir), report_date
    )


def payment_terms_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each invoice's due date against its payment terms."""
    return payments.check_payment_terms(inputs.load_documents(spark, data_dir))


def early_payment_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which early payment discounts were taken, missed or left unclaimed."""
    return payments.evaluate_early_payment_discounts(
        inputs.load_documents(spark, data_dir)
    )


def settlement_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate early payment discounts with the settlement documents included."""
    settlements = inputs.read(spark, data_dir, inputs.SETTLEMENTS)
    extracted = inputs.read_extracted(spark, data_dir).unionByName(settlements)
    return payments.evaluate_early_payment_discounts(validate_documents(extracted))


def match_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match credit notes to the invoices they reverse and compute net spend per vendor."""
    return credits.match_credit_notes(inputs.load_documents(spark, data_dir))


def propose_payment_run(
    spark: SparkSession, data_dir: str, run_date: date = YEAR_END
) -> DataFrame:
    """Write one payment per buyer, vendor and currency, and return the decision per invoice."""
    documents = inputs.load_documents(spark, data_dir)
    return publish_payment_run(documents, inputs.create_scratch_target(spark), run_date)


def purchase_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's typical cycle times in days, from order to invoice to payment."""
    return payments.compute_purchase_cycle_times(inputs.load_documents(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices resubmitted under the same invoice number."""
    return duplicates.find_duplicate_invoices(inputs.load_documents(spark, data_dir))


def suspected_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that repeat an amount within a week under a different invoice number."""
    return duplicates.find_suspected_double_billing(
        inputs.load_documents(spark, data_dir)
    )


def invoice_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each corrected invoice back to its original."""
    return case_files.resolve_replacement_chains(inputs.load_documents(spark, data_dir))


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related purchase orders, invoices and receipts."""
    return case_files.cluster_related_documents(inputs.load_documents(spark, data_dir))
