"""Work queues for manual review: rejected documents to correct and payments to approve."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from docledger.analytics.payment_run import compute_payment_decisions
from docledger.analytics.validation import get_rejected_documents
from docledger.plans.target import Target
from docledger.schema import DEFAULT_TOLERANCE
from docledger.sources.warehouse import Warehouse

REVIEW_TABLE = "rejected_documents"
PAYMENT_TABLE = "proposed_payments"


def publish_review_table(
    documents: DataFrame, target: Target, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Replace the target's review table with the rejected ``documents``, and read it back."""
    warehouse = Warehouse(documents.sparkSession, target.database, target.storage_path)
    comment = "The documents that gold leaves out, with the rules that they break"
    rejected = get_rejected_documents(documents, tolerance)
    return warehouse.publish(REVIEW_TABLE, rejected, comment, "silver")


def publish_payment_run(
    documents: DataFrame,
    target: Target,
    run_date: date,
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Replace the target's proposed payments table, and return each invoice's payment decision."""
    warehouse = Warehouse(documents.sparkSession, target.database, target.storage_path)
    comment = "What each buyer should pay each vendor"

    def publish_payments(payments: DataFrame) -> DataFrame:
        with_run_date = payments.withColumn("run_date", lit(run_date))
        return warehouse.publish(PAYMENT_TABLE, with_run_date, comment, "gold")

    return compute_payment_decisions(documents, run_date, tolerance, publish_payments)
