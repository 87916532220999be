"""Check invoice due dates and match invoices to receipts to determine payment status."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from docledger.analytics.orders import (
    get_billed_invoices,
    build_order_ledger,
    compute_cumulative_billing_from_ledger,
)
from docledger.functions import wildcards
from docledger.functions.keys import invoice_key, non_blank, vendor_key
from docledger.functions.measures import zero_if_null
from docledger.functions.rules import first_matching_outcome
from docledger.operators.copies import get_valid_originals
from docledger.operators.gold import filter_by_type
from docledger.scaling.joins import lookup
from docledger.scaling.running import compute_lower_medians
from docledger.schema import (
    BUSINESS_TYPES,
    DEFAULT_TOLERANCE,
    INVOICE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    RECEIPT,
    SPEND_TYPES,
)

# Maximum days overdue (inclusive) for each aging bucket.
AGE_BUCKETS = {"NOT_DUE": 0, "DAYS_1_30": 30, "DAYS_31_60": 60, "DAYS_61_90": 90}

# Matches a percentage, a slash or percent sign, and a number of days, followed by the net terms.
_DISCOUNT_TERMS_PATTERN = r"(?i)(?<![0-9./])([0-9]{1,2}(?:\.[0-9]{1,2})?) *(?:% */?|/) *([0-9]{1,3})(?: *days)?[ ,]*n"


def check_payment_terms(
    documents: DataFrame, *extra_columns: Column | str, deduplicated: bool = False
) -> DataFrame:
    """Compare each invoice's stated due date with the date implied by its payment terms.

    ``extra_columns`` are appended to the output.
    """
    terms = col("payment_terms")
    stated_days = non_blank(regexp_extract(terms, "(?i)net *([0-9]{1,3})(?![0-9])", 1))
    net_days = coalesce(
        stated_days.cast("int"), when(terms.rlike("(?i)due on receipt"), 0)
    )
    expected_due_date = date_add("document_date", col("net_days"))
    days_diff = datediff("due_date", expected_due_date)
    status_rules = {
        "UNKNOWN_TERMS": isnull("net_days"),
        "NO_INVOICE_DATE": isnull("document_date"),
        "NO_DUE_DATE": isnull("due_date"),
        "DUE_TOO_EARLY": days_diff < 0,
        "DUE_TOO_LATE": days_diff > 0,
    }
    invoices = get_valid_originals(documents, INVOICE, deduplicated=deduplicated)
    return invoices.withColumn("net_days", net_days).select(
        "document_id",
        "payment_terms",
        "due_date",
        "net_days",
        expected_due_date.alias("expected_due_date"),
        days_diff.alias("days_off"),
        first_matching_outcome(status_rules, "CONSISTENT").alias("terms_status"),
        *extra_columns,
    )


def three_way_match(
    documents: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    *,
    deduplicated: bool = False
) -> DataFrame:
    """Match each invoice against its purchase order's remaining balance and its receipts."""
    ledger = _build_payment_ledger(
        documents, *BUSINESS_TYPES, deduplicated=deduplicated
    )
    billing = compute_cumulative_billing_from_ledger(ledger).selectExpr(
        "invoice_document_id AS document_id", "order_document_id", "exceeds_order"
    )
    order_status_rules = {
        "NO_ORDER": isnull("order_document_id"),
        "ORDER_EXCEEDED": col("exceeds_order"),
    }
    open_amount = col("total_amount") - col("paid_total")
    payment_status_rules = {
        "NO_RECEIPT": col("receipt_count") == 0,
        "UNDERPAID": open_amount > tolerance,
        "OVERPAID": open_amount < -tolerance,
    }
    return (
        _with_payments(ledger, "currency", "total_amount")
        .join(billing, "document_id", "left")
        .select(
            "document_id",
            "vendor_key",
            "currency",
            "total_amount",
            "order_document_id",
            first_matching_outcome(order_status_rules, "WITHIN_ORDER").alias(
                "order_status"
            ),
            "receipt_count",
            "paid_total",
            first_matching_outcome(payment_status_rules, "PAID").alias(
                "payment_status"
            ),
        )
    )


def compute_payables_aging(
    documents: DataFrame, report_date: date, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Aggregate open amounts by vendor, currency and aging bucket relative to ``report_date``."""
    ledger = _build_payment_ledger(documents, *SPEND_TYPES)
    open_amount = col("total_amount") - col("paid_total")
    days_overdue = datediff(lit(report_date), "due_date")
    bucket_rules = {"NO_DUE_DATE": days_overdue.isNull()} | {
        name: days_overdue <= max_days for name, max_days in AGE_BUCKETS.items()
    }
    return (
        _with_payments(ledger, "currency", "total_amount", "due_date")
        .filter(open_amount > tolerance)
        .withColumn("age_bucket", first_matching_outcome(bucket_rules, "DAYS_OVER_90"))
        .groupBy("vendor_key", "currency", "age_bucket")
        .agg(
            count("*").alias("invoice_count"),
            F.sum(open_amount).cast(MONEY_SUM_TYPE).alias("open_amount"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def evaluate_early_payment_discounts(
    documents: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the discount amount and status for each invoice with terms like ``2/10 Net 30``.

    NOT_DEDUCTED marks a recoverable amount: the invoice was paid on time without the discount.
    DEDUCTED_LATE marks an amount still owed: the discount was taken after its deadline.
    """
    discount_percent, discount_days = (
        regexp_extract("payment_terms", _DISCOUNT_TERMS_PATTERN, group)
        for group in (1, 2)
    )
    discount_percent = discount_percent.try_cast("decimal(4,2)")
    discount = (col("total_amount") * discount_percent / 100).cast(MONEY_TYPE)
    deadline = date_add("document_date", discount_days.try_cast("int"))
    excess_paid = col("paid_total") - (col("total_amount") - discount)
    is_on_time = col("paid_on") <= deadline
    status_rules = {
        "NOT_PAID": col("receipt_count") == 0,
        "PARTLY_PAID": excess_paid < -tolerance,
        "UNDATED": is_on_time.isNull(),
        "DEDUCTED_LATE": ~is_on_time & (excess_paid < discount - tolerance),
        "MISSED": ~is_on_time,
        "NOT_DEDUCTED": excess_paid > tolerance,
    }
    ledger = _build_payment_ledger(documents, *SPEND_TYPES)
    invoices = _with_payments(
        ledger, "currency", "total_amount", "document_date", "payment_terms"
    )
    return invoices.filter(discount_percent > 0).select(
        "document_id",
        "vendor_key",
        "currency",
        "total_amount",
        discount_percent.alias("discount_percent"),
        discount.alias("discount_amount"),
        deadline.alias("discount_deadline"),
        "paid_on",
        "paid_total",
        first_matching_outcome(status_rules, "TAKEN").alias("discount_status"),
    )


def compute_purchase_cycle_times(documents: DataFrame) -> DataFrame:
    """Compute the exact median duration in days of each order-to-payment step per vendor.

    A negative ``order_to_invoice`` indicates orders raised after the fact, and a positive
    ``due_to_payment`` indicates a vendor that is usually paid late.
    """
    ledger = _build_payment_ledger(documents, *BUSINESS_TYPES)
    order_dates = get_billed_invoices(ledger).select("document_id", "order_date")
    steps = {
        "order_to_invoice": datediff("document_date", "order_date"),
        "invoice_to_payment": datediff("paid_on", "document_date"),
        "due_to_payment": datediff("paid_on", "due_date"),
    }
    durations = (
        _with_payments(ledger, "document_date", "due_date")
        .join(order_dates, "document_id", "left")
        .withColumns(steps)
        .unpivot("vendor_key", list(steps), "step", "days")
        .filter(isnotnull("days"))
    )
    return compute_lower_medians(durations, ["vendor_key", "step"], "days").selectExpr(
        "vendor_key", "step", "size AS invoice_count", "median AS median_days"
    )


def _build_payment_ledger(
    documents: DataFrame, *document_types: str, deduplicated: bool = False
) -> DataFrame:
    originals = get_valid_originals(
        documents, *document_types, deduplicated=deduplicated
    )
    return build_order_ledger(
        originals, vendor_key(), invoice_key(), "due_date", "payment_terms"
    )


def _with_payments(ledger: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return invoices with ``receipt_count``, ``paid_total`` and last payment date ``paid_on``.

    Receipts match on vendor and invoice number unless the currencies conflict. They are aggregated
    before the join so that frequently reused invoice numbers do not cause join fan-out.
    """
    join_keys = ["vendor_key", "invoice_key", "currencies"]
    payments = (
        filter_by_type(ledger, RECEIPT)
        .filter((col("vendor_key") != "") & (col("invoice_key") != ""))
        .withColumn("currencies", explode(wildcards.index_keys_for("currency")))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("receipts"),
            F.sum("total_amount").alias("paid"),
            F.max("document_date").alias("paid_on"),
        )
    )
    invoices = filter_by_type(ledger, INVOICE).withColumn(
        "currencies", explode(wildcards.lookup_keys_for("currency"))
    )
    return (
        lookup(invoices, payments, join_keys)
        .groupBy("document_id", "vendor_key", *passthrough_columns)
        .agg(
            zero_if_null(F.sum("receipts")).alias("receipt_count"),
            zero_if_null(F.sum("paid")).cast(MONEY_SUM_TYPE).alias("paid_total"),
            F.max("paid_on").alias("paid_on"),
        )
    )
