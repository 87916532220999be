"""Combine the accounts payable checks to decide which invoices to pay."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    when,
)

from docledger.analytics.case_files import resolve_replacement_chains
from docledger.analytics.credits import is_credit_note, match_credit_notes
from docledger.analytics.duplicates import find_duplicate_invoices
from docledger.analytics.matching import get_best_match_statuses
from docledger.analytics.payments import check_payment_terms, three_way_match
from docledger.functions.keys import buyer_key, invoice_key, non_blank
from docledger.functions.rules import first_matching_outcome
from docledger.operators.copies import ARRIVAL_ORDER, get_earliest_copies
from docledger.operators.gold import is_valid, filter_by_type, valid_documents
from docledger.scaling.joins import lookup
from docledger.schema import BUSINESS_TYPES, DEFAULT_TOLERANCE, INVOICE, MONEY_SUM_TYPE
from docledger.sources.scratch import partitioned_scratch_table, scratch_table

PAY = "PAY"

_PAYMENT_KEYS = ("buyer_key", "vendor_key", "currency")

# Document columns required by the payment checks, excluding invoice line items.
_PAYMENT_CHECK_COLUMNS = (
    "document_id",
    *ARRIVAL_ORDER,
    "document_type",
    "validation_status",
    "business_document_number",
    "invoice_number",
    "purchase_order_number",
    "document_date",
    "due_date",
    "payment_terms",
    "seller_name",
    "buyer_name",
    "currency",
    "total_amount",
    "total_variance",
    "notes",
)

# Columns carried through credit note matching so the payment terms check needs no extra scan.
_TERMS_COLUMNS = (
    "document_type",
    "validation_status",
    "invoice_number",
    "buyer_name",
    "document_date",
    "due_date",
    "payment_terms",
)


def compute_payment_decisions(
    documents: DataFrame,
    run_date: date,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    store_payments: Callable[[DataFrame], DataFrame] = scratch_table,
) -> DataFrame:
    """Return each valid invoice's payment decision and open amount after credits and receipts.

    An invoice is put on hold if it lacks required payment fields, is a duplicate, was superseded,
    or does not match its purchase order. ``payment_total`` is the total of the payment that
    includes it. ``store_payments`` writes the output of :func:`proposed_payments` and reads
    it back.
    """
    line_items = when(col("document_type") == INVOICE, col("line_items")).alias(
        "line_items"
    )
    documents = scratch_table(documents.select(*_PAYMENT_CHECK_COLUMNS, line_items))
    # Most checks read only valid, deduplicated invoices; one also reads credit notes.
    earliest_copies = filter_by_type(get_earliest_copies(documents), *BUSINESS_TYPES)
    originals = partitioned_scratch_table(
        earliest_copies.filter(is_valid() | is_credit_note(tolerance)),
        "document_type",
        "validation_status",
    )
    invoices = _compute_net_invoices(originals, tolerance)
    for check_results in _run_invoice_checks(documents, originals, tolerance):
        invoices = invoices.join(check_results, "document_id", "left")
    join_keys = ["vendor_key", "invoice_key"]
    chains = resolve_replacement_chains(originals, deduplicated=True)
    superseded = chains.filter("is_superseded").select(*join_keys, "is_superseded")

    open_amount = (col("net_amount") - col("paid_total")).cast(MONEY_SUM_TYPE)
    missing_key_flags = [
        non_blank(col(name)).isNull() for name in (*_PAYMENT_KEYS, "invoice_key")
    ]
    rules = {
        "SETTLED": open_amount <= tolerance,
        "HOLD_INCOMPLETE": greatest(isnull("pay_by"), *missing_key_flags),
        "HOLD_DUPLICATE": isnotnull("original_document_id"),
        "HOLD_SUPERSEDED": col("is_superseded"),
        "HOLD_ORDER": (col("order_status") == "ORDER_EXCEEDED") | ~col("agrees"),
        "NOT_DUE": col("pay_by") > run_date,
    }
    decisions = scratch_table(
        lookup(invoices, superseded, join_keys).select(
            "document_id",
            *_PAYMENT_KEYS,
            open_amount.alias("open_amount"),
            "pay_by",
            first_matching_outcome(rules, PAY).alias("decision"),
        )
    )
    payments = store_payments(proposed_payments(decisions))
    payment_total = when(col("decision") == PAY, col("payment_total")).alias(
        "payment_total"
    )
    return lookup(decisions, payments, _PAYMENT_KEYS).select(
        *decisions.columns, payment_total
    )


def proposed_payments(decisions: DataFrame) -> DataFrame:
    """Aggregate invoices marked PAY into one payment per buyer, vendor and currency."""
    payment_groups = decisions.filter(col("decision") == PAY).groupBy(*_PAYMENT_KEYS)
    return payment_groups.agg(
        count("*").alias("invoice_count"),
        F.sum("open_amount").cast(MONEY_SUM_TYPE).alias("payment_total"),
    )


def _compute_net_invoices(originals: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return each invoice's amount net of credit notes and its ``pay_by`` date.

    Like all other check results, ``pay_by`` is null for invoices without a ``document_id``.
    """
    net_invoices = match_credit_notes(
        originals, tolerance, *_TERMS_COLUMNS, deduplicated=True
    )
    terms = check_payment_terms(
        net_invoices, buyer_key(), invoice_key(), "net_amount", deduplicated=True
    )
    pay_by = when(isnotnull("document_id"), coalesce("due_date", "expected_due_date"))
    return terms.select(
        "document_id", "buyer_key", "invoice_key", "net_amount", pay_by.alias("pay_by")
    )


def _run_invoice_checks(
    documents: DataFrame, originals: DataFrame, tolerance: Decimal
) -> list[DataFrame]:
    """Run the three-way match, duplicate detection and purchase order reconciliation.

    Only reconciliation includes later copies, which may have been extracted differently.
    """
    is_reconciled = bool_or(
        col("match_status").isin("MATCHED", "INVOICE_HAS_NO_PO_NUMBER")
    )
    match_statuses = get_best_match_statuses(valid_documents(documents))
    duplicates = find_duplicate_invoices(originals, deduplicated=True)
    return [
        three_way_match(originals, tolerance, deduplicated=True),
        duplicates.select("document_id", "original_document_id"),
        match_statuses.groupBy("document_id").agg(is_reconciled.alias("agrees")),
    ]
