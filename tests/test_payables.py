"""Tests for the accounts payable controls, using examples small enough to verify by hand."""

from docledger.analytics.case_files import cluster_related_documents
from docledger.analytics.duplicates import find_suspected_double_billing
from docledger.analytics.orders import compute_cumulative_billing
from docledger.analytics.payments import evaluate_early_payment_discounts
from docledger.analytics.prices import allocate_header_charges
from docledger.analytics.suggestions import suggest_purchase_orders
from docledger.queries.payables import settlement_discounts
from tests.builders import document, item, order, receipt, build_silver_df


def test_cumulative_billing_flags_overbilling_against_latest_order_revision(spark):
    documents_df = build_silver_df(
        spark,
        document("draft", order, day=0, total=1000),
        document("revision", order, day=1, total=150),
        document("second", day=9),
        document("first", day=5),
        document("foreign", day=2, currency="EUR"),
    )
    rows = compute_cumulative_billing(documents_df).collect()
    assert {row.invoice_document_id: row[-3:] for row in rows} == {
        "first": (100, 50, False),
        "second": (200, -50, True),
    }


def test_order_suggestion_thresholds_are_inclusive_and_configurable(spark):
    orders = {
        "old": (0, 100),
        "too old": (-1, 105),
        "too low": (50, 99.99),
        "later": (91, 105),
    }
    documents_df = build_silver_df(
        spark,
        document("loose", day=90, total=105, purchase_order_number="N/A"),
        *[
            document(name, order, *day_and_total, document_number=name)
            for name, day_and_total in orders.items()
        ],
    )
    assert suggest_purchase_orders(documents_df).collect() == [
        ("loose", "OLD", "old", 5, 90, 1)
    ]
    relaxed_df = suggest_purchase_orders(documents_df, max_days=400, max_percent=6)
    assert relaxed_df.collect() == [("loose", "TOO OLD", "too old", 0, 91, 3)]


def test_double_billing_ignores_pairs_with_same_invoice_number(spark):
    charges = {
        "a": (0, "I-1"),
        "b": (7, "I-2"),
        "c": (7, "i/2"),
        "d": (8, "I-2"),
        "e": (14, "I-3"),
    }
    documents_df = build_silver_df(
        spark,
        *[
            document(name, day=day, invoice_number=number)
            for name, (day, number) in charges.items()
        ],
    )
    suspected_duplicates = {
        row.document_id: row[-3:]
        for row in find_suspected_double_billing(documents_df).collect()
    }
    assert suspected_duplicates == {
        "b": (1, "a", 7),
        "c": (1, "a", 7),
        "e": (3, "d", 6),
    }


def test_classifies_early_payment_discount_status(spark):
    payments = {
        "TAKEN": (10, 98),
        "NOT_DEDUCTED": (9, 100),
        "MISSED": (11, 100),
        "DEDUCTED_LATE": (25, 98),
        "PARTLY_PAID": (1, 9),
    }
    documents_df = build_silver_df(
        spark,
        *[
            document(name, invoice_number=name, payment_terms="2%/10, net 30")
            for name in (*payments, "NOT_PAID")
        ],
        *[
            receipt(f"for {name}", name, day=day, total=amount)
            for name, (day, amount) in payments.items()
        ],
        document("no offer", payment_terms="Net 30 from 1/2/24"),
    )
    rows = evaluate_early_payment_discounts(documents_df).collect()
    assert len(rows) == 6 and all(
        row.discount_status == row.document_id for row in rows
    )


def test_parses_common_discount_term_formats(spark):
    expected_discounts = {
        "2% 10 Net 30": (2, 10),
        "3% 7 Days, Net 30": (3, 7),
        " 2.25 / 20 net60": (2.25, 20),
        "10/5 N/15 from invoice date": (10, 5),
    }
    non_discount_terms = [
        "2/10/2023 agreement, net 30",
        "50% deposit, net 30",
        "Net 30, then 1.5% 30 days",
    ]
    documents_df = build_silver_df(
        spark,
        *[
            document(t, payment_terms=t)
            for t in (*expected_discounts, *non_discount_terms)
        ],
    )
    rows = evaluate_early_payment_discounts(documents_df).collect()
    parsed_discounts = {
        row.document_id: (row.discount_percent, row.discount_deadline.day - 1)
        for row in rows
    }
    assert parsed_discounts == expected_discounts


def test_allocates_residual_cents_by_largest_remainder_then_line_position(spark):
    items = [item(amount=amount) for amount in (1, -5, 1, 1, 3)]
    lines_df = allocate_header_charges(
        build_silver_df(spark, document("a", total=10, line_items=items))
    )
    allocated_totals = {
        row.line_position: str(row.allocated_total) for row in lines_df.collect()
    }
    assert allocated_totals == {1: "1.67", 3: "1.67", 4: "1.66", 5: "5.00"}


def test_clustering_links_corrections_but_not_placeholders_or_other_vendors(spark):
    placeholder_po = {"purchase_order_number": "N/A"}
    documents_df = build_silver_df(
        spark,
        document("a order", order),
        document("b invoice"),
        document(
            "c correction",
            invoice_number="I-2",
            notes="Replaces invoice inv-1.",
            **placeholder_po,
        ),
        receipt("d payment", "i-2"),
        document("e stranger", seller_name="Bolt", **placeholder_po),
    )
    clustered_rows = (
        cluster_related_documents(documents_df).orderBy("document_id").collect()
    )
    assert [row.family_id for row in clustered_rows] == ["a order"] * 4 + ["e stranger"]
    assert clustered_rows[0][-4:] == (4, 1, 2, 1)


def test_settlement_documents_cover_all_discount_statuses(spark, medium_dir):
    statuses = {
        row.discount_status for row in settlement_discounts(spark, medium_dir).collect()
    }
    assert statuses >= {"TAKEN", "MISSED", "DEDUCTED_LATE", "NOT_DEDUCTED"}
    assert statuses >= {"PARTLY_PAID", "NOT_PAID"}
