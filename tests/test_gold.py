"""Tests for gold document lines, vendor spend and invoice-to-PO reconciliation."""

from decimal import Decimal

from docledger.operators import gold
from docledger.operators.lines import build_document_lines
from docledger.operators.reconciliation import reconcile
from tests.builders import (
    overrides_for_total,
    file_row,
    invoice,
    order,
    build_silver_df,
)


def copy(path, response):
    return file_row(path, document_id="same", extracted_document=response)


def test_duplicates_inflate_lines_and_spend_but_count_as_one_document(spark):
    documents_df = build_silver_df(
        spark,
        copy("a", invoice()),
        copy("b", invoice()),
        copy("c", invoice(total_amount=1)),
    )
    assert (
        gold.valid_document_lines(
            build_document_lines(documents_df), documents_df
        ).count()
        == 3 * 2
    )
    spend_row = gold.vendor_spend(gold.valid_documents(documents_df)).first()
    assert (spend_row.document_count, spend_row.total_spend) == (1, Decimal("220.00"))


def test_vendor_spend_groups_name_variants_and_nulls_separately(spark):
    documents_df = build_silver_df(
        spark,
        invoice(),
        invoice(seller_name="ACME"),
        invoice(document_date=None, **overrides_for_total(7)),
        order(),
    )
    spend_rows = gold.vendor_spend(gold.valid_documents(documents_df)).collect()
    assert {
        (str(row.spend_month), row.vendor_name, row.tax_amount) for row in spend_rows
    } == {
        ("2024-03-01", "Acme", Decimal(8)),
        ("2024-03-01", "ACME", Decimal(8)),
        ("None", "Acme", None),
    }


def test_reconcile_assigns_first_applicable_status_to_each_pair(spark):
    cases = {
        "plain": ({}, ["MATCHED"]),
        "other case": (
            {"purchase_order_number": " po-1 ", "seller_name": "ACME"},
            ["MATCHED"],
        ),
        "unstated": ({"seller_name": None, "currency": None}, ["MATCHED"]),
        "no number": ({"purchase_order_number": None}, ["INVOICE_HAS_NO_PO_NUMBER"]),
        "rejected order": ({"purchase_order_number": "PO-2"}, ["PO_NOT_FOUND"]),
        "filed elsewhere": ({"purchase_order_number": "PO-3"}, ["PO_NOT_FOUND"]),
        "vendor": ({"seller_name": "Bolt", "currency": "EUR"}, ["VENDOR_MISMATCH"]),
        "currency": (
            {"currency": "EUR", **overrides_for_total(500)},
            ["CURRENCY_MISMATCH"],
        ),
        "one cent": ({"total_amount": 110.01}, ["INVOICE_EXCEEDS_PO"]),
        "blank": ({"purchase_order_number": ""}, ["INVOICE_EXCEEDS_PO", "MATCHED"]),
    }
    documents_df = build_silver_df(
        spark,
        *[
            invoice(invoice_number=name, **overrides)
            for name, (overrides, _) in cases.items()
        ],
        order(),
        order(document_number="PO-2", total_amount=500),
        order(document_number="DOC-9", purchase_order_number="PO-3"),
        order(document_number=" "),
        order(document_number="", **overrides_for_total(1)),
    )
    valid_df = gold.valid_documents(documents_df)
    pairs = reconcile(gold.invoices(valid_df), gold.purchase_orders(valid_df)).collect()
    for name, (_, expected_statuses) in cases.items():
        assert (
            sorted(row.match_status for row in pairs if row.invoice_number == name)
            == expected_statuses
        )
