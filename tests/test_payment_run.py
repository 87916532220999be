"""Tests that payment run controls reuse intermediate results and handle edge-case documents."""

import re
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from docledger.analytics.case_files import resolve_replacement_chains
from docledger.analytics.credits import match_credit_notes
from docledger.plans.review import PAYMENT_TABLE, publish_payment_run
from docledger.queries import inputs
from tests.builders import BASE_TIMESTAMP, document, item, build_silver_df
from tests.comparison import capture_all_plans, format_sorted_rows

RUN_DATE = date(2024, 12, 31)


def due_invoice(name, **overrides):
    fields = {
        "invoice_number": name,
        "purchase_order_number": None,
        "due_date": str(RUN_DATE),
    }
    return document(name, **fields | overrides)


def later_duplicate(name, **overrides):
    ingest_metadata = {
        "source_file_path": f"copy of {name}",
        "ingested_at": BASE_TIMESTAMP + timedelta(1),
    }
    return due_invoice(name, **overrides) | ingest_metadata


def test_deduplication_and_payment_aggregation_each_run_once(spark):
    documents_df = build_silver_df(spark, due_invoice("a"), later_duplicate("a"))
    target = inputs.create_scratch_target(spark)
    plans = capture_all_plans(
        lambda: publish_payment_run(documents_df, target, RUN_DATE)
    )
    assert len(re.findall(r"windowspecdefinition\(document_id#", plans)) == 1
    assert plans.count("partial_sum(open_amount#") == 1
    assert "bill_to_address" not in plans


def test_credit_note_matching_does_not_rematerialize_invoices(spark):
    documents_df = build_silver_df(
        spark, due_invoice("a"), due_invoice("credit for a", total=-30)
    )
    target = inputs.create_scratch_target(spark)
    plans = capture_all_plans(
        lambda: publish_payment_run(documents_df, target, RUN_DATE)
    )
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*?PartitionFilters: \[(.*?)\]", plans
    )
    assert not any(
        "is_credit_note" in columns and "item#" not in columns for columns, _ in scans
    )
    # Line items are scanned once for deduplication, once for credit notes and once for invoices.
    dedup_filters, credit_note_filters, invoice_filters = [
        filters for columns, filters in scans if "line_items" in columns
    ]
    assert not dedup_filters and re.search(
        r"NOT \(validation_status#\d+ = VALID", credit_note_filters
    )
    assert re.search(r"validation_status#\d+ = VALID", invoice_filters)


def test_replacement_chains_resolve_without_count_action(spark):
    rows = [
        due_invoice(f"i{step}", notes=f"replaces invoice i{step - 1}")
        for step in range(7)
    ]
    documents_df = build_silver_df(
        spark, *rows, due_invoice("loop", notes="replaces invoice loop")
    )
    with patch.object(type(documents_df), "count", side_effect=AssertionError):
        depths = {
            row.document_id: row.depth
            for row in resolve_replacement_chains(documents_df).collect()
        }
    assert depths == {f"i{step}": step for step in range(7)} | {"loop": None}


@pytest.mark.parametrize(
    ("without_id", "expected"),
    [
        (None, ["a - 50 50", "b a 0 50", "c a 0 50", "d - -5 -5"]),
        ("a", ["- - 0 50", "b - -30 50", "c - -20 50", "d - -5 -5"]),
        ("b", ["- - 0 50", "a - 80 50", "c a 0 50", "d - -5 -5"]),
    ],
)
def test_credits_apply_only_between_documents_with_non_null_ids(
    spark, scattered, without_id, expected
):
    credit_notes = [
        due_invoice("b", total=-30),
        due_invoice("c", total=-20),
        due_invoice("d", total=-5, seller_name=None),
    ]
    rows = [
        row | {"document_id": None} if row["document_id"] == without_id else row
        for row in (due_invoice("a"), *credit_notes)
    ]
    netted_df = match_credit_notes(build_silver_df(spark, *rows, *rows, None))
    columns = ["document_id", "reversed_document_id", "net_amount", "vendor_net_spend"]
    assert format_sorted_rows(netted_df.select(columns)) == expected


def test_handles_conflicting_duplicates_repeated_rows_and_nulls(spark, scattered):
    rows = [
        *[due_invoice("a"), due_invoice("a"), later_duplicate("a", total=999)],
        due_invoice(
            "credit for a",
            total=-30,
            line_items=[item(), item(description=None), item()],
        ),
        due_invoice("credit without items", total=-5, line_items=[]),
        *[due_invoice("b", purchase_order_number="PO-9"), later_duplicate("b")],
        *[due_invoice("c", document_type="receipt"), later_duplicate("c")],
        *[due_invoice("d", document_type=None), later_duplicate("d")],
        *[due_invoice("e", document_type="../memo"), later_duplicate("e")],
        *[due_invoice("f", subtotal=1), later_duplicate("f")],
        due_invoice("g", seller_name=None, currency=None),
        due_invoice("h") | {"document_id": None},
        None,
    ]
    target = inputs.create_scratch_target(spark)
    decisions_df = publish_payment_run(build_silver_df(spark, *rows), target, RUN_DATE)
    assert format_sorted_rows(decisions_df) == [
        "- US - - - - HOLD_INCOMPLETE -",
        "a US ACME USD 70 2024-12-31 PAY 170",
        "b US ACME USD 100 2024-12-31 PAY 170",
        "g US - - 100 2024-12-31 HOLD_INCOMPLETE -",
    ]
    payments_df = spark.table(f"{target.database}.{PAYMENT_TABLE}")
    assert format_sorted_rows(payments_df) == ["US ACME USD 2 170 2024-12-31"]


@pytest.mark.parametrize("rows", [[], [None]])
def test_run_without_invoices_writes_empty_table(spark, rows):
    target = inputs.create_scratch_target(spark)
    assert (
        publish_payment_run(build_silver_df(spark, *rows), target, RUN_DATE).collect()
        == []
    )
    assert spark.table(f"{target.database}.{PAYMENT_TABLE}").collect() == []
