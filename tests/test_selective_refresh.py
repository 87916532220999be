"""Tests that selective refresh counts reflect stored data without recounting unchanged files."""

from unittest.mock import patch

from docledger.plans import job
from docledger.plans.job import DocumentJob
from docledger.plans.tables import GOLD_TABLES
from docledger.queries.runs import selective_refresh
from tests.builders import document, order

SILVER = ["silver_documents", "silver_document_lines"]
GOLD = [table.name for table in GOLD_TABLES]
PHASES = ("before", "refreshed", "updated")

# Synthetic edge cases: a duplicate row, a total off by two cents, a null ID and a null extraction.
ROWS = [
    *[document("twice"), document("twice"), document("order", order)],
    document("two cents off", subtotal=100.02),
    document("no id") | {"document_id": None},
    None,
]


def counts_by_phase(report, rows):
    lines = report(selective_refresh, rows, "table_name phase row_count valid_count")
    assert len(lines) == 27
    counts = {
        (name, phase): totals
        for name, phase, totals in (line.split(" ", 2) for line in lines)
    }
    return {name: [counts[name, phase] for phase in PHASES] for name in SILVER + GOLD}


def test_only_tables_with_changed_files_are_recounted(report):
    with patch.object(job, "control_totals", wraps=job.control_totals) as totals_spy:
        counts = counts_by_phase(report, ROWS)
    assert counts == {
        "silver_documents": ["6 5", "6 4", "6 4"],
        "silver_document_lines": ["5 5", "5 5", "5 5"],
        "gold_documents": ["5 5", "5 5", "4 4"],
        "gold_document_lines": ["6 6", "6 6", "5 5"],
        "gold_invoices": ["4 -", "4 -", "3 -"],
        "gold_purchase_orders": ["1 -", "1 -", "1 -"],
        "gold_receipts": ["0 -", "0 -", "0 -"],
        "gold_vendor_spend": ["1 -", "1 -", "1 -"],
        "gold_invoice_po_reconciliation": ["4 -", "4 -", "3 -"],
    }
    assert [list(call.args[0]) for call in totals_spy.call_args_list] == [
        SILVER + GOLD,
        SILVER,
        GOLD,
    ]


def test_counts_reflect_refresh_of_unrequested_table(report, monkeypatch):
    original_refresh = DocumentJob.refresh
    monkeypatch.setattr(
        DocumentJob,
        "refresh",
        lambda self, tables: original_refresh(self, [*tables, "gold_documents"]),
    )
    assert counts_by_phase(report, ROWS)["gold_documents"] == ["5 5", "4 4", "4 4"]


def test_empty_tables_are_reported_in_every_phase(report):
    counts = counts_by_phase(report, [])
    assert counts == {
        name: ["0 0" if "document" in name else "0 -"] * 3 for name in SILVER + GOLD
    }
