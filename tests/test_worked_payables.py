"""Boundary-case tests for payables reports, using small inputs and hand-calculated results."""

from datetime import date, timedelta

from docledger.queries import payables, streams
from tests.builders import BASE_TIMESTAMP, document, item, order, receipt

EARLIER_INGESTION = {"ingested_at": BASE_TIMESTAMP - timedelta(1)}


def invoice_row(name, **overrides):
    return document(
        name, **{"invoice_number": name, "purchase_order_number": None} | overrides
    )


def test_three_way_match_allows_two_cent_tolerance_and_requires_compatible_currency(
    report,
):
    paid = {"a": 99.97, "b": 99.98, "c": 100.02, "d": 100.03}
    rows = [
        document("order", order, total=200),
        *[invoice_row(name, purchase_order_number="po-1") for name in paid],
        *[
            receipt(f"for {n}", n.upper(), total=total, currency=None)
            for n, total in paid.items()
        ],
        invoice_row("e"),
        receipt("in euros", "e", currency="EUR"),
        receipt("to another vendor", "e", seller_name="Bolt"),
    ]
    assert report(
        payables.three_way_match, rows, "document_id order_status payment_status"
    ) == [
        "a WITHIN_ORDER UNDERPAID",
        "b WITHIN_ORDER PAID",
        "c ORDER_EXCEEDED PAID",
        "d ORDER_EXCEEDED OVERPAID",
        "e NO_ORDER NO_RECEIPT",
    ]


def test_aging_bucket_upper_bounds_are_inclusive(report):
    days_overdue = (-1, 0, 1, 30, 31, 60, 61, 90, 91)
    rows = [
        invoice_row(f"{days}", due_date=str(date(2024, 12, 31) - timedelta(days)))
        for days in days_overdue
    ]
    rows += [invoice_row("open"), receipt("r", "open", total=99.97)]
    rows += [invoice_row("x"), receipt("s", "x", total=99.98)]
    columns = "age_bucket invoice_count open_amount oldest_due_date"
    assert report(payables.payables_aging, rows, columns) == [
        "DAYS_1_30 2 200 2024-12-01",
        "DAYS_31_60 2 200 2024-11-01",
        "DAYS_61_90 2 200 2024-10-02",
        "DAYS_OVER_90 1 100 2024-10-01",
        "NOT_DUE 2 200 2024-12-31",
        "NO_DUE_DATE 1 0.03 -",
    ]


def test_line_match_aggregates_invoices_and_checks_price_before_quantity(report):
    def build_items(**item_specs):
        return [
            item(description=n, quantity=q, unit_price=p)
            for n, (q, p) in item_specs.items()
        ]

    rows = [
        document(
            "order", order, line_items=build_items(**dict.fromkeys("abcdeg", (4, 25)))
        ),
        document(
            "first",
            line_items=build_items(A=(2, 25), b=(9, 25.0001), c=(5, 24), d=(3, 25)),
        ),
        document("second", line_items=build_items(a=(2, 20), f=(1, 1), g=(None, None))),
    ]
    assert report(
        payables.line_level_match, rows, "item billed_quantity item_status"
    ) == [
        "a 4 MATCHED",
        "b 9 PRICE_ABOVE_ORDER",
        "c 5 QUANTITY_ABOVE_ORDER",
        "d 3 QUANTITY_BELOW_ORDER",
        "e - NOT_BILLED",
        "f 1 NOT_ORDERED",
        "g - MATCHED",
    ]


def test_purchase_order_is_open_when_balance_exceeds_two_cents(report):
    rows = [
        document("a", order, document_number="a", requested_ship_date="2025-01-02"),
        *[document(name, order, document_number=name) for name in "bc"],
        invoice_row("foreign", purchase_order_number="A", currency="EUR"),
        invoice_row("for b", purchase_order_number="B", day=4, total=99.97),
        invoice_row("for c", purchase_order_number="C", total=99.98),
    ]
    columns = (
        "po_number invoice_count open_amount last_invoice_date days_past_ship_date"
    )
    assert report(payables.open_purchase_orders, rows, columns) == [
        "A 0 100 - -2",
        "B 1 0.03 2024-01-05 -",
    ]


def test_reconciliation_summary_counts_each_invoice_once_with_best_status(report):
    rows = [
        document("in dollars", order),
        document("in euros", order, total=500, currency="EUR"),
        *[document("fits")] * 2,
        document("too high", total=100.01),
        document("any currency", total=500, currency=None),
        document("stranger", seller_name="Bolt"),
    ]
    columns = "vendor_key invoice_currency match_status invoice_count invoice_amount invoice_share"
    assert report(payables.reconciliation_summary, rows, columns) == [
        "ACME - MATCHED 1 500 1",
        "ACME USD INVOICE_EXCEEDS_PO 1 100.01 0.5",
        "ACME USD MATCHED 1 100 0.5",
        "BOLT USD VENDOR_MISMATCH 1 100 1",
    ]


def test_po_not_found_reports_first_matching_cause(report):
    rows = [
        *[
            invoice_row(number, purchase_order_number=number)
            for number in ("a-1", "b-1", "c-1", "--")
        ],
        document("rejected", order, document_number="A-1", total_amount=1),
        document("filed", order, document_number="A1", purchase_order_number="B-1"),
        *[document(name, order, document_number="c 1") for name in ("y", "x")],
        document("bare", order, document_number="/"),
    ]
    assert report(
        payables.po_not_found_causes, rows, "po_number cause order_document_id"
    ) == [
        "-- UNKNOWN -",
        "A-1 ORDER_REJECTED rejected",
        "B-1 OTHER_NUMBER_FIELD filed",
        "C-1 PUNCTUATION x",
    ]


RESENT_ROWS = [
    document("z", currency=None) | EARLIER_INGESTION,
    document("z", currency=None) | {"source_file_path": "copy of z"},
    document("a", invoice_number="inv/1", currency=None, seller_name="ACME"),
    document("b"),
    *[document("c", seller_name="Bolt")] * 2,
    *[document(name, invoice_number="-") for name in "de"],
]


def test_duplicate_invoices_use_earliest_ingested_as_original(report):
    columns = "document_id original_document_id same_amount"
    assert report(payables.duplicate_invoices, RESENT_ROWS, columns) == [
        "a z True",
        "b z False",
    ]


def test_duplicate_alert_counts_distinct_documents_and_uses_second_arrival_time(report):
    def alerts_with_lag(*args):
        alerts_df = streams.stream_duplicate_invoice_alerts(*args)
        return alerts_df.selectExpr(
            "*", "timestampdiff(HOUR, first_seen_at, duplicate_seen_at) AS lag"
        )

    assert report(
        alerts_with_lag, RESENT_ROWS, "vendor_key number_key document_count lag"
    ) == ["ACME INV1 3 24"]


def test_validates_due_dates_against_payment_terms(report):
    rows = [
        invoice_row("a", payment_terms="2/10 NET30", due_date="2024-01-31"),
        invoice_row("b", payment_terms="net 1000, net 60", due_date="2024-02-29"),
        invoice_row("c", payment_terms="Due On Receipt", due_date="2024-01-02"),
        invoice_row("d", payment_terms="net 5"),
        invoice_row("e", payment_terms="net 5", document_date=None),
        invoice_row("f", payment_terms="cash", document_date=None),
    ]
    columns = "document_id expected_due_date days_off terms_status"
    assert report(payables.payment_terms_check, rows, columns) == [
        "a 2024-01-31 0 CONSISTENT",
        "b 2024-03-01 -1 DUE_TOO_EARLY",
        "c 2024-01-01 1 DUE_TOO_LATE",
        "d 2024-01-06 - NO_DUE_DATE",
        "e - - NO_INVOICE_DATE",
        "f - - UNKNOWN_TERMS",
    ]


def test_replacement_chains_stop_at_missing_parent_and_leave_cycles_unresolved(report):
    parents = {"a": "gone", "b": "a", "c": "b", "s": "s", "x": "y", "y": "x", "z": "x"}
    rows = [
        invoice_row(name, notes=f"REPLACES invoice {parent}.")
        for name, parent in parents.items()
    ]
    columns = "invoice_key original_key depth is_superseded"
    assert report(payables.invoice_replacement_chains, rows, columns) == [
        "A A 0 True",
        "B A 1 True",
        "C A 2 False",
        "S - - False",
        "X - - True",
        "Y - - True",
        "Z - - False",
    ]


def test_cycle_times_use_lower_median_and_latest_payment(report):
    rows = [
        document("order", order, day=10),
        *[
            invoice_row(f"{day}", day=day, purchase_order_number="PO-1")
            for day in (8, 13, 15)
        ],
        invoice_row(
            "paid", day=40, purchase_order_number="PO-1", due_date="2024-02-20"
        ),
        *[receipt(f"part {day}", "paid", day=day, total=50) for day in (41, 47)],
    ]
    assert report(
        payables.purchase_cycle_times, rows, "step invoice_count median_days"
    ) == [
        "due_to_payment 1 -3",
        "invoice_to_payment 1 7",
        "order_to_invoice 4 3",
    ]


def credit_note_row(name, total=-30, price=-25, **overrides):
    line_items = [item(description="SMALL RING", unit_price=price)]
    return invoice_row(name, total=total, line_items=line_items, **overrides)


def test_credit_note_reverses_latest_invoice_with_matching_line_item(report, scattered):
    rows = [
        *[
            invoice_row(name, day=day)
            for name, day in {"a": 0, "b": 5, "c": 5, "d": 9}.items()
        ],
        credit_note_row("same day", day=5),
        credit_note_row("twice", -90, day=8),
        credit_note_row("too early", day=-1),
        credit_note_row("other price", price=24, day=9),
        credit_note_row("no currency", currency=None, day=9),
        credit_note_row("does not add up", subtotal=-30.03, day=9),
    ]
    columns = "document_id reversed_document_id net_amount vendor_net_spend"
    assert report(payables.match_credit_notes, rows, columns) == [
        "a - 100 220",
        "b - -20 220",
        "c - 100 220",
        "d - 100 220",
        "no currency - -30 -30",
        "other price - -30 220",
        "same day b 0 220",
        "too early - -30 220",
        "twice b 0 220",
    ]


def test_payment_run_assigns_each_decision_type(report):
    def due_invoice_row(name, **overrides):
        return invoice_row(name, **{"due_date": "2024-12-31"} | overrides)

    rows = [
        *[
            due_invoice_row("a"),
            credit_note_row("credit for a"),
            receipt("for a", "a", total=20),
        ],
        due_invoice_row(
            "b", due_date=None, payment_terms="Net 30", notes="Replaces invoice f"
        ),
        *[due_invoice_row("c", buyer_name=None), receipt("for c", "c", total=99.98)],
        due_invoice_row("d", currency=""),
        due_invoice_row("e", invoice_number="A."),
        due_invoice_row("f"),
        due_invoice_row("g", purchase_order_number="PO-9"),
        due_invoice_row("h", due_date="2025-01-01"),
    ]
    columns = "document_id open_amount decision payment_total"
    assert report(payables.propose_payment_run, rows, columns) == [
        "a 50 PAY 150",
        "b 100 PAY 150",
        "c 0.02 SETTLED -",
        "d 100 HOLD_INCOMPLETE -",
        "e 100 HOLD_DUPLICATE -",
        "f 100 HOLD_SUPERSEDED -",
        "g 100 HOLD_ORDER -",
        "h 100 NOT_DUE -",
    ]
