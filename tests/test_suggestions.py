"""Tests that purchase order suggestions prune irrelevant rows without losing candidates."""

import random
from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from docledger.analytics import suggestions
from docledger.analytics.suggestions import suggest_purchase_orders
from tests.builders import BASE_TIMESTAMP, document, order, build_silver_df
from tests.comparison import format_sorted_rows


def invoice_without_po(name, day=0, total=100, **overrides):
    return document(
        name, day=day, total=total, **{"purchase_order_number": None} | overrides
    )


def unbilled_order(name, day=0, total=100, **overrides):
    return document(name, order, day, total, **{"document_number": name} | overrides)


def test_documents_without_nearby_candidates_are_not_replicated_or_sorted(spark):
    rows = [
        *[invoice_without_po("near", 3), unbilled_order("offer")],
        *[invoice_without_po(f"too dear {n}", n, 5000) for n in range(30)],
        *[invoice_without_po(f"too late {n}", 400 + n) for n in range(30)],
        *[unbilled_order(f"unasked {n}", n, seller_name="Bolt") for n in range(10)],
    ]
    with (
        patch.object(suggestions, "lookup", wraps=suggestions.lookup) as lookup_spy,
        patch.object(
            suggestions, "accumulate", wraps=suggestions.accumulate
        ) as accumulate_spy,
    ):
        assert format_sorted_rows(
            suggest_purchase_orders(build_silver_df(spark, *rows))
        ) == ["near OFFER offer 0 3 1"]
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) < len(rows)
    assert accumulate_spy.call_args.args[0].count() == 4


@pytest.mark.parametrize(("max_days", "max_percent"), [(90, 5), (0, 0), (7, 49)])
def test_includes_candidates_at_range_boundaries(
    spark, scattered, max_days, max_percent
):
    rng = random.Random(max_days)
    amounts = [0, 1, 19, 20, *[int(10 ** rng.uniform(2, 13)) for _ in range(20)]]
    orders = {
        f"O{n}": (rng.randrange(-200, 200), cents) for n, cents in enumerate(amounts)
    }
    orders["BEFORE 1970"] = (-19_730, 10_000)
    invoices = {
        f"{name} {day_offset} {sign} {excess_cents}": (day + day_offset, amount)
        for name, (day, cents) in orders.items()
        for day_offset in (-1, 0, max_days, max_days + 1)
        for sign in (-1, 1)
        for excess_cents in (0, 1)
        if (amount := cents + sign * (cents * max_percent // 100 + excess_cents)) >= 0
    }
    expected = []
    for name, (day, cents) in invoices.items():
        candidates = [
            (Decimal(abs(cents - po_cents)) / 100, day - po_day, po_number)
            for po_number, (po_day, po_cents) in orders.items()
            if 0 <= day - po_day <= max_days
            and abs(cents - po_cents) * 100 <= po_cents * max_percent
        ]
        if candidates:
            amount_diff, day_diff, po_number = min(candidates)
            expected.append(
                (name, po_number, po_number, amount_diff, day_diff, len(candidates))
            )
    documents_df = build_silver_df(
        spark,
        *[
            unbilled_order(name, day, cents / 100)
            for name, (day, cents) in orders.items()
        ],
        *[
            invoice_without_po(name, day, cents / 100)
            for name, (day, cents) in invoices.items()
        ],
    )
    actual = suggest_purchase_orders(documents_df, max_days, max_percent).collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)


def test_handles_conflicting_copies_duplicate_rows_and_missing_values(spark, scattered):
    later_copy = {
        "source_file_path": "copy",
        "ingested_at": BASE_TIMESTAMP + timedelta(1),
    }
    missing_fields = ("seller_name", "currency", "document_date")
    rows = [
        *[
            unbilled_order("offer"),
            unbilled_order("offer"),
            unbilled_order("no number", document_number=""),
        ],
        *[
            unbilled_order("draft"),
            unbilled_order("revision", 1, 900, document_number="draft"),
        ],
        *[
            unbilled_order("billed"),
            invoice_without_po("far off", 500, 9, purchase_order_number="billed"),
        ],
        *[
            invoice_without_po("twice", 2),
            invoice_without_po("twice", 2),
            invoice_without_po("twice", 3, 101) | later_copy,
        ],
        *[
            invoice_without_po("rejected", subtotal=1),
            invoice_without_po("rejected") | later_copy,
        ],
        *[
            invoice_without_po("receipt", document_type="receipt"),
            invoice_without_po("receipt") | later_copy,
        ],
        *[
            invoice_without_po(f"invoice without {name}", **{name: None})
            for name in missing_fields
        ],
        *[
            unbilled_order(f"order without {name}", **{name: None})
            for name in missing_fields
        ],
        invoice_without_po("quoting", purchase_order_number="order without currency"),
        invoice_without_po("blank", purchase_order_number=""),
        invoice_without_po("no id", 1) | {"document_id": None},
        None,
    ]
    assert format_sorted_rows(
        suggest_purchase_orders(build_silver_df(spark, *rows))
    ) == [
        "- OFFER offer 0 1 1",
        "blank OFFER offer 0 0 1",
        "twice OFFER offer 0 2 1",
    ]


def test_empty_input_returns_no_suggestions(spark):
    assert suggest_purchase_orders(build_silver_df(spark)).collect() == []
