"""Boundary-case tests for spend and price reports, with hand-calculated results."""

from datetime import UTC, datetime, timedelta

from docledger.queries import spend
from tests.builders import BASE_TIMESTAMP, document, item, order, receipt


def items_with_prices(*prices):
    return [item(quantity=1, unit_price=price, amount=price) for price in prices]


def test_audit_sample_selects_document_whose_running_total_reaches_sampling_point(
    report,
):
    totals = {"a": 99_999.99, "b": 0.01, "c": 0, "d": 250_000, "e": 49_999}
    rows = [document(name, total=total) for name, total in totals.items()]
    rows += [
        document("f", total=100_000, currency=None),
        document("0", order, total=70_000),
    ]
    columns = "document_id running_total hit_count"
    assert report(spend.audit_sample, rows, columns) == [
        "b 100000 1",
        "d 350000 2",
        "f 100000 1",
    ]


def test_tax_rate_within_half_percentage_point_of_lower_median_is_not_flagged(report):
    taxes = {"a": None, "b": 7.5, "c": 8, "d": 8.25, "e": 8.5, "f": 8.51}
    rows = [
        document(n, tax_amount=tax, total_amount=100 + (tax or 0))
        for n, tax in taxes.items()
    ]
    rows += [document("small", total=9.99), document("alone", seller_name="Bolt")]
    columns = "document_id tax_percent usual_percent invoice_count"
    assert report(spend.tax_rate_deviations, rows, columns) == ["a 0 8 6", "f 8.51 8 6"]


def test_price_history_starts_new_period_when_price_reverts(report):
    daily_prices = [(10,), (9, 10), (15,), (10, 0)]
    rows = [
        document(f"{i}", day=2 * i, line_items=items_with_prices(*prices))
        for i, prices in enumerate(daily_prices)
    ]
    columns = "valid_from valid_to unit_price day_count price_change"
    assert report(spend.unit_price_history, rows, columns) == [
        "2024-01-01 2024-01-05 10 2 -",
        "2024-01-05 2024-01-07 15 1 0.5",
        "2024-01-07 - 10 1 -0.3333",
    ]


def test_price_at_exactly_half_or_twice_median_is_not_an_outlier(report):
    rows = [document("a", line_items=items_with_prices(0, 4.99, 5, 10, 11, 20, 20.01))]
    columns = "line_position median_price line_count price_ratio"
    assert report(spend.unit_price_outliers, rows, columns) == [
        "2 10 6 0.499",
        "7 10 6 2.001",
    ]


def test_top_vendors_break_ties_by_name_and_compute_share_over_all_vendors(report):
    rows = [document(name, seller_name=name) for name in "abcdefghijZ"]
    rows += [
        receipt("more", "x", total=900, seller_name="j"),
        document("nobody", seller_name=None),
    ]
    expected_ties = [f"{name} {rank} 0.05" for rank, name in enumerate("Zabcdefgh", 2)]
    columns = "vendor_name vendor_rank spend_share"
    assert report(spend.top_vendors_by_month, rows, columns) == [
        *expected_ties,
        "j 1 0.5",
    ]


def test_rollup_depth_distinguishes_subtotal_from_null_buyer(report):
    rows = [
        document("a"),
        receipt("b", "x", total=7, buyer_name=None),
        document("c", order),
    ]
    columns = "depth buyer_name spend_year vendor_name invoice_spend receipt_spend"
    assert report(spend.spend_rollup, rows, columns) == [
        "1 - - - 100 7",
        "2 - - - 0 7",
        "2 Us - - 100 0",
        "3 - 2024 - 0 7",
        "3 Us 2024 - 100 0",
        "4 - 2024 Acme 0 7",
        "4 Us 2024 Acme 100 0",
    ]


def test_spend_trend_treats_missing_months_as_zero(report):
    monthly_totals = {"2023-01": 1, "2023-12": 10, "2024-01": 30, "2024-03": 200}
    rows = [
        document(month, total=total, document_date=month)
        for month, total in monthly_totals.items()
    ]
    columns = (
        "spend_month previous_month_spend previous_year_spend trailing_3_month_spend"
        " year_to_date_spend month_change"
    )
    assert report(spend.vendor_spend_trend, rows, columns) == [
        "2023-01-01 0 0 1 1 -",
        "2023-12-01 0 0 10 11 -",
        "2024-01-01 10 1 40 30 2",
        "2024-03-01 0 0 230 230 -",
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_vendors(report):
    totals = {"a": 80, "b": 15, "c": 2.5, "d": 2.5, "e": 0}
    rows = [
        document(name, total=total, seller_name=name) for name, total in totals.items()
    ]
    columns = "vendor_rank vendor_name cumulative_share spend_class"
    assert report(spend.vendor_concentration, rows, columns) == [
        "1 a 0.8 A",
        "2 b 0.95 B",
        "3 c 0.975 C",
        "4 d 1 C",
    ]


def test_spend_restatements_use_utc_arrival_month(report):
    midnight = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        document("a", total=50) | {"ingested_at": midnight - timedelta(seconds=1)},
        *[document("b", total=75)] * 2,
        document("undated", document_date=None),
    ]
    columns = "arrival_month months_late row_count known_spend known_share"
    assert report(spend.spend_restatements, rows, columns) == [
        "2023-12-01 -1 1 50 0.25",
        "2024-03-01 2 2 200 1",
    ]


def test_spend_overstatement_sums_duplicates_after_first_copy(report):
    earliest_metadata = {
        "source_file_path": "z",
        "ingested_at": BASE_TIMESTAMP - timedelta(1),
    }
    rows = [
        document("a", total=90) | earliest_metadata,
        *[document("a")] * 2,
        document("b", total=5),
    ]
    rows.append(document("alone", seller_name="Bolt"))
    columns = "row_count document_count total_spend single_spend overstated_amount"
    assert report(spend.spend_overstatement, rows, columns) == ["4 2 295 95 200"]


def test_frequent_items_require_at_least_one_per_thousand_lines(report):
    descriptions = ["Ring"] * 2995 + ["ring", *["a b"] * 3, "a  b", "", None]
    rows = [
        document("a", line_items=[item(description=desc) for desc in descriptions])
    ] * 2
    columns = "item line_estimate total_lines"
    assert report(spend.frequent_line_items, rows, columns) == [
        "a b 3 3000",
        "ring 2996 3000",
    ]
