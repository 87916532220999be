"""Tests for line item type casting and validation."""

from decimal import Decimal

from docledger.operators.lines import build_document_lines, validate_lines
from tests.builders import invoice, item, build_silver_df


def collect_line_values(spark, items, column):
    lines_df = validate_lines(build_silver_df(spark, invoice(line_items=list(items))))
    return [row[column] for row in lines_df.orderBy("line_position").collect()]


def test_status_reports_first_failed_validation_rule(spark):
    cases = [
        (item(), "VALID"),
        (item(amount=100.02), "VALID"),
        (item(amount=100.03), "LINE_AMOUNT_MISMATCH"),
        (item(description=" "), "VALID"),
        (item(description=None, amount=None), "MISSING_DESCRIPTION"),
        (item(amount="lots"), "MISSING_LINE_AMOUNT"),
        (item(quantity=None, amount=1), "VALID"),
        (item(quantity=10**13, unit_price=10**13), "LINE_AMOUNT_MISMATCH"),
        (None, "MISSING_DESCRIPTION"),
        ("small ring", "MISSING_DESCRIPTION"),
    ]
    items, expected_statuses = zip(*cases, strict=True)
    assert collect_line_values(spark, items, "line_validation_status") == list(
        expected_statuses
    )


def test_invalid_line_number_falls_back_to_position(spark):
    line_numbers = [10, "020", 30.9, -40, None, "6a", "7.0", 2**31, True]
    items = [item(line_number=number) for number in line_numbers]
    assert collect_line_values(spark, items, "line_number") == [
        10,
        20,
        30,
        -40,
        5,
        6,
        7,
        8,
        9,
    ]


def test_rounds_quantity_and_price_to_four_decimals_and_amount_to_cents(spark):
    items = [
        item(quantity=0.5, unit_price=0.01),
        item(quantity=1000, unit_price=0.00005),
    ]
    assert collect_line_values(spark, items, "calculated_line_amount") == [
        Decimal("0.01"),
        Decimal("0.10"),
    ]


def test_explodes_only_line_item_arrays_regardless_of_document_validity(spark):
    invoices_without_lines = [
        invoice(line_items=items)
        for items in ([], {}, None, {"value": [item()]}, "[1]")
    ]
    lines_df = build_document_lines(
        build_silver_df(spark, invoice(document_type="memo"), *invoices_without_lines)
    )
    assert [row.document_type for row in lines_df.collect()] == ["memo"]
