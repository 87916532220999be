"""Tests for header cleaning, type casting and validation."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import parse_json

from docledger.operators.conversion import conversion_failures
from docledger.operators.headers import DOCUMENT_COLUMNS, validate_documents
from tests.builders import (
    overrides_for_total,
    build_extracted_df,
    collect_column_by_path,
    invoice,
    item,
    build_silver_df,
)

MAX_AMOUNT = "9999999999999999.99"
NULL_DOCUMENT_NUMBERS = dict.fromkeys(
    ("document_number", "invoice_number", "purchase_order_number")
)


def convert_field_values(spark, field, values):
    return collect_column_by_path(
        build_silver_df(spark, *[invoice(**{field: value}) for value in values]), field
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_first_failed_rule_determines_validation_status(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [
        (invoice(), "VALID"),
        (invoice(discount_amount=-3), "VALID"),
        (invoice(total_amount=110.02), "VALID"),
        (invoice(total_amount=109.97), "TOTAL_MISMATCH"),
        (invoice(document_type=" INVOICE "), "VALID"),
        (invoice(document_type=None, total_amount=None), "MISSING_DOCUMENT_TYPE"),
        (invoice(document_type="Purchase Order"), "UNSUPPORTED_DOCUMENT_TYPE"),
        (invoice(document_type="invoice\n"), "UNSUPPORTED_DOCUMENT_TYPE"),
        (invoice(**NULL_DOCUMENT_NUMBERS), "MISSING_DOCUMENT_NUMBER"),
        (invoice(**NULL_DOCUMENT_NUMBERS, receipt_number="  "), "VALID"),
        (invoice(total_amount="$1,200.00"), "MISSING_TOTAL_AMOUNT"),
        (invoice(**overrides_for_total(-5)), "INVALID_TOTAL_AMOUNT"),
        (invoice(**overrides_for_total(0) | {"subtotal": None}), "VALID"),
        (invoice(**overrides_for_total(110) | {"subtotal": None}), "TOTAL_MISMATCH"),
        (invoice(subtotal=MAX_AMOUNT, tax_amount=MAX_AMOUNT), "TOTAL_MISMATCH"),
        (invoice(subtotal=f"-{MAX_AMOUNT}", total_amount=MAX_AMOUNT), "TOTAL_MISMATCH"),
        (invoice(line_items=[item(amount=999)]), "VALID"),
        (invoice()[:-5], "MISSING_DOCUMENT_TYPE"),
        (invoice() + " and more", "MISSING_DOCUMENT_TYPE"),
        (invoice() + "}", "MISSING_DOCUMENT_TYPE"),
        (invoice() + ',"x":1', "MISSING_DOCUMENT_TYPE"),
        (invoice() + "}] and more", "MISSING_DOCUMENT_TYPE"),
        (invoice() + ',"x"] and more', "MISSING_DOCUMENT_TYPE"),
        ('{"response": {"document_type": "invoice"}}', "MISSING_DOCUMENT_TYPE"),
        ("", "MISSING_DOCUMENT_TYPE"),
        (None, "MISSING_DOCUMENT_TYPE"),
    ]
    responses, expected_statuses = zip(*cases, strict=True)
    assert collect_column_by_path(
        build_silver_df(spark, *responses), "validation_status"
    ) == list(expected_statuses)


def test_date_parsing(spark):
    cases = {
        "2024-3-9": date(2024, 3, 9),
        " 2024-03-09T23:59:00+11:00 ": date(2024, 3, 9),
        "2024-03-09 10:00": date(2024, 3, 9),
        "2024-03-09 9:05:00.25 PM UTC": date(2024, 3, 9),
        **dict.fromkeys(
            ["2024-03-09 30 days net", "2024-03-09 2024-04-01", "2024-03-09 1:00 on"]
        ),
        "2024-3": date(2024, 3, 1),
        2024: date(2024, 1, 1),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            ["2023-02-29", "03/09/2024", "", "0000-01-01", "20240", "today", True]
        ),
    }
    assert convert_field_values(spark, "document_date", cases) == list(cases.values())


def test_amounts_round_half_up_from_decimal_representation(spark):
    cases = {
        1.005: Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "12": Decimal("12.00"),
        1e-7: Decimal("0.00"),
        MAX_AMOUNT: Decimal(MAX_AMOUNT),
        **dict.fromkeys(
            [1e16, MAX_AMOUNT + "5", "1,200.00", "1e3", "1.0E2", "NaN", "", True]
        ),
    }
    assert convert_field_values(spark, "tax_amount", cases) == list(cases.values())


def test_json_numbers_preserve_digits_beyond_double_precision(spark):
    response = invoice(subtotal="X").replace('"X"', "1234567890123456.78")
    assert collect_column_by_path(build_silver_df(spark, response), "subtotal") == [
        Decimal("1234567890123456.78")
    ]


def test_trims_spaces_only_in_name_and_identifier_fields(spark):
    response = invoice(
        document_number=None,
        invoice_number=4711,
        seller_name=" \tAcme  ",
        currency=" ßx ",
        notes=" as is ",
        payment_terms=["net", 30],
    )
    row = build_silver_df(spark, response).first()
    assert (row.business_document_number, row.seller_name) == ("4711", "\tAcme ")
    assert (row.currency, row.notes, row.payment_terms) == (
        "SSX",
        " as is ",
        '["net",30]',
    )


def test_total_tolerance_is_configurable(spark):
    extracted_df = build_extracted_df(
        spark, invoice(total_amount=110.01), invoice(total_amount=110.02)
    )
    validated_df = validate_documents(extracted_df, Decimal("0.01"))
    assert collect_column_by_path(validated_df, "validation_status") == [
        "VALID",
        "TOTAL_MISMATCH",
    ]


def test_validation_accepts_variant_responses(spark):
    extracted_df = build_extracted_df(spark, invoice())
    validated_df = validate_documents(
        extracted_df.withColumn("extracted_document", parse_json("extracted_document"))
    )
    assert (
        validated_df.columns == list(DOCUMENT_COLUMNS)
        and len(validated_df.columns) == 38
    )
    assert collect_column_by_path(validated_df, "calculated_total") == [
        Decimal("110.00")
    ]


def test_conversion_failures_report_non_null_values_that_fail_to_cast(spark):
    extracted_df = build_extracted_df(
        spark,
        invoice(
            due_date="", tax_amount=None, line_items=[None, item(quantity="2 boxes")]
        ),
        invoice(line_items={}),
        "{",
        '{"response": {"subtotal": "unwrapped", "line_items": null}}',
        invoice(subtotal=MAX_AMOUNT, tax_amount=MAX_AMOUNT),
        None,
    )
    failures_df = conversion_failures(extracted_df.union(extracted_df)).drop(
        "document_id"
    )
    assert sorted(map(tuple, failures_df.collect())) == [
        ("00000", "due_date", None, ""),
        ("00000", "quantity", 2, "2 boxes"),
        ("00001", "line_items", None, "{}"),
        ("00002", "extracted_document", None, "{"),
    ]


def test_strict_mode_error_reports_first_conversion_failure(spark):
    assert (
        validate_documents(
            build_extracted_df(spark, invoice(), None), strict=True
        ).count()
        == 2
    )
    invalid_df = build_extracted_df(
        spark, invoice(), invoice(line_items=[item(unit_price="n/a")])
    )
    with pytest.raises(SparkRuntimeException, match="00001.*unit_price.*n/a"):
        validate_documents(invalid_df, strict=True).count()
