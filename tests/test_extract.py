"""Tests for rule-based and model-based extraction."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from docledger.learning.label_matcher import LabelMatcher
from docledger.operators import extract
from docledger.operators.conversion import (
    select_extracted_fields,
    explode_extracted_values,
)
from docledger.operators.model_extraction import (
    ResponseCache,
    DocumentError,
    ModelUnavailableError,
)
from docledger.queries import extraction, inputs
from docledger.schema import Field
from docledger.sources.vocabulary import MAX_ENTRIES, Vocabulary
from tests.builders import (
    file_row,
    collect_column_by_path,
    build_parsed_df,
    parsed_row,
    build_document_text_lines,
)

ENGLISH = Vocabulary.plain_english()


def test_first_full_title_match_determines_document_type(spark):
    parsed_df = build_parsed_df(
        spark,
        parsed_row("a", [None, "About your purchase order", "  INVOICE "], ["Receipt"]),
        parsed_row("b", ["Invoice No: 1"]),
        parsed_row("c", []),
        file_row("d"),
        file_row("e", parsed_document={"elements": [None]}),
    )
    classified_df = extract.classify_documents(parsed_df, ENGLISH)
    assert collect_column_by_path(classified_df, "document_type") == [
        "invoice",
        "other",
        None,
        None,
        "other",
    ]
    assert collect_column_by_path(classified_df, "title") == [
        "  INVOICE ",
        None,
        None,
        None,
        None,
    ]


def test_field_uses_first_full_label_match_with_non_blank_value(spark):
    first_page = ["Total Tax: 1", "Total:  ", "Total 2", None, "NOTES : at 12:00 "]
    parsed_df = build_parsed_df(
        spark, parsed_row("a", first_page, ["total amount:3", "Total: 4"])
    )
    fields_df = extract.labelled_fields(parsed_df, ENGLISH).select(
        "field_name", "raw_value", "page"
    )
    assert sorted(fields_df.collect()) == [
        ("notes", "at 12:00", 1),
        ("total_amount", "3", 2),
    ]


def test_table_header_applies_to_rows_until_next_header(spark):
    first_page = [
        "stray | 1",
        "Qty | Description | QTY",
        "2 | ring | 9",
        "too | few",
        "3 |  | 9",
    ]
    second_page = [
        "x | bolt | 9",
        "Line | Amount",
        "Amount | Line",
        "(1,50) | 7",
        "5 | 1234567890",
    ]
    items_df = extract.line_items(
        build_parsed_df(spark, parsed_row("a", first_page, second_page)), ENGLISH
    )
    actual_df = items_df.drop("document_id", "source_file_path", "unit_price")
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, 1, None, "ring", 2, None),
        (2, 1, None, None, 3, None),
        (3, 2, None, "bolt", None, None),
        (4, 2, 7, None, None, Decimal("-1.5")),
        (5, 2, None, None, None, 5),
    ]


def test_extraction_normalizes_values_preserves_long_text_and_masks_card_numbers(spark):
    # The card number is synthetic test data.
    extra_lines = [
        "Payment Method: 4111-1111-1111-1111",
        "Due Date: soon",
        "Notes: " + "long " * 20_000,
    ]
    table_rows = ["ring | 1 | 1 | 1"] * 2_000
    first_page = build_document_text_lines("Receipt", "R-1", "1,200.00", *extra_lines)
    parsed_df = build_parsed_df(spark, parsed_row("a", first_page, table_rows))
    row = select_extracted_fields(extract.extract_fields(parsed_df, ENGLISH)).first()
    assert (row.document_type, row.document_number, row.currency) == (
        "receipt",
        "R-1",
        "USD",
    )
    assert (row.document_date, row.due_date, row.total_amount) == (
        date(2024, 3, 9),
        None,
        1200,
    )
    assert row.payment_method == "****-****-****-1111"
    assert (len(row.notes), row.line_count) == (99_999, 2001)


def test_custom_label_adds_new_field(spark):
    vocabulary = replace(ENGLISH, header_labels={"tip": Field("tip_amount", "number")})
    extracted_df = extract.extract_fields(
        build_parsed_df(spark, parsed_row("a", ["Tip: $2"])), vocabulary
    )
    assert json.loads(extracted_df.first().extracted_document)["response"][
        "tip_amount"
    ] == {"value": 2}


def test_empty_vocabulary_extracts_no_fields(spark):
    parsed_df = build_parsed_df(
        spark, parsed_row("a", build_document_text_lines("Invoice", "I-1", "1"))
    )
    row = select_extracted_fields(
        extract.extract_fields(parsed_df, Vocabulary.from_tables())
    ).first()
    assert (row.document_type, row.total_amount, row.line_count) == ("other", None, 0)


def test_vocabulary_rejects_table_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="at most"):
        Vocabulary.from_tables(spark.range(MAX_ENTRIES + 1))


class CountingModel:
    """Stub model that counts its responses and fails any batch containing ``poison``."""

    name = "counting"

    def __init__(self, spark, poison="poison"):
        self.answered = spark.sparkContext.accumulator(0)
        self.poison = poison

    def __call__(self, texts, schema):
        if any(self.poison in text for text in texts):
            raise TimeoutError("no answer")
        self.answered.add(len(texts))
        # The card number is synthetic test data.
        static_fields = {
            "total_amount": 1.234,
            "due_date": date(2024, 1, 2),
            "payment_method": "4" * 16,
        }
        return [
            {"notes": text, "line_items": [{"quantity": "2,5"}], **static_fields}
            for text in texts
        ]


def test_model_is_called_once_per_document_and_retried_after_failure(spark, tmp_path):
    rows = [parsed_row(f"{n}", ["text", f"{n}"]) for n in range(7)]
    duplicates = [parsed_row(path, ["copied"], document_id="copied") for path in "ab"]
    parsed_df = build_parsed_df(
        spark, *rows, *duplicates, parsed_row("p", ["poison"]), file_row("unread")
    )

    model = CountingModel(spark)
    cache = ResponseCache(spark, str(tmp_path), model, ENGLISH, 1, retry_seconds=[0])
    with pytest.raises(ModelUnavailableError, match="TimeoutError: no answer"):
        cache.extract(parsed_df)
    assert 0 < model.answered.value == spark.read.parquet(cache.path).count()

    recovered_model = CountingModel(spark, poison="nothing")
    resumed_cache = ResponseCache(
        spark, str(tmp_path), recovered_model, ENGLISH, documents_per_commit=2
    )
    fields_df = select_extracted_fields(resumed_cache.extract(parsed_df))
    expected_notes = [f"text\n{n}" for n in range(7)] + ["copied", "copied"]
    assert collect_column_by_path(fields_df, "notes") == [
        *expected_notes,
        "poison",
        None,
    ]
    assert model.answered.value + recovered_model.answered.value == 9
    row = fields_df.orderBy("source_file_path").first()
    assert (row.total_amount, row.due_date) == (Decimal("1.234"), date(2024, 1, 2))
    assert row.line_count == 1
    assert "4" * 13 not in str(spark.read.parquet(cache.path).collect())

    recovered_model.name = "counting, second edition"
    new_model_cache = ResponseCache(
        spark, str(tmp_path), recovered_model, ENGLISH, documents_per_commit=4
    )
    assert [
        new_model_cache.ask_for_new(parsed_df),
        new_model_cache.ask_for_new(parsed_df),
    ] == [9, 0]


def test_invalid_response_is_isolated_and_stored_with_failure_reason(spark, tmp_path):
    request_count = spark.sparkContext.accumulator(0)
    # The invalid responses are synthetic test data.
    invalid_responses = {
        "3": {"line_items": ["no mapping"]},
        "4": DocumentError("illegible"),
    }

    def model(texts, schema):
        request_count.add(len(texts))
        return [invalid_responses.get(text, {"notes": text}) for text in texts]

    model.name = "faulty"
    rows = [parsed_row(f"{n}", [f"{n}"], document_id=f"{n}") for n in range(16)]
    parsed_df = build_parsed_df(spark, *rows)
    cache = ResponseCache(spark, str(tmp_path), model, ENGLISH)
    assert (
        cache.extract(parsed_df).filter("extracted_document IS NOT NULL").count() == 14
    )
    assert cache.ask_for_new(parsed_df) == 0 and request_count.value == 17
    failures = dict(cache.failures().collect())
    assert failures == {"3": "the answer was malformed twice", "4": "illegible"}


def test_custom_vocabulary_fields_propagate_to_output_and_model_schema(spark, tmp_path):
    labels_df = spark.createDataFrame(
        [
            ("sku", "sku", "string", "line", "The seller's article code"),
            ("p.", "page", "integer", "line", None),
            ("needed by", "needed_by", "date", "header", "Last useful day"),
        ],
        "printed_label string, field_name string, field_type string, field_scope string,"
        " description string",
    )
    vocabulary = Vocabulary.from_tables(labels_df)
    row = parsed_row(
        "a", ["Needed by: 9.3.2024", "SKU | p.", "X-1 | 12", " | no"], document_id="d"
    )
    parsed_df = build_parsed_df(spark, row, row)
    assert set(
        explode_extracted_values(
            extract.extract_fields(parsed_df, vocabulary), vocabulary
        ).collect()
    ) == {
        ("a", None, "document_type", "d", "other", None, None),
        ("a", None, "needed_by", "d", None, None, date(2024, 3, 9)),
        ("a", 1, "sku", "d", "X-1", None, None),
        ("a", 1, "page", "d", None, 12, None),
    }

    def echo_schema(texts, schema):
        item = {field.name: field.meaning for field in schema.item_fields}
        return [
            {"notes": schema.header_fields[-1].meaning, "line_items": [item]}
            for _ in texts
        ]

    echo_schema.name = "echo"
    extracted_df = ResponseCache(spark, str(tmp_path), echo_schema, vocabulary).extract(
        parsed_df
    )
    response = json.loads(extracted_df.first().extracted_document)["response"]
    assert response["notes"]["value"] == "Last useful day"
    assert response["line_items"][0]["sku"]["value"] == "The seller's article code"


def test_label_matcher_tolerates_ocr_errors():
    # The OCR errors are synthetic test data.
    text = "lnvoice No: I-1\nVendor  Acme\nSubt0tal: 5\nDescriptlon | Arnount\nring | 5\nGate: 9"
    assert LabelMatcher(ENGLISH)([text + "\nCurrency: Euro"], None) == [
        {
            "currency": "EUR",
            "document_type": "invoice",
            "invoice_number": "I-1",
            "seller_name": "Acme",
            "subtotal": "5",
            "line_items": [{"description": "ring", "amount": "5"}],
        }
    ]


def test_label_matcher_outperforms_rules_on_reviewed_totals(spark, medium_dir):
    reviews_df = inputs.read(spark, medium_dir, inputs.REVIEWS).select(
        "document_id", "total_amount"
    )
    parsed_df = inputs.read_parsed(spark, medium_dir)
    rule_results_df = select_extracted_fields(
        extract.extract_fields(
            parsed_df, inputs.load_label_vocabulary(spark, medium_dir)
        )
    )
    model_results_df = extraction.extract_fields_with_model(spark, medium_dir)
    assert model_results_df.count() == parsed_df.count()
    match_counts = [
        df.join(reviews_df, reviews_df.columns).count()
        for df in (model_results_df, rule_results_df)
    ]
    assert match_counts[0] > match_counts[1]
