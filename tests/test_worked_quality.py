"""Tests for intake, extraction and validation reports, with hand-calculated results."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from docledger.analytics.extraction_quality import (
    evaluate_extraction_accuracy,
    unknown_labels,
)
from docledger.analytics.intake import compute_parse_failure_rates
from docledger.learning.documents import suggest_field_labels
from docledger.queries import extraction, intake, streams, validation
from docledger.sources.vocabulary import Vocabulary
from tests.builders import (
    BASE_TIMESTAMP,
    document,
    file_row,
    item,
    build_parsed_df,
    parsed_row,
    reviews,
)
from tests.comparison import format_sorted_rows

ENGLISH = Vocabulary.plain_english()

DUPLICATE_ROWS = [
    document("d", total=-5)
    | {"source_file_path": "b", "parsed_document": {"page_count": 9}},
    document("d", notes="")
    | {"source_file_path": "c", "parsed_document": {"page_count": 2}},
    document("d", notes="")
    | {"source_file_path": "c", "parsed_document": {"page_count": 2}},
    document("d", currency=" usd")
    | {"source_file_path": "a", "ingested_at": BASE_TIMESTAMP + timedelta(1)},
    document("e", document_type="memo", total_amount=-1),
]


def test_rejected_documents_list_all_failed_rules(report):
    columns = "document_id failed_rules has_valid_copy"
    assert report(validation.rejected_documents, DUPLICATE_ROWS, columns) == [
        "d INVALID_TOTAL_AMOUNT True",
        "e UNSUPPORTED_DOCUMENT_TYPE,INVALID_TOTAL_AMOUNT,TOTAL_MISMATCH False",
    ]


def test_deduplication_keeps_first_copy_even_if_invalid(report):
    columns = "document_id source_file_path copy_count total_amount"
    assert report(intake.deduplicate_documents, DUPLICATE_ROWS, columns) == [
        "d b 3 -5",
        "e e 1 -1",
    ]


def test_duplicate_uploads_count_each_additional_path_once(report):
    columns = "document_id path_count first_path extra_bytes extra_pages"
    assert report(intake.duplicate_uploads, DUPLICATE_ROWS, columns) == ["d 3 b 200 2"]


def test_extraction_conflicts_distinguish_null_from_blank_and_ignore_padding(report):
    columns = "field_name path_count value_count majority_count"
    assert report(extraction.extraction_disagreements, DUPLICATE_ROWS, columns) == [
        "notes 3 2 2",
        "subtotal 3 2 2",
        "total_amount 3 2 2",
    ]


def test_vendor_scorecard_breaks_top_failure_ties_alphabetically(report):
    rows = [
        document("a", line_items=[item(), item(amount=100.03)]),
        document("b", seller_name="ACME", total_amount=1),
        document("c", total_amount=None, line_items=[]),
        document("d", seller_name=None, line_items=[]),
    ]
    columns = "vendor_key rejected_rate top_failure line_count failed_line_count"
    assert report(validation.vendor_quality_scorecard, rows, columns) == [
        "- 0 - 0 0",
        "ACME 0.6667 MISSING_TOTAL_AMOUNT 3 1",
    ]


def test_classifies_total_mismatch_causes_at_boundaries(report):
    overrides_by_cause = {
        "OVERFLOW": {"subtotal": "9" * 16, "tax_amount": "9" * 16},
        "NO_SUBTOTAL": {"subtotal": None},
        "ROUNDING": {"total_amount": 99.9},
        "DECIMAL_POINT_LOST": {"total_amount": 10_000},
        "TAX_COUNTED_TWICE": {"tax_amount": 8, "total_amount": 100.02},
        "DISCOUNT_COUNTED_TWICE": {"discount_amount": -5, "total_amount": 99.98},
        "TAX_MISSING": {"total_amount": 100.11},
        "UNEXPLAINED": {"tax_amount": 8, "total_amount": 100.03},
    }
    rows = [
        document(cause, **overrides) for cause, overrides in overrides_by_cause.items()
    ]
    actual = report(validation.total_mismatch_causes, rows, "document_id cause")
    assert actual == [f"{cause} {cause}" for cause in sorted(overrides_by_cause)]


def test_tolerance_sweep_thresholds_are_inclusive(report):
    rows = [
        document(f"{i}", subtotal=100 + gap)
        for i, gap in enumerate([0.01, 0.05, 0.05, 1.01])
    ]
    columns = "allowed_gap passed_count failed_count passed_amount"
    assert report(
        validation.tolerance_sweep, [*rows, document("credit", total=-1)], columns
    ) == [
        "0 0 4 0",
        "0.01 1 3 100",
        "0.02 1 3 100",
        "0.05 3 1 300",
        "0.1 3 1 300",
        "1 3 1 300",
    ]


def test_line_subtotal_check_allows_two_cent_tolerance(report):
    rows = [
        document("a", total=100.02),
        document("b", line_items=[item(amount=100.03)]),
        document("c", line_items=[item(), item(amount=None)]),
        document("d", subtotal=None, tax_amount=100),
        document("e", line_items=[]),
    ]
    columns = "document_id failed_line_count gap check_status"
    assert report(validation.lines_versus_subtotal, rows, columns) == [
        "a 0 -0.02 CONSISTENT",
        "b 1 0.03 SUBTOTAL_MISMATCH",
        "c 1 0 INCOMPLETE_LINES",
        "d 0 - NO_SUBTOTAL",
        "e 0 - NO_LINES",
    ]


def test_arrivals_exactly_one_minute_apart_share_a_batch(report):
    rows = [
        file_row(
            f"{i}",
            document_id=name,
            source_modified_at=BASE_TIMESTAMP + timedelta(0, seconds),
        )
        for i, (name, seconds) in enumerate(
            [("a", 0), ("a", 60), ("b", 120), ("a", 180.001)]
        )
    ]
    columns = "batch_number file_count document_count total_bytes"
    assert report(intake.arrival_batches, rows * 2, columns) == [
        "1 3 2 300",
        "2 1 1 100",
    ]


def test_schema_drift_distinguishes_unwrapped_null_and_unreadable_values(report):
    # The malformed responses are synthetic test data.
    response = '{"response": {"notes": 5, "Notes": {"value": null}, "line_items": {"value": []}}}'
    rows = [response, response, '{"response": []}', response + ',"x":1', None]
    columns = "field_name value_kind is_known row_count"
    assert report(extraction.extraction_schema_drift, rows, columns) == [
        "- unreadable False 3",
        "Notes null False 2",
        "line_items object True 2",
        "notes unwrapped True 2",
    ]


def test_fill_rates_include_zero_and_exclude_blank_or_uncastable_values(report):
    rows = [
        document("a", tax_amount=0, seller_name="  "),
        document("b", tax_amount="some"),
    ]
    actual = report(
        extraction.field_fill_rates, rows, "field_name blank_count fill_rate"
    )
    assert len(actual) == 20 and {
        "tax_amount 0 0.5",
        "seller_name 1 0.5",
        "notes 0 0",
    } < set(actual)


def test_weekly_window_alerts_above_25_percent_rejected_with_at_least_20_rows(report):
    midnight = datetime(2024, 3, 10, tzinfo=UTC)
    rows = [document("ok") | {"extracted_at": midnight}] * 15 + [
        document("bad", subtotal=1)
    ] * 5
    rows.append(
        document("credit", total=-1) | {"extracted_at": midnight + timedelta(1)}
    )
    columns = "window_start row_count rejected_count mismatch_count alert"
    assert report(streams.stream_validation_monitor, rows, columns) == [
        "2024-03-04 20 5 5 False",
        *[f"2024-03-{day:02d} 21 6 5 True" for day in range(5, 11)],
        "2024-03-11 1 1 0 False",
    ]


def test_parse_failure_rates_count_only_parsed_pages_and_break_ties_by_code_point(
    spark,
):
    failed_rows = [
        file_row(error, parsed_document={"page_count": 9, "error": error})
        for error in "aZ"
    ]
    parsed_df = build_parsed_df(
        spark, *[parsed_row("ok", ["x"], ["y"])] * 2, *failed_rows, file_row("null")
    )
    assert format_sorted_rows(compute_parse_failure_rates(parsed_df)) == [
        "2024-03-01 pdf 4 3 0.75 2 Z"
    ]


def test_unknown_labels_match_nearest_label_within_edit_distance_two(spark):
    # The OCR errors are synthetic test data.
    lines = ["Total: 1", "T0ta1: 1", "t0ta1 : 2", "T0t41: 1", "Empty:", ": unnamed"]
    parsed_df = build_parsed_df(
        spark, parsed_row("a", lines), parsed_row("b", lines[:2])
    )
    assert format_sorted_rows(
        unknown_labels(parsed_df, ENGLISH).drop("first_seen_at")
    ) == [
        "t0t41 1 - -",
        "t0ta1 2 total total_amount",
    ]


def test_accuracy_compares_text_exactly_and_amounts_by_value(spark):
    pages = {
        "a": ["Vendor: ACME", "Total: $5"],
        "b": ["Total: 6"],
        "c": ["Vendor: Acme"],
    }
    parsed_df = build_parsed_df(
        spark, *[parsed_row(n, p, document_id=n) for n, p in pages.items()]
    )
    ground_truth = {"total_amount": Decimal("5.00")}
    labels_df = reviews(
        spark,
        a=ground_truth | {"seller_name": "Acme"},
        b=ground_truth,
        c=ground_truth,
        absent=ground_truth,
    )
    assert format_sorted_rows(
        evaluate_extraction_accuracy(parsed_df, labels_df, ENGLISH)
    ) == [
        "pdf seller_name 1 1 0 0 0",
        "pdf total_amount 3 2 1 0.5 0.3333",
    ]


def test_suggests_field_label_when_four_of_five_values_match(spark):
    pages = [
        [
            f"Payable: {5 if i else 9}",
            f"Goods: {5 if i > 1 else 9}",
            "Total: 5",
            f"R{i // 2}: 5",
        ]
        for i in range(5)
    ]
    parsed_df = build_parsed_df(
        spark, *[parsed_row(n, p, document_id=n) for n, p in zip("abcde", pages)]
    )
    labels_df = reviews(spark, **dict.fromkeys("abcde", {"total_amount": Decimal(5)}))
    assert format_sorted_rows(suggest_field_labels(parsed_df, labels_df, ENGLISH)) == [
        "payable total_amount number header 5 0.8"
    ]
