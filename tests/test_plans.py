"""Tests for physical plan properties that cannot be verified from query results."""

from pathlib import Path

from docledger.analytics.prices import find_frequent_line_items, get_priced_lines
from docledger.operators.extract import extract_fields
from docledger.operators.gold import valid_document_lines
from docledger.operators.headers import validate_documents
from docledger.operators.lines import build_document_lines
from docledger.queries import inputs, intake, validation
from docledger.sources.vocabulary import Vocabulary
from tests.comparison import get_final_plan


def documents(spark, data_dir):
    return validate_documents(inputs.read(spark, data_dir, inputs.EXTRACTED))


def test_extraction_json_is_parsed_once_and_unused_fields_are_pruned(spark, small_dir):
    plan = get_final_plan(get_priced_lines(documents(spark, small_dir)))
    assert plan.count("parseJson") == 1
    assert plan.count("total_amount.value") == plan.count("unit_price.value") == 1
    assert "bill_to_address" not in plan


def test_valid_copy_lookup_does_not_reparse_extraction_json(spark, small_dir):
    assert "parseJson" not in get_final_plan(
        validation.rejected_documents(spark, small_dir)
    )


def test_line_extraction_and_validation_use_no_shuffle_or_python_udf(spark, small_dir):
    parsed_df = inputs.read(spark, small_dir, inputs.PARSED)
    lines_df = build_document_lines(
        validate_documents(extract_fields(parsed_df, Vocabulary.plain_english()))
    )
    plan = get_final_plan(lines_df)
    assert "Exchange" not in plan and "Python" not in plan


def test_duplicate_uploads_report_prunes_extraction_column(spark, small_dir):
    plan = get_final_plan(intake.duplicate_uploads(spark, small_dir))
    assert (
        "parsed_document:struct<page_count:int>" in plan
        and "extracted_document#" not in plan
    )


def test_total_line_count_reuses_per_item_exchange(spark, small_dir):
    assert "ReusedExchange" in get_final_plan(
        find_frequent_line_items(documents(spark, small_dir))
    )


def test_document_lines_are_not_broadcast_due_to_underestimated_size(
    spark, configure, medium_dir
):
    input_bytes = Path(medium_dir, f"{inputs.EXTRACTED}.parquet").stat().st_size
    configure(
        {
            "spark.sql.sources.fileCompressionFactor": "1",
            "spark.sql.autoBroadcastJoinThreshold": str(input_bytes // 20),
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    silver_df = documents(spark, medium_dir)
    assert "Broadcast" not in get_final_plan(
        valid_document_lines(build_document_lines(silver_df), silver_df)
    )
