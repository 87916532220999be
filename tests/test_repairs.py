"""Tests that reviews and re-extraction correct stored documents without changing other data."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, lit, raise_error

from docledger.learning.label_matcher import LabelMatcher
from docledger.operators.extract import extract_fields, line_items
from docledger.operators.headers import validate_documents
from docledger.plans.job import DocumentJob
from docledger.plans.target import Settings
from docledger.queries import inputs, repairs
from docledger.schema import Field
from docledger.sources.datasets import Dataset
from docledger.sources.vocabulary import Vocabulary
from docledger.sources.warehouse import Warehouse
from tests.builders import (
    collect_column_by_path,
    build_parsed_df,
    parsed_row,
    build_document_text_lines,
    reviews,
)
from tests.comparison import assert_same_rows, collect_row_multiset

ENGLISH = Vocabulary.plain_english()
EXTENDED_VOCABULARY = ENGLISH.extended({"levy": Field("tax_amount", "number")})
TABLES = [
    "silver_extracted_documents",
    "silver_documents",
    "silver_document_lines",
    "gold_documents",
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a parsed invoice with a levy to the source data.

    The document ID is the first letter of the invoice's path.
    """

    def append_invoice(path, total):
        row = parsed_row(
            path,
            build_document_text_lines("Invoice", path, total, "Levy: 8"),
            document_id=path[0],
        )
        build_parsed_df(spark, row).write.mode("append").parquet(
            f"{tmp_path}/parsed.parquet"
        )

    return append_invoice


@pytest.fixture
def job_with(spark, tmp_path, arrive):
    arrive("a", "100")
    arrive("b", "108")
    target = inputs.create_scratch_target(spark)
    source = Dataset(str(tmp_path), "parsed")
    return lambda settings: DocumentJob(
        spark,
        target,
        settings,
        given={"silver_parsed_documents": source},
        tables=TABLES,
    )


def test_reviews_accumulate_survive_refresh_and_apply_to_later_duplicates(
    spark, job_with, arrive
):
    job = job_with(Settings())
    job.update()
    extractions = collect_row_multiset(job.read("silver_extracted_documents"))
    job.apply_reviews(
        reviews(spark, b={"total_amount": Decimal(100), "document_number": "Z"})
    )
    job.apply_reviews(
        reviews(spark, a={"document_type": " Other"}, b={"document_number": " N-1 "})
    )
    assert collect_row_multiset(job.read("silver_extracted_documents")) == extractions
    assert collect_column_by_path(
        job.read("gold_documents"), "business_document_number"
    ) == ["N-1"]
    lines_df = job.read("silver_document_lines").select(
        "document_type", "business_document_number"
    )
    assert sorted(lines_df.collect()) == [("invoice", "N-1"), ("other", "a")]

    arrive("b again", "108")
    restarted_job = job_with(Settings())
    restarted_job.refresh(["silver_documents"])
    restarted_job.update()
    assert (
        collect_column_by_path(
            restarted_job.read("gold_documents"), "business_document_number"
        )
        == ["N-1"] * 2
    )


def test_reextraction_calls_model_only_for_rejected_documents(spark, job_with):
    extraction_count = spark.sparkContext.accumulator(0)

    class CountingMatcher(LabelMatcher):
        def __call__(self, texts, schema):
            extraction_count.add(len(texts))
            return super().__call__(texts, schema)

    job_with(Settings(model=CountingMatcher(ENGLISH))).update()
    job = job_with(Settings(model=CountingMatcher(EXTENDED_VOCABULARY)))
    job.reextract_rejected(EXTENDED_VOCABULARY)
    job.update()
    assert (
        collect_column_by_path(job.read("gold_documents"), "tax_amount") == [None, 8]
        and extraction_count.value == 3
    )


def test_update_completes_interrupted_reextraction(job_with, arrive, monkeypatch):
    job_with(Settings()).update()
    original_append = Warehouse.append

    def failing_append(warehouse, table, version, df):
        original_append(
            warehouse, table, version, df.filter(raise_error(lit("lost")).isNull())
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Warehouse, "append", failing_append)
        job_with(Settings()).reextract_rejected(EXTENDED_VOCABULARY)
    job = job_with(Settings(EXTENDED_VOCABULARY))
    job.update()
    arrive("c", "108")
    job.update()
    assert collect_column_by_path(job.read("gold_documents"), "tax_amount") == [
        None,
        8,
        8,
    ]
    assert [job.read(name).count() for name in TABLES] == [3] * 4


def test_new_labels_apply_only_to_rejected_rows_in_sample_data(spark, medium_dir):
    result_df = repairs.reextract_rejected_documents(spark, medium_dir)
    base_vocab = inputs.vocabulary(spark, medium_dir)
    parsed_df = inputs.read_parsed(spark, medium_dir)
    extended_vocab = base_vocab.extended(repairs.ADDITIONAL_LABELS)
    old_df, new_df = (
        validate_documents(extract_fields(parsed_df, vocab))
        for vocab in (base_vocab, extended_vocab)
    )
    common_columns = [name for name in result_df.columns if name in old_df.columns]
    valid_df = old_df.filter("validation_status = 'VALID'").select(common_columns)
    expected_df = valid_df.union(
        new_df.select(common_columns).join(valid_df, "source_file_path", "left_anti")
    )
    expected_counts_df = expected_df.groupBy(common_columns).agg(
        count("*").alias("silver_row_count")
    )
    assert_same_rows(result_df.select(expected_counts_df.columns), expected_counts_df)
    assert (
        result_df.filter("status_before != 'VALID' AND gold_row_count > 0").count() > 0
    )


def test_review_corrections_override_fields_in_sample_data(spark, medium_dir):
    review_rows = inputs.read(spark, medium_dir, inputs.REVIEWS).collect()
    reviews_by_id = {row.document_id: row for row in review_rows}
    rows = repairs.apply_review_corrections(spark, medium_dir).collect()
    assert any(row.status_before != row.validation_status == "VALID" for row in rows)
    for row in rows:
        assert (row.gold_row_count > 0) == (row.validation_status == "VALID")
        if review := reviews_by_id.get(row.document_id):
            fields = ("document_type", "document_date", "total_amount")
            assert all(review[name] in (None, row[name]) for name in fields)
        else:
            assert (row.changed_count, row.status_before) == (0, row.validation_status)


def test_custom_fields_are_stored_with_standard_fields_in_sample_data(
    spark, medium_dir
):
    values_df = repairs.extract_with_custom_schema(spark, medium_dir)
    counts = dict(values_df.groupBy("field_name").count().collect())
    custom_labels = repairs.CUSTOM_HEADER_LABELS | repairs.CUSTOM_LINE_LABELS
    assert {field.name for field in custom_labels.values()} < counts.keys()
    standard_lines_df = line_items(
        inputs.read_parsed(spark, medium_dir),
        inputs.load_label_vocabulary(spark, medium_dir),
    )
    amounts_df = standard_lines_df.select(
        "source_file_path", "line_position", "amount"
    ).dropna()
    stored_df = values_df.filter("field_name = 'amount'").select(
        *amounts_df.columns[:2], "number_value"
    )
    assert amounts_df.subtract(stored_df).isEmpty()
