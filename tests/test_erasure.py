"""Tests for erasing documents from all tables, using synthetic source files."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docledger.learning.label_matcher import LabelMatcher
from docledger.plans.handover import Handover
from docledger.plans.job import DocumentJob
from docledger.plans.target import Settings, Target
from docledger.sources.vocabulary import Vocabulary
from tests.builders import pdf, build_document_text_lines
from tests.test_job import (
    counting_decoders,
    write_source_files,
    drop_database,
    build_invoice_pdf,
)

ORDER = pdf(build_document_text_lines("Purchase Order", "PO-1", "100.00"))
FIRST, SECOND, THIRD = (build_invoice_pdf(f"I-{number}") for number in (1, 2, 3))


@pytest.fixture
def target(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Target(str(tmp_path / "inbox"), tmp_path.name, str(tmp_path / "tables"))


def id_of(content):
    return hashlib.sha256(content).hexdigest()


def ids(spark, *contents):
    return spark.createDataFrame(
        [(None,), *zip(map(id_of, contents))], "document_id string"
    )


def get_gold_source_paths(job):
    return sorted(row.source_file_path for row in job.read("gold_documents").collect())


def find_files_with_content(target, content):
    """Return the Parquet files that store data for a document beyond its ID and paths."""
    matching_files = []
    for file in Path(target.storage_path).rglob("*.parquet"):
        parquet_file = pq.ParquetFile(file)
        columns = parquet_file.schema_arrow.names
        id_columns = [name for name in columns if name.endswith("document_id")]
        if len(columns) > 2 and id_of(content) in str(
            parquet_file.read(id_columns).to_pydict()
        ):
            matching_files.append(f"file:{file}")
    return matching_files


def test_erase_removes_content_and_prevents_reingestion(spark, target):
    decoders, decode_count = counting_decoders(spark)
    job = DocumentJob(spark, target, Settings(decoders=decoders))
    write_source_files(
        target, a_pdf=FIRST, b_pdf=SECOND, order_pdf=ORDER, copy_pdf=ORDER
    )
    job.update()
    job.apply_reviews(ids(spark, ORDER).selectExpr("document_id", "'checked' AS notes"))
    remaining_df = job.read("silver_extracted_documents").filter(
        f"document_id != '{id_of(ORDER)}'"
    )
    expected_extractions = sorted(remaining_df.collect())
    assert find_files_with_content(target, ORDER)

    assert job.erase(ids(spark, ORDER, ORDER)) == []
    assert not find_files_with_content(target, ORDER)
    assert (
        sorted(job.read("silver_extracted_documents").collect()) == expected_extractions
    )
    reconciliation_rows = job.read("gold_invoice_po_reconciliation").collect()
    assert [row.match_status for row in reconciliation_rows] == ["PO_NOT_FOUND"] * 2
    assert len(list(Path(target.source_path).iterdir())) == decode_count.value == 4

    assert job.erase(ids(spark, SECOND)) == []
    assert not find_files_with_content(target, SECOND)

    drop_database(spark, target)
    write_source_files(
        target,
        renamed_pdf=ORDER,
        order_pdf=THIRD,
        a_pdf=THIRD,
        c_pdf=THIRD,
        d_pdf=FIRST,
    )
    restarted_job = DocumentJob(spark, target, Settings(decoders=decoders))
    restarted_job.update()
    assert get_gold_source_paths(restarted_job) == ["a.pdf", "c.pdf", "d.pdf"]
    assert decode_count.value == 6

    restarted_job.refresh_all()
    assert get_gold_source_paths(restarted_job) == [
        "a.pdf",
        "c.pdf",
        "d.pdf",
        "order.pdf",
    ]


def test_erase_does_not_reread_ingested_files(spark, target):
    job = DocumentJob(spark, target)
    write_source_files(target, a_pdf=FIRST, order_pdf=ORDER)
    job.update(through="bronze_documents")
    job.erase(ids(spark, ORDER))
    write_source_files(target, b_pdf=SECOND)
    job.update(through="bronze_documents")
    (listing_path,) = Path(target.storage_path).glob("bronze_documents/*/listing")
    assert pq.read_table(listing_path)["path"].to_pylist() == [b"b.pdf"]
    bronze_rows = job.read("bronze_documents").collect()
    assert sorted(row.source_file_path for row in bronze_rows) == ["a.pdf", "b.pdf"]


def test_erase_reports_and_preserves_files_written_by_other_jobs(spark, target):
    settings = Settings(
        deduplicate_content=True, model=LabelMatcher(Vocabulary.plain_english())
    )
    write_source_files(target, b_pdf=FIRST, order_pdf=ORDER)
    DocumentJob(spark, target, settings).update()
    existing_files = find_files_with_content(target, ORDER)

    write_source_files(target, a_pdf=FIRST, c_pdf=SECOND)
    job = DocumentJob(spark, target, settings)
    retained_paths = job.erase(ids(spark, ORDER))
    assert get_gold_source_paths(job) == ["b.pdf", "c.pdf"]
    assert set(existing_files) <= set(find_files_with_content(target, ORDER))
    assert all(
        file.startswith(tuple(retained_paths))
        for file in find_files_with_content(target, ORDER)
    )

    version = job.warehouse.current_version("bronze_documents")
    assert job.erase(ids(spark, ORDER)) == retained_paths
    assert get_gold_source_paths(job) == ["b.pdf", "c.pdf"]
    assert job.warehouse.current_version("bronze_documents") == version


@pytest.mark.parametrize("stop_after", [1, 3])
def test_interrupted_erase_is_completed_by_next_erase(
    spark, target, monkeypatch, stop_after
):
    decoders, decode_count = counting_decoders(spark)
    job = DocumentJob(spark, target, Settings(decoders=decoders))
    write_source_files(target, a_pdf=FIRST, order_pdf=ORDER)
    job.update()
    original_prepare = Handover.prepare
    prepare_results = []

    def prepare_and_interrupt(*args):
        prepare_results.append(original_prepare(*args))
        if len(prepare_results) == stop_after:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Handover, "prepare", prepare_and_interrupt)
        job.erase(ids(spark, ORDER))

    write_source_files(target, b_pdf=SECOND)
    assert job.erase(ids(spark)) == []
    assert get_gold_source_paths(job) == ["a.pdf", "b.pdf"]
    assert not find_files_with_content(target, ORDER)
    assert decode_count.value == 3
