"""End-to-end job tests on synthetic files: incremental loads, failures, refreshes and targets."""

import hashlib
import os
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docledger import cli
from docledger.decoders import TEXT_DECODERS
from docledger.learning.label_matcher import LabelMatcher
from docledger.plans.job import DocumentJob
from docledger.plans.lease import RunLease, TablesBusyError
from docledger.plans.tables import APPEND_TABLES, TABLES
from docledger.plans.target import Settings, Target
from docledger.sources.changes import ChangeTable
from docledger.sources.filesystem import FileSystem
from docledger.sources.vocabulary import Vocabulary
from docledger.streaming.aggregates import maintain_vendor_spend
from tests.builders import (
    docx,
    collect_column_by_path,
    pdf,
    pptx,
    build_document_text_lines,
)

HEADER_TABLES = [table.name for table in APPEND_TABLES[:4]]


@pytest.fixture
def target(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Target(
        str(tmp_path / "inbox"), tmp_path.name, str(tmp_path / "the 'tables'")
    )


def write_source_files(target, **files):
    for name, content in files.items():
        Path(target.source_path, name.replace("_", ".")).write_bytes(content)


def build_invoice_pdf(number, total="100.00"):
    return pdf(build_document_text_lines("Invoice", number, total, "PO Number: po-1"))


def drop_database(spark, target):
    spark.sql(f"DROP DATABASE {target.database} CASCADE")


def counting_decoders(spark, fail_at=None):
    """Return PDF decoders and a decode counter; files containing ``fail_at`` fail the task."""
    decode_count = spark.sparkContext.accumulator(0)

    def decode(content):
        if fail_at and fail_at in content:
            raise ImportError("executor lost")
        decode_count.add(1)
        return TEXT_DECODERS["pdf"](content)

    return {"pdf": decode}, decode_count


def test_update_handles_empty_source_then_populates_all_tables(spark, target):
    conf_before = spark.conf.getAll
    job = DocumentJob(spark, target)
    job.update()
    assert [row.row_count for row in job.control_totals().collect()] == [0] * 12

    write_source_files(
        target,
        invoice_pdf=build_invoice_pdf("I-1"),
        wrong_pdf=build_invoice_pdf("I-2", "100.03"),
        order_docx=docx(build_document_text_lines("Purchase Order", "PO-1", "100.00")),
        receipt_pptx=pptx(build_document_text_lines("Receipt", "R-1", "100.00")),
        photo_png=b"\x89PNG",
        notes_txt=b"ignored",
    )
    job.update()
    totals = {row.table_name: row for row in job.control_totals().collect()}
    assert [totals[name].row_count for name in TABLES] == [
        5,
        5,
        5,
        5,
        4,
        3,
        3,
        1,
        1,
        1,
        2,
        1,
    ]
    column_counts = [len(job.read(name).columns) for name in TABLES]
    assert column_counts == [8, 9, 11, 38, 12, 38, 10, 16, 14, 11, 9, 12]
    assert totals["gold_vendor_spend"][3:] == (None, None, Decimal(200))
    assert all(name.startswith(row.quality) for name, row in totals.items())
    assert all(table.description for table in spark.catalog.listTables(target.database))
    reconciliation_df = spark.sql(
        f"SELECT * FROM {target.database}.gold_invoice_po_reconciliation"
    )
    assert reconciliation_df.first().match_status == "MATCHED"
    assert spark.conf.getAll == conf_before


def test_each_path_is_processed_once_regardless_of_age_or_modification(spark, target):
    decoders, decode_count = counting_decoders(spark)
    job = DocumentJob(spark, target, Settings(decoders=decoders), tables=HEADER_TABLES)
    write_source_files(target, a_pdf=build_invoice_pdf("first"), empty_pdf=b"")
    job.update()
    write_source_files(
        target, a_pdf=build_invoice_pdf("changed"), b_pdf=build_invoice_pdf("old")
    )
    write_source_files(
        target, c_pdf=build_invoice_pdf("first"), empty_pdf=build_invoice_pdf("filled")
    )
    os.utime(Path(target.source_path, "b.pdf"), (1, 1))
    job.update()
    job.update()
    assert collect_column_by_path(job.read("silver_documents"), "invoice_number") == [
        "first",
        "old",
        "first",
    ]
    assert decode_count.value == 3


def test_failed_run_resumes_from_storage_without_catalog(spark, target):
    decoders, _ = counting_decoders(spark, fail_at=b"I-2")
    single_file_settings = Settings(
        decoders=decoders, files_per_batch=1, bytes_per_batch=1
    )
    for number in range(3):
        write_source_files(
            target, **{f"{number}_pdf": build_invoice_pdf(f"I-{number}")}
        )
        os.utime(Path(target.source_path, f"{number}.pdf"), (number + 1, number + 1))
    tables = [*HEADER_TABLES, "gold_vendor_spend"]
    with pytest.raises(StreamingQueryException, match="executor lost"):
        DocumentJob(spark, target, single_file_settings, tables=tables).update()

    # Simulate an orphan file left by a task of the failed batch.
    part_file = next(
        Path(target.storage_path, "silver_parsed_documents").rglob("part-*.parquet")
    )
    shutil.copy(part_file, part_file.with_name("part-orphan.parquet"))
    drop_database(spark, target)

    decoders, decode_count = counting_decoders(spark)
    job = DocumentJob(spark, target, Settings(decoders=decoders), tables=tables)
    assert job.attach() == HEADER_TABLES[:2]
    assert job.read("silver_parsed_documents").count() == 2
    job.update()
    assert decode_count.value == 1
    for name in HEADER_TABLES:
        assert collect_column_by_path(job.read(name), "source_file_path") == [
            "0.pdf",
            "1.pdf",
            "2.pdf",
        ]
    assert job.read("gold_vendor_spend").first().total_spend == 300


def test_refresh_rebuilds_only_selected_tables_and_next_update_propagates(
    spark, target
):
    decoders, decode_count = counting_decoders(spark)
    lenient_settings = Settings(decoders=decoders)
    tables = [*HEADER_TABLES, "silver_document_lines", "gold_documents"]
    write_source_files(
        target, a_pdf=build_invoice_pdf("I-1"), b_pdf=build_invoice_pdf("I-2", "100.02")
    )
    DocumentJob(spark, target, lenient_settings, tables=tables).update()
    drop_database(spark, target)

    job = DocumentJob(
        spark,
        target,
        replace(lenient_settings, tolerance=Decimal("0.01")),
        tables=tables,
    )
    job.refresh(["silver_documents"])
    statuses = collect_column_by_path(job.read("silver_documents"), "validation_status")
    assert statuses == ["VALID", "TOTAL_MISMATCH"]
    assert job.read("gold_documents").count() == 2
    assert job.warehouse.superseded_folders("silver_document_lines") == []

    job.update()
    assert job.read("gold_documents").count() == 1
    assert job.read("silver_document_lines").count() == 2
    assert len(job.warehouse.superseded_folders("silver_documents")) == 1
    assert decode_count.value == 2
    with pytest.raises(ValueError, match="silver_docs"):
        job.refresh(["silver_docs"])


def test_payload_columns_are_not_dictionary_encoded(spark, target):
    write_source_files(
        target, **{f"{number}_pdf": build_invoice_pdf("I-1") for number in range(40)}
    )
    DocumentJob(spark, target, tables=["silver_documents"]).update()
    largest_file = max(
        Path(target.storage_path).glob("*/*/rows/*.parquet"), key=os.path.getsize
    )
    row_group = pq.read_metadata(largest_file).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    has_dictionary = {
        column.path_in_schema: column.has_dictionary_page for column in columns
    }
    assert has_dictionary["validation_status"]
    assert not has_dictionary["extracted_document"]
    assert not has_dictionary["line_items.list.element.value"]
    assert not has_dictionary["parsed_document.elements.list.element.text"]


def test_full_refresh_rereads_overwritten_files_and_reuses_cached_responses(
    spark, target
):
    inference_count = spark.sparkContext.accumulator(0)

    class CountingMatcher(LabelMatcher):
        def __call__(self, texts, schema):
            inference_count.add(len(texts))
            return super().__call__(texts, schema)

    settings = Settings(model=CountingMatcher(Vocabulary.plain_english()))
    job = DocumentJob(spark, target, settings, tables=HEADER_TABLES)
    write_source_files(
        target, a_pdf=build_invoice_pdf("old"), b_pdf=build_invoice_pdf("same")
    )
    write_source_files(target, c_pdf=build_invoice_pdf("same"))
    job.update()
    write_source_files(target, a_pdf=build_invoice_pdf("new"))
    job.refresh_all()
    job.update()
    assert collect_column_by_path(job.read("silver_documents"), "invoice_number") == [
        "new",
        "same",
        "same",
    ]
    assert (
        collect_column_by_path(job.read("silver_documents"), "validation_status")
        == ["VALID"] * 3
    )
    assert inference_count.value == 3


def test_update_fails_while_another_run_holds_the_lease(spark, target):
    job = DocumentJob(
        spark, target, Settings(queue_seconds=0), tables=["bronze_documents"]
    )
    with RunLease(job.warehouse.files, f"{job.warehouse.root}/runs", 0, 60):
        with pytest.raises(TablesBusyError):
            job.update()
    job.update()


def test_lease_serializes_concurrent_runs(spark, tmp_path):
    active_runs = Counter()

    def run_with_lease(_):
        with RunLease(FileSystem(spark, str(tmp_path)), str(tmp_path), 120, 60):
            active_runs["now"] += 1
            time.sleep(0.1)
            active_runs["most"] = max(active_runs["most"], active_runs["now"])
            active_runs["now"] -= 1

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_with_lease, range(4)))
    assert active_runs["most"] == 1


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    file_system = FileSystem(spark, str(tmp_path))
    (tmp_path / "claim-killed").touch()
    os.utime(tmp_path / "claim-killed", (1, 1))
    with RunLease(file_system, str(tmp_path), 0, 3) as lease:
        time.sleep(3.5)
        lease.confirm()
        with pytest.raises(TablesBusyError), RunLease(file_system, str(tmp_path), 0, 3):
            pass


def test_cli_defaults_to_dev_target(spark, target, tmp_path, capsys):
    (tmp_path / "labels.csv").write_text(
        "printed_label,field_name,field_type,field_scope\ntotal,total_amount,number,header\n"
    )
    config_path = tmp_path / "job.toml"
    config_path.write_text(f"""
        [targets.dev]
        source_path = "{target.source_path}"
        database = "{target.database}"
        storage_path = "{target.storage_path}"
        [settings]
        tolerance = 0.05
        scan_decoder = "docledger.decoders.scans:needs_recognition"
        vocabulary.field_labels = "{tmp_path}/labels.csv"
        """)

    def run_cli(*args):
        cli.main([*args, "--config", str(config_path)], spark)
        return capsys.readouterr().out

    assert run_cli("status") == "nothing is stored yet\n"
    write_source_files(target, a_pdf=build_invoice_pdf("I-1", "123.45"))
    run_cli("update", "--through", "silver_documents")
    run_cli("refresh", "--tables", "silver_documents")
    assert "123.45" in run_cli("status")
    assert run_cli("review") == "1 rejected rows\n"
    assert run_cli("superseded").count("silver_documents/version-") == 1
    digest = hashlib.sha256(build_invoice_pdf("I-1", "123.45")).hexdigest()
    (tmp_path / "reviews.csv").write_text(
        f"document_id,document_type,invoice_number,subtotal\n{digest},Invoice,I-1,123.45\n"
    )
    run_cli("correct", str(tmp_path / "reviews.csv"))
    run_cli("reextract")
    assert "HOLD_INCOMPLETE" in run_cli("pay", "2024-12-31")
    assert spark.table(f"{target.database}.proposed_payments").isEmpty()
    with pytest.raises(ValueError, match="unknown target 'prod'"):
        run_cli("update", "--target", "prod")


def test_managed_table_with_same_name_is_not_overwritten(spark, target):
    table_name = f"{target.database}.bronze_documents"
    spark.sql(f"CREATE DATABASE {target.database}")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="someone else"):
        DocumentJob(spark, target).update()
    assert spark.table(table_name).count() == 3


def test_polling_recomputes_gold_only_when_silver_is_newer(spark, target):
    job = DocumentJob(spark, target, tables=["silver_documents", "gold_documents"])
    write_source_files(target, **{"scan 12:30_pdf": build_invoice_pdf("I-1")})
    job.update()
    drop_database(spark, target)
    job.update()
    assert job.warehouse.versions("gold_documents") == [1]
    assert job.read("gold_documents").count() == 1

    write_source_files(target, b_pdf=build_invoice_pdf("I-2"))
    job.update(through="silver_documents")
    job.update()
    assert job.read("gold_documents").count() == 2


def test_job_prunes_only_its_own_gold_versions(spark, target):
    tables = ["silver_documents", "gold_documents"]
    write_source_files(target, a_pdf=build_invoice_pdf("I-1"))
    DocumentJob(spark, target, tables=tables).update()
    job = DocumentJob(spark, target, Settings(kept_versions=2), tables=tables)
    for _ in range(10):
        job.update(only_if_new=False)
    assert job.warehouse.versions("gold_documents") == [1, 10, 11]
    assert job.read("gold_documents").count() == 1


def test_run_with_expired_lease_publishes_nothing(spark, target):
    job = DocumentJob(
        spark, target, Settings(claim_expiry_seconds=1e-6), tables=["gold_documents"]
    )
    with pytest.raises(TablesBusyError, match="expired"):
        job.update()
    assert job.warehouse.versions("gold_documents") == []


def test_update_recovers_after_model_outage(spark, target):
    class UnreachableMatcher(LabelMatcher):
        def __call__(self, texts, schema):
            raise TimeoutError("no answer")

    def create_job(model_class):
        settings = Settings(model=model_class(Vocabulary.plain_english()))
        return DocumentJob(spark, target, settings, tables=HEADER_TABLES)

    write_source_files(
        target, a_pdf=build_invoice_pdf("I-1"), b_pdf=build_invoice_pdf("I-2")
    )
    with pytest.raises(StreamingQueryException, match="TimeoutError: no answer"):
        create_job(UnreachableMatcher).update()
    job = create_job(LabelMatcher)
    job.update()
    assert (
        collect_column_by_path(job.read("silver_documents"), "validation_status")
        == ["VALID"] * 2
    )


def test_content_deduplication_is_idempotent_on_batch_replay(spark, target):
    job = DocumentJob(
        spark, target, Settings(deduplicate_content=True), tables=HEADER_TABLES[:2]
    )
    job.update()
    write_source_files(
        target, a_pdf=build_invoice_pdf("I-1"), b_pdf=build_invoice_pdf("I-1")
    )
    job.update()
    # Simulate a crash after the batch is written but before the checkpoint commit.
    for commit_file in Path(target.storage_path).glob(
        "bronze_documents/*/progress/commits/*0*"
    ):
        commit_file.unlink()
    write_source_files(
        target, c_pdf=build_invoice_pdf("I-1"), d_pdf=build_invoice_pdf("I-2")
    )
    job.update()
    for name in job.tables:
        assert collect_column_by_path(job.read(name), "source_file_path") == [
            "a.pdf",
            "d.pdf",
        ]
    with pytest.raises(ValueError, match="refresh bronze_documents"):
        DocumentJob(spark, target, tables=job.tables).update()


def test_custom_file_format_feeds_downstream_stream(spark, target, tmp_path):
    txt_decoders = {"txt": lambda content: [content.decode().split("\n")]}
    settings = Settings(extensions=["txt"], decoders=txt_decoders)
    write_source_files(
        target,
        a_txt="\n".join(build_document_text_lines("Invoice", "I-1", "100")).encode(),
        b_pdf=b"ignored",
    )
    job = DocumentJob(spark, target, settings, tables=["silver_documents"])
    job.update()
    maintain_vendor_spend(job.stream("silver_documents"), f"{tmp_path}/live")
    assert job.read("silver_documents").count() == 1
    assert (
        ChangeTable.open(spark, f"{tmp_path}/live/result").read().first().total_spend
        == 100
    )


def test_multi_batch_delivery_uses_multiple_tasks_per_core(spark, target):
    num_cores = spark.sparkContext.defaultParallelism
    write_source_files(
        target,
        **{
            f"{number}_pdf": build_invoice_pdf(f"I-{number}")
            for number in range(3 * num_cores)
        },
    )
    job = DocumentJob(
        spark, target, Settings(files_per_batch=num_cores), tables=HEADER_TABLES
    )
    job.update()
    for name in HEADER_TABLES:
        assert (
            len(job.read(name).inputFiles()) == job.read(name).count() == 3 * num_cores
        )
