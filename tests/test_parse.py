"""Tests for ingestion and parsing on Spark. All files, including corrupt ones, are synthetic."""

import hashlib

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from docledger.decoders.scans import needs_recognition
from docledger.operators.ingest import SUPPORTED_EXTENSIONS, ingest
from docledger.operators.parse import parse_documents, flatten_parse_results
from docledger.queries import extraction, inputs, tables
from docledger.sources.archive import unpack_files
from docledger.sources.folder import read_folder
from tests.builders import BASE_TIMESTAMP, docx, pdf, pptx
from tests.comparison import assert_same_rows


def files(spark, contents):
    rows = [
        (path, BASE_TIMESTAMP, len(content), content)
        for path, content in contents.items()
    ]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length long, content binary"
    )


def outcomes(spark, contents, **decoders):
    parsed_df = flatten_parse_results(
        parse_documents(ingest(files(spark, contents)), **decoders)
    )
    return {row.source_file_path: row for row in parsed_df.collect()}


def test_ingests_only_visible_supported_files(spark, tmp_path):
    expected_paths = [
        "U.PDF",
        "x.tar.pdf",
        "scan 12:30.pdf",
        "a/b=c/R&D, 50%20 (1) [2]+.Docx",
    ]
    expected_paths += [f"one.{extension}" for extension in SUPPORTED_EXTENSIONS]
    ignored_paths = [
        "n.txt",
        "pdf",
        "x.",
        "old.pdf/noext",
        "_h.pdf",
        ".d.pdf",
        "_a=b/c.pdf",
        "../up.pdf",
    ]
    files_df = files(
        spark,
        {path: b"same" for path in expected_paths + ignored_paths} | {"empty.pdf": b""},
    )
    source_dir = tmp_path / "in box"
    unpack_files(files_df, str(source_dir))

    bronze_df = ingest(read_folder(spark, str(source_dir), SUPPORTED_EXTENSIONS)).drop(
        "ingested_at"
    )
    assert {row.source_file_path for row in bronze_df.collect()} == set(expected_paths)
    assert bronze_df.first().document_id == hashlib.sha256(b"same").hexdigest()
    assert_same_rows(bronze_df, ingest(files_df).drop("ingested_at"))
    assert not (tmp_path / "up.pdf").exists()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpack_creates_each_directory_once_and_overwrites_files(
    spark, tmp_path, monkeypatch, is_mounted
):
    create_dir_count = spark.sparkContext.accumulator(0)
    root = str(tmp_path)

    def create_counting_file_system(_):
        class CountingFileSystem(
            fs.LocalFileSystem if is_mounted else fs.SubTreeFileSystem
        ):
            def create_dir(self, path):
                create_dir_count.add(1)
                super().create_dir(path)

        return (
            CountingFileSystem()
            if is_mounted
            else CountingFileSystem("/", fs.LocalFileSystem())
        ), root

    monkeypatch.setattr(
        "docledger.sources.archive.task_file_system", create_counting_file_system
    )
    paths = [f"{folder}{number}.pdf" for number in range(5) for folder in ("", "a/é/")]
    contents = {path: path.encode() for path in paths}
    (tmp_path / "0.pdf").write_bytes(b"an older and longer file")
    unpack_files(files(spark, contents).coalesce(1), root)

    unpacked_files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert {
        str(file.relative_to(root)): file.read_bytes() for file in unpacked_files
    } == contents
    assert create_dir_count.value == 2


def test_all_formats_parse_to_same_elements(spark):
    first_page = ["  Invoice ", "", "Qty | Item"]
    second_page = ["Total: 1"]
    contents = {
        "a.pdf": pdf(first_page, second_page, compressed=True),
        "a.docx": docx(first_page + second_page),
        "a.pptx": pptx(first_page, second_page),
    }
    for path, row in outcomes(spark, contents).items():
        assert row.text == "  Invoice \nQty | Item\nTotal: 1"
        assert (row.parse_failed, row.element_count, row.table_row_count) == (
            False,
            3,
            1,
        )
        assert row.page_count == (1 if path == "a.docx" else 2)


def test_unreadable_file_produces_error_row(spark):
    contents = {
        "cut.pdf": pdf(["text"])[:-9],
        "blank.pdf": pdf([""]),
        "misnamed.docx": pptx(["text"]),
        "broken.pptx": pptx(["text"])[:99],
        "image.png": b"\x89PNG",
    }
    rows_by_path = outcomes(spark, contents)
    assert rows_by_path.keys() == contents.keys()
    for row in rows_by_path.values():
        assert row.parse_failed and row.parse_error
        assert (row.text, row.page_count, row.element_count) == (None, None, 0)


def test_scan_decoder_runs_only_on_files_without_text(spark):
    def fake_ocr(content):
        if b"smudge" in content:
            raise RuntimeError("illegible")
        return [["recognised"], ["a | b"]]

    contents = {"text.pdf": pdf(["typed"]), "scan.pdf": pdf([])}
    contents |= {"a.png": b"ink", "b.png": b"smudge"}
    rows_by_path = outcomes(spark, contents, scan_decoder=fake_ocr)
    assert rows_by_path["text.pdf"].text == "typed"
    assert (
        rows_by_path["scan.pdf"].text
        == rows_by_path["a.png"].text
        == "recognised\na | b"
    )
    assert rows_by_path["b.png"].parse_error == "RuntimeError: illegible"


def test_legacy_office_file_without_ocr_returns_error_and_no_partial_text(spark):
    content = b"\xd0\xcf\x11\xe0Invoice No: INV-1\rVendor: M\xfcller\rTotal: 5.00"
    row = outcomes(spark, {"a.doc": content}, scan_decoder=needs_recognition)["a.doc"]
    assert row.text is None and "recognises characters" in row.parse_error


def test_missing_dependency_fails_job_instead_of_each_file(spark):
    def fake_ocr(content):
        raise ModuleNotFoundError("no OCR library")

    with pytest.raises(PythonException, match="no OCR library"):
        outcomes(spark, {"a.png": b"ink"}, scan_decoder=fake_ocr)


def test_stored_parse_results_match_single_pass_parsing(spark, medium_dir):
    stored_df = tables.silver_parsed_documents(spark, medium_dir)
    single_pass_df = extraction.parse_scanned_documents(spark, medium_dir).drop(
        "parse_error"
    )
    assert_same_rows(stored_df, single_pass_df)
    assert (
        stored_df.count()
        == ingest(inputs.read(spark, medium_dir, inputs.FIRST_DELIVERY)).count()
    )
    assert 0 < stored_df.filter("parse_failed").count() < stored_df.count() / 4
