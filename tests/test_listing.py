"""Tests for listing and reading a mounted folder on the executors. All files are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from docledger.plans.job import DocumentJob
from docledger.plans.target import Settings, Target
from tests.builders import collect_column_by_path
from tests.test_job import write_source_files

BRONZE = "bronze_documents"


def create_bronze_job(spark, base_dir, **settings):
    (base_dir / "inbox").mkdir(parents=True)
    target = Target(str(base_dir / "inbox"), base_dir.name, str(base_dir / "tables"))
    return DocumentJob(spark, target, Settings(**settings), tables=[BRONZE])


def get_listed_paths(job):
    listing_path = max(Path(job.target.storage_path).glob(f"{BRONZE}/*/listing"))
    return sorted(
        path.decode() for path in pq.read_table(listing_path)["path"].to_pylist()
    )


def test_parallel_recursive_listing_ingests_oldest_files_first(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("docledger.sources.listing._NAMES_PER_TASK", 1)
    job = create_bronze_job(spark, tmp_path, files_per_batch=2)
    expected_paths = [
        "z.PDF",
        "old.pdf/é 12:30.pdf",
        "a/b=c/R&D, 50%20 [2]+.Docx",
        "a/x.pdf",
        "a/d/y.png",
    ]
    for mtime, path in enumerate(
        [*expected_paths, "n.txt", "pdf", "_h.pdf", "a/.d/c.pdf"], 1
    ):
        file = Path(job.target.source_path, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(path.encode())
        os.utime(file, (mtime, mtime))
    job.update()
    bronze_df = job.read(BRONZE).orderBy("ingested_at", "source_modified_at")
    bronze_df = bronze_df.selectExpr(
        "unix_seconds(source_modified_at)", "string(document_content)"
    )
    assert bronze_df.collect() == list(enumerate(expected_paths, 1))
    assert (
        get_listed_paths(job)
        == collect_column_by_path(job.read(BRONZE), "source_file_path")
        == sorted(expected_paths)
    )
    assert (
        max(
            batch_size
            for _, batch_size in job.read(BRONZE)
            .groupBy("ingested_at")
            .count()
            .collect()
        )
        == 2
    )


def test_table_created_without_listing_does_not_reingest_paths(
    spark, tmp_path, monkeypatch
):
    job = create_bronze_job(spark, tmp_path)
    write_source_files(job.target, a_pdf=b"first")
    with monkeypatch.context() as patch:
        patch.setattr("docledger.plans.job.is_mounted", lambda *_: False)
        job.update()
    write_source_files(job.target, a_pdf=b"changed", b_pdf=b"second")
    job.update()
    assert collect_column_by_path(job.read(BRONZE), "document_content") == [
        b"first",
        b"second",
    ]


def test_listings_are_isolated_per_target(spark, tmp_path):
    prod_job, dev_job = (
        create_bronze_job(spark, tmp_path / name)
        for name in ("listed_prod", "listed_dev")
    )
    write_source_files(prod_job.target, a_pdf=b"prod", b_pdf=b"only prod")
    write_source_files(dev_job.target, a_pdf=b"dev")
    prod_job.update()
    dev_job.update()
    assert (get_listed_paths(prod_job), get_listed_paths(dev_job)) == (
        ["a.pdf", "b.pdf"],
        ["a.pdf"],
    )
    assert collect_column_by_path(dev_job.read(BRONZE), "document_content") == [b"dev"]


def test_checkpoint_grows_per_batch_not_per_file(spark, tmp_path):
    job = create_bronze_job(spark, tmp_path)
    for file_count in (20, 50, 50):
        write_source_files(
            job.target, **{f"{number}_pdf": b"content" for number in range(file_count)}
        )
        job.update()
    source_logs = Path(job.target.storage_path).glob(
        f"{BRONZE}/*/progress/sources/0/[0-9]*"
    )
    assert [log_file.read_text().count('"path"') for log_file in source_logs] == [1, 1]
    assert job.read(BRONZE).count() == 50


def test_partition_discovery_parallelism_is_capped_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("docledger.session.is_local", lambda _: False)
    conf = create_bronze_job(spark, tmp_path).warehouse.spark.conf
    assert conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == "64"


def test_full_refresh_rebuilds_listing_from_current_files(spark, tmp_path):
    job = create_bronze_job(spark, tmp_path)
    write_source_files(job.target, a_pdf=b"old", gone_pdf=b"gone")
    job.update()
    Path(job.target.source_path, "gone.pdf").unlink()
    write_source_files(job.target, a_pdf=b"new", b_pdf=b"added")
    job.refresh_all()
    job.update()
    assert get_listed_paths(job) == ["a.pdf", "b.pdf"]
    assert collect_column_by_path(job.read(BRONZE), "document_content") == [
        b"new",
        b"added",
    ]
