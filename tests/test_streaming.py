"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from docledger.operators.headers import validate_documents
from docledger.queries import sql
from docledger.session import build_stream_session
from docledger.sources.batches import BucketedHistory
from docledger.sources.changes import ChangeTable
from docledger.sources.datasets import Dataset
from docledger.streaming.aggregates import maintain_vendor_spend, monitor_validation
from docledger.streaming.alerts import alert_duplicate_invoices, alert_unbilled_orders
from docledger.streaming.reconciliation import (
    maintain_reconciliation,
    read_reconciliation,
)
from docledger.streaming.trigger import for_each_batch
from tests.builders import (
    EXTRACTED_SCHEMA,
    BASE_TIMESTAMP,
    file_row,
    invoice,
    order,
    write_extracted,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_final_plan
from tests.crowded import generate_dense_rows

JOBS = {
    "gold_vendor_spend": maintain_vendor_spend,
    "gold_invoice_po_reconciliation": maintain_reconciliation,
    "validation_windows": monitor_validation,
    "duplicate_invoice_alerts": alert_duplicate_invoices,
    "unbilled_orders": alert_unbilled_orders,
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends a batch of extractions and runs a job in its own session."""
    source_dir = tmp_path / "extracted_documents.parquet"
    source_dir.mkdir()

    def append_and_run(job, *rows):
        write_extracted(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet", *rows
        )
        reader = build_stream_session(spark).readStream.schema(
            from_arrow_schema(EXTRACTED_SCHEMA)
        )
        return job(
            validate_documents(reader.parquet(str(source_dir))), str(tmp_path / "job")
        )

    return append_and_run


def row_ingested_on_day(day, extraction):
    return file_row(
        f"{day} {extraction}",
        ingested_at=BASE_TIMESTAMP + timedelta(day),
        extracted_document=extraction,
    )


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_batch_replay_are_idempotent(feed, tmp_path, name):
    rows = generate_dense_rows(600)
    feed(JOBS[name], *rows[:200])
    feed(JOBS[name], *rows[200:400])
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in (tmp_path / "job/progress/commits").glob("*1*"):
        commit_file.unlink()
    result_df = feed(JOBS[name], *rows[400:])
    assert assert_matches_sql(result_df, sql.build_statement(name), str(tmp_path)) > 0


def test_late_order_replaces_unmatched_row_and_revision_adds_row(feed):
    def ingest_and_get_statuses(day, extraction):
        result_df = feed(maintain_reconciliation, row_ingested_on_day(day, extraction))
        return sorted(row.match_status for row in result_df.collect())

    assert ingest_and_get_statuses(0, invoice()) == ["PO_NOT_FOUND"]
    assert ingest_and_get_statuses(900, order()) == ["MATCHED"]
    assert ingest_and_get_statuses(901, order(currency="EUR")) == [
        "CURRENCY_MISMATCH",
        "MATCHED",
    ]


def test_settled_matches_are_read_without_join_or_shuffle(
    spark, scattered, feed, tmp_path
):
    feed(maintain_reconciliation, invoice(), invoice(purchase_order_number="PO-2"))
    result_df = feed(maintain_reconciliation, order())
    assert_same_rows(read_reconciliation(spark, str(tmp_path / "job")), result_df)
    plan_above_scan, settled_path, _ = get_final_plan(result_df).partition("/settled/")
    assert (
        settled_path
        and "Exchange" not in plan_above_scan
        and "Join" not in plan_above_scan
    )


def test_small_batch_reads_only_matching_history_buckets(spark, tmp_path):
    df = spark.range(500).toDF("key")
    history = BucketedHistory(spark, str(tmp_path), df.schema, ["key"], buckets=8)
    for batch_id, batch_df in [(0, df), (0, df), (1, df.limit(0)), (2, df), (3, df)]:
        history.record(batch_id, batch_df)
    matched_df = history.matching(df.where("key = 7"), before=3)
    assert matched_df.collect() == [(7,), (7,)] and len(matched_df.inputFiles()) == 2
    with pytest.raises(ValueError, match="another number of buckets"):
        BucketedHistory(spark, str(tmp_path), df.schema, ["key"], buckets=16)


def test_spend_stream_reads_each_row_once_without_python_udf(feed, monkeypatch, capsys):
    input_row_counts = []
    original_stop = StreamingQuery.stop

    def inspect_and_stop(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        query.explain()
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", inspect_and_stop)
    spend = feed(
        maintain_vendor_spend, *[row_ingested_on_day(0, invoice())] * 5
    ).first()
    assert (spend.document_count, spend.total_spend, sum(input_row_counts)) == (
        1,
        550,
        5,
    )
    plan = capsys.readouterr().out
    assert "partial_sum" in plan and "Arrow" not in plan


def test_table_with_enough_files_is_streamed_in_place(spark, tmp_path):
    spark.range(30, numPartitions=3).write.parquet(f"{tmp_path}/rows.parquet")
    stream_df = (
        Dataset(str(tmp_path), "rows")
        .stream(spark, portions=3)
        .select(input_file_name())
    )
    batch_files = []
    for_each_batch(
        stream_df, lambda df, _: batch_files.append(set(df.collect())), str(tmp_path)
    )
    assert [len(files) for files in batch_files] == [1, 1, 1]
    assert all("/rows.parquet/" in path for files in batch_files for (path,) in files)


def test_alert_is_raised_after_deadline_and_retracted_by_late_data(feed):
    def ingest_and_get_alerts(*rows):
        return [row.po_number for row in feed(alert_unbilled_orders, *rows).collect()]

    assert (
        ingest_and_get_alerts(
            row_ingested_on_day(0, order()), row_ingested_on_day(60, None)
        )
        == []
    )
    assert ingest_and_get_alerts(row_ingested_on_day(61, None)) == ["PO-1"]
    assert ingest_and_get_alerts(row_ingested_on_day(70, invoice())) == ["PO-1"]
    assert ingest_and_get_alerts(row_ingested_on_day(60, invoice())) == []


def test_change_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    def build_df(pairs):
        return spark.createDataFrame(list(pairs), "key int, value int")

    table = ChangeTable(
        spark, str(tmp_path), build_df([]).schema, ["key"], batches_per_snapshot=3
    )
    # Simulate the output directory left by an incomplete write.
    build_df([(9, 9)]).write.parquet(str(tmp_path / "changes-0000000001-failed"))
    (tmp_path / "changes-0000000001-failed/_SUCCESS").unlink()

    expected_states = [{}]
    for batch_id in range(7):
        upserts, deleted_key = {batch_id: batch_id, None: batch_id}, batch_id - 2
        table.upsert(
            batch_id, build_df(upserts.items()), build_df([(deleted_key, None)])
        )
        table.upsert(batch_id, build_df([(batch_id, -1)]))
        expected_states.append(
            {
                k: v
                for k, v in (expected_states[-1] | upserts).items()
                if k != deleted_key
            }
        )
    for before_batch_id, expected in enumerate(expected_states):
        rows = table.read(before_batch_id).collect()
        assert len(rows) == len(expected) and dict(rows) == expected

    superseded = table.superseded_folders()
    assert len(superseded) == 3
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(
        ChangeTable.open(spark, str(tmp_path)).read(),
        build_df(expected_states[-1].items()),
    )
