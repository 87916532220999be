"""Tests that end-to-end runs on archived deliveries match a batch run on the expected files."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, sha2

from docledger.plans.tables import APPEND_TABLES, GOLD_TABLES, WATCHED_FOLDER
from docledger.plans.target import Settings
from docledger.queries import inputs, intake, runs, streams
from docledger.sources.scratch import checkpoint
from tests.comparison import assert_same_rows


def build_tables_in_memory(source_tables, settings):
    """Build the tables downstream of `source_tables` without folders, streams or a warehouse."""
    tables = dict(source_tables)
    for table in APPEND_TABLES:
        if table.inputs[0] in tables:
            tables[table.name] = checkpoint(
                table.build(tables[table.inputs[0]], settings)
            )
    for table in GOLD_TABLES:
        tables[table.name] = table.build(*[tables[name] for name in table.inputs])
    return {name: df for name, df in tables.items() if name not in source_tables}


@pytest.fixture(scope="module")
def deliveries(spark, medium_dir):
    return [inputs.read(spark, medium_dir, name) for name in inputs.DELIVERIES]


@pytest.fixture(scope="module")
def tables_of(spark, medium_dir):
    settings = Settings(inputs.vocabulary(spark, medium_dir))
    return lambda files_df: build_tables_in_memory({WATCHED_FOLDER: files_df}, settings)


def row_counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_initial_run_control_totals_reconcile(spark, small_dir):
    totals = {
        row.table_name: row
        for row in runs.update_all_tables(spark, small_dir).collect()
    }
    type_totals = [
        totals[f"gold_{name}"] for name in ("invoices", "purchase_orders", "receipts")
    ]
    assert len(totals) == 12
    assert (
        sum(row.row_count for row in type_totals)
        == totals["gold_documents"].row_count
        > 0
    )
    assert (
        type_totals[0].amount_sum + type_totals[2].amount_sum
        == totals["gold_vendor_spend"].amount_sum
    )
    assert totals["bronze_documents"].amount_sum is None


def test_environments_are_isolated(spark, medium_dir, deliveries, tables_of):
    totals = runs.update_environments(spark, medium_dir).collect()
    for environment, files_df in zip(("prod", "dev"), deliveries, strict=True):
        stored_counts = {
            row.table_name: row.row_count for row in totals if row.target == environment
        }
        assert stored_counts == row_counts(tables_of(files_df))


def test_incremental_update_keeps_first_version_of_each_file(
    spark, medium_dir, deliveries, tables_of
):
    first_df, second_df = deliveries
    result_df = runs.incremental_update(spark, medium_dir)
    expected_df = tables_of(
        first_df.union(second_df.join(first_df, "path", "left_anti"))
    )["silver_documents"]
    common_columns = [name for name in result_df.columns if name in expected_df.columns]
    assert_same_rows(
        result_df.select(common_columns), expected_df.select(common_columns)
    )
    ingested_df = intake.inbox_audit(spark, medium_dir).filter(
        "outcome IN ('NEW', 'COPY')"
    )
    assert_same_rows(
        result_df.select("source_file_path", "run_number").toDF("path", "delivery"),
        ingested_df.select("path", "delivery"),
    )


def test_full_refresh_uses_latest_version_of_each_file(
    spark, medium_dir, deliveries, tables_of
):
    first_df, second_df = deliveries
    expected_tables = tables_of(
        second_df.union(first_df.join(second_df, "path", "left_anti"))
    )
    rebuilt_df = runs.full_refresh(spark, medium_dir)
    assert_same_rows(rebuilt_df, expected_tables["gold_invoice_po_reconciliation"])


def test_resumed_run_matches_uninterrupted_run(
    spark, medium_dir, deliveries, tables_of
):
    expected_df = tables_of(deliveries[0])["gold_vendor_spend"]
    assert_same_rows(runs.resume_after_stop(spark, medium_dir), expected_df)


def test_gold_is_stale_between_refresh_and_next_update(spark, medium_dir):
    def count_valid_documents(tolerance):
        source_tables = {
            "silver_extracted_documents": inputs.read_extracted(spark, medium_dir)
        }
        return build_tables_in_memory(
            source_tables, Settings(tolerance=Decimal(tolerance))
        )["gold_documents"].count()

    old_count = count_valid_documents("0.02")
    new_count = count_valid_documents("0.01")
    rows = runs.selective_refresh(spark, medium_dir).collect()
    counts = {(row.table_name, row.phase): row.valid_count for row in rows}
    phases = ("before", "refreshed", "updated")
    assert len(counts) == 27 and new_count < old_count
    assert [counts["silver_documents", phase] for phase in phases] == [
        old_count,
        new_count,
        new_count,
    ]
    assert [counts["gold_documents", phase] for phase in phases] == [
        old_count,
        old_count,
        new_count,
    ]
    assert (
        len(
            {row.row_count for row in rows if row.table_name == "silver_document_lines"}
        )
        == 1
    )


def test_content_is_deduplicated_across_runs(spark, medium_dir):
    stored_df = streams.stream_deduplicate_content(spark, medium_dir)
    audit_df = intake.inbox_audit(spark, medium_dir).withColumnRenamed(
        "path", "source_file_path"
    )
    keys = ["document_id", "delivery"]
    assert_same_rows(
        stored_df.select(keys), audit_df.filter(col("outcome") == "NEW").select(keys)
    )
    assert stored_df.join(audit_df, [*keys, "source_file_path"], "left_anti").isEmpty()


def test_erasure_matches_run_without_erased_files(
    spark, medium_dir, deliveries, tables_of
):
    first_df, second_df = deliveries
    initial_tables = tables_of(first_df)
    expired_df = initial_tables["silver_documents"].filter(
        col("document_date") < runs.RETENTION_CUTOFF
    )
    is_retained = ~sha2("content", 256).isin(
        [row.document_id for row in expired_df.collect()]
    )
    combined_df = first_df.unionByName(second_df.join(first_df, "path", "left_anti"))
    rows = runs.erase_documents(spark, medium_dir).collect()
    assert len(rows) == 36 and not expired_df.isEmpty()
    for phase, files_df in [("erased", first_df), ("updated", combined_df)]:
        counts = {row.table_name: row.row_count for row in rows if row.phase == phase}
        assert counts == row_counts(tables_of(files_df.filter(is_retained)))
