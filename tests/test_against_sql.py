"""Check that every exact query returns the same rows as its reference SQL."""

from pathlib import Path

import pytest

from docledger.queries import sql
from docledger.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()

STATEMENTS = {
    name: name
    for name in QUERIES
    if Path(sql.__file__).with_name(f"{name}.sql").exists()
} | {
    "stream_vendor_spend": "gold_vendor_spend",
    "stream_reconciliation": "gold_invoice_po_reconciliation",
    "stream_validation_monitor": "validation_windows",
    "stream_duplicate_invoice_alerts": "duplicate_invoice_alerts",
    "stream_unbilled_orders": "unbilled_orders",
}

# Queries that combine or compare rows, making them sensitive to ties and duplicate keys.
CROSS_ROW_QUERIES = """
    allocate_header_charges arrival_batches audit_sample deduplicate_documents document_families
    duplicate_invoices duplicate_uploads extraction_disagreements gold_document_lines
    gold_invoice_po_reconciliation invoice_replacement_chains line_level_match open_purchase_orders
    payables_aging payment_terms_check po_cumulative_billing po_not_found_causes
    reconciliation_summary rejected_documents spend_overstatement spend_restatements spend_rollup
    suggest_purchase_orders suspected_double_billing tax_rate_deviations three_way_match
    top_vendors_by_month unit_price_history unit_price_outliers vendor_concentration
    vendor_quality_scorecard vendor_spend_trend early_payment_discounts purchase_cycle_times
    propose_payment_run
""".split()


def assert_query_matches_sql(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    if query_name == "conversion_failures":
        result_df = result_df.drop("raw_value")
    return assert_matches_sql(
        result_df, sql.build_statement(STATEMENTS[query_name]), data_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, medium_dir, name):
    assert assert_query_matches_sql(spark, name, medium_dir) > 0


@pytest.mark.parametrize("name", CROSS_ROW_QUERIES)
def test_query_matches_sql_with_ties_and_duplicate_keys(
    spark, scattered, crowded_dir, name
):
    assert assert_query_matches_sql(spark, name, crowded_dir) > 0
