"""Check that sketch-based estimates stay within their error bounds."""

import itertools
import math
from collections import defaultdict

from docledger.analytics.spend import compute_amount_quantiles
from docledger.queries import inputs, intake, spend
from tests.builders import invoice, build_silver_df


def assert_quantile(estimate, sorted_values, percentile, rank_error):
    def get_value_at_rank(rank):
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    quantile = percentile / 100
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    assert get_value_at_rank(min_rank) <= estimate <= get_value_at_rank(max_rank)


def test_approx_distinct_counts_within_error_bounds(spark, large_dir):
    headers_df = inputs.load_headers(spark, large_dir).select(
        "ingested_at", "document_id", "seller_name"
    )
    rows_by_month = defaultdict(list)
    for row in headers_df.toArrow().to_pylist():
        rows_by_month[row["ingested_at"].date().replace(day=1)].append(row)
    estimates = sorted(intake.approx_distinct_counts(spark, large_dir).collect())
    assert {row.ingest_month: row.row_count for row in estimates} == {
        month: len(rows) for month, rows in rows_by_month.items()
    }
    for entity, column in {"document": "document_id", "vendor": "seller_name"}.items():
        cumulative_values = set()
        for row in estimates:
            monthly_values = {
                document[column] for document in rows_by_month[row.ingest_month]
            } - {None}
            cumulative_values |= monthly_values
            assert abs(row[f"{entity}_estimate"] - len(monthly_values)) <= max(
                2, 0.05 * len(monthly_values)
            )
            assert abs(row[f"{entity}s_to_date"] - len(cumulative_values)) <= max(
                2, 0.05 * len(cumulative_values)
            )


def test_approx_stage_latency_within_error_bounds(spark, large_dir):
    timestamp_columns = (
        "source_modified_at",
        "ingested_at",
        "parsed_at",
        "extracted_at",
    )
    files_df = inputs.read_extracted(spark, large_dir).select(
        "source_file_path", "file_extension", *timestamp_columns
    )
    latencies = defaultdict(list)
    for row in files_df.distinct().toArrow().to_pylist():
        for stage, (start, end) in zip(
            ("ingest", "parse", "extract"), itertools.pairwise(timestamp_columns)
        ):
            latencies[row["file_extension"], stage].append(
                (row[end] - row[start]).total_seconds()
            )
    estimates = intake.approx_stage_latency(spark, large_dir).collect()
    assert len(estimates) == len(latencies)
    for row in estimates:
        values = sorted(latencies[row.file_extension, row.stage])
        assert (row.file_count, row.max_seconds) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_seconds"], values, percentile, 0.005)


def test_approx_amount_quantiles_within_error_bounds(spark, large_dir):
    documents_df = inputs.load_valid_documents(spark, large_dir)
    totals = defaultdict(list)
    for row in documents_df.select(
        "document_type", "currency", "total_amount"
    ).collect():
        totals[row.document_type, row.currency].append(row.total_amount)
    estimates = spend.approx_amount_quantiles(spark, large_dir).collect()
    assert len(estimates) == len(totals)
    for row in estimates:
        values = sorted(totals[row.document_type, row.currency])
        assert row.row_count == len(values)
        assert (row.min_amount, row.max_amount) == (values[0], values[-1])
        for percentile in (25, 50, 90, 99):
            assert_quantile(row[f"p{percentile}_amount"], values, percentile, 0.002)


def test_quantiles_preserve_cent_precision_for_maximum_amounts(spark):
    totals = ["1234567890123456.78", "9999999999999999.99", "9999999999999999.99"]
    row = compute_amount_quantiles(
        build_silver_df(spark, *[invoice(total_amount=total) for total in totals])
    ).first()
    assert [str(row.p25_amount), str(row.p50_amount), str(row.p99_amount)] == totals


def test_quantiles_preserve_cent_precision_between_min_and_max(spark):
    totals = [
        "1.00",
        *["1234567890123456.78"] * 4,
        *["1234567890123456.79"] * 4,
        "9" * 16,
    ]
    row = compute_amount_quantiles(
        build_silver_df(spark, *[invoice(total_amount=total) for total in totals])
    ).first()
    assert [str(row.p50_amount), str(row.p90_amount)] == totals[4:6]
