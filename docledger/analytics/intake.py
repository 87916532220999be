"""Ingestion metrics: file arrivals, duplicates, parse failures and latency."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from docledger.functions.measures import (
    zero_if_null,
    safe_divide,
    seconds_between,
    utc_month,
)
from docledger.functions.paths import content_id
from docledger.functions.rules import first_matching_outcome
from docledger.operators.copies import ARRIVAL_ORDER
from docledger.operators.ingest import drop_rules
from docledger.operators.parse import parse_failed
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import most_frequent
from docledger.scaling.running import accumulate, sum_before
from docledger.sources.scratch import checkpoint

# 2**14 buckets give a standard error of 0.8% in 8 KB.
_HLL_LG_CONFIG_K = 14


def audit_inbox(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Report each file's ingestion outcome across successive deliveries to a folder, numbered from 1.

    A file is skipped if its path appeared in an earlier delivery, or dropped if it matches a drop
    rule. Of the remaining files, the first with given content is NEW and each duplicate is a COPY.
    """
    numbered_deliveries = (
        files.withColumn("delivery", lit(n)) for n, files in enumerate(deliveries, 1)
    )
    files = reduce(DataFrame.unionByName, numbered_deliveries).select(
        "delivery",
        "path",
        "modification_time",
        content_id("content").alias("document_id"),
        first_matching_outcome(drop_rules()).alias("dropped"),
    )
    # Paths are unique within a delivery.
    path_window = Window.partitionBy("path").orderBy("delivery")
    first_content_id = first("document_id").over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    skip_reason = first_matching_outcome(
        {
            "PATH_SEEN_CHANGED": first_content_id != col("document_id"),
            "PATH_SEEN_SAME": first_content_id == col("document_id"),
        }
    )
    classified_files = checkpoint(
        files.withColumn("dropped", coalesce(skip_reason, "dropped"))
    )

    is_ingested = isnull("dropped")
    first_path = F.min(struct("delivery", "modification_time", "path"))["path"]
    originals = (
        classified_files.filter(is_ingested)
        .groupBy("document_id")
        .agg(first_path.alias("original_path"))
    )
    is_copy = is_ingested & (col("path") != col("original_path"))
    return lookup(classified_files, originals, ["document_id"]).select(
        "delivery",
        "path",
        "document_id",
        coalesce("dropped", when(is_copy, "COPY").otherwise("NEW")).alias("outcome"),
        when(is_copy, col("original_path")).alias("original_path"),
    )


def find_duplicate_uploads(parsed: DataFrame) -> DataFrame:
    """Find content uploaded under multiple paths, with the redundant bytes and pages parsed."""
    uploads = parsed.select(
        "document_id",
        *ARRIVAL_ORDER,
        col("file_size_bytes").alias("bytes"),
        zero_if_null("parsed_document.page_count").alias("pages"),
    ).distinct()
    first_upload = F.min(struct(*ARRIVAL_ORDER, "bytes", "pages"))
    upload_stats = uploads.groupBy("document_id").agg(
        count("*").alias("path_count"),
        first_upload["source_file_path"].alias("first_path"),
        first_upload["ingested_at"].alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.sum("bytes") - first_upload["bytes"]).alias("extra_bytes"),
        (F.sum("pages") - first_upload["pages"]).alias("extra_pages"),
    )
    return upload_stats.filter(col("path_count") > 1)


def compute_parse_failure_rates(parsed: DataFrame) -> DataFrame:
    """Compute file and page counts, failure rate and top error per parse month and file format."""
    group_keys = ("parse_month", "file_extension")
    files = parsed.select(
        "source_file_path",
        utc_month("parsed_at").alias("parse_month"),
        "file_extension",
        "parsed_document.error",
        parse_failed().alias("failed"),
        when(~parse_failed(), col("parsed_document.page_count")).alias("pages"),
    ).distinct()
    counts_by_error = files.groupBy(*group_keys, "error").agg(
        count("*").alias("files"),
        count_if("failed").alias("failures"),
        F.sum("pages").alias("pages"),
    )
    return counts_by_error.groupBy(*group_keys).agg(
        F.sum("files").alias("file_count"),
        F.sum("failures").alias("failed_count"),
        safe_divide(F.sum("failures"), F.sum("files")).alias("failure_rate"),
        zero_if_null(F.sum("pages")).alias("page_count"),
        most_frequent(col("error"), "files").alias("top_error"),
    )


def sessionize_arrivals(ingested: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Group file arrivals into sessions, one per run of a trigger debounced by ``gap_seconds``.

    Arrivals are assigned to time buckets of that length. A session cannot split within a bucket or
    span an empty one, so sessions are computed from the buckets without sorting the files.
    """
    gap_micros = gap_seconds * 1_000_000
    files = ingested.select(
        "source_file_path", "document_id", "file_size_bytes", "source_modified_at"
    ).withColumn("slot", floor(unix_seconds("source_modified_at") / gap_seconds))
    arrival_micros = unix_micros("source_modified_at")
    buckets = files.groupBy("slot").agg(
        F.min(arrival_micros).alias("first"), F.max(arrival_micros).alias("last")
    )
    previous_buckets = buckets.select(
        (col("slot") + 1).alias("slot"), col("last").alias("before")
    )
    is_same_session = coalesce(col("first") - col("before") <= gap_micros, lit(False))
    flagged_buckets = buckets.join(previous_buckets, "slot", "left").withColumn(
        "new", (~is_same_session).cast("int")
    )
    batch_numbers = accumulate(
        flagged_buckets, [], ["slot"], earlier=sum_before("new")
    ).select("slot", (col("earlier") + col("new")).alias("batch_number"))
    return (
        lookup(files.distinct(), batch_numbers, ["slot"], "inner")
        .groupBy("batch_number")
        .agg(
            F.min("source_modified_at").alias("first_file_at"),
            F.max("source_modified_at").alias("last_file_at"),
            count("*").alias("file_count"),
            count_distinct("document_id").alias("document_count"),
            F.sum("file_size_bytes").alias("total_bytes"),
        )
    )


def estimate_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of documents and vendors.

    A single pass builds monthly HyperLogLog sketches, which are merged for the cumulative counts.
    The unpartitioned window processes only one row per calendar month.
    """
    sketch_columns = {"document": "document_id", "vendor": "seller_name"}
    monthly_sketches = documents.groupBy(
        utc_month("ingested_at").alias("ingest_month")
    ).agg(
        count("*").alias("row_count"),
        *[
            # Hash the values first, because the sketch would otherwise skip empty strings.
            hll_sketch_agg(
                when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
            ).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    cumulative_window = Window.orderBy("ingest_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "ingest_month",
        "row_count",
        *[
            hll_sketch_estimate(name).alias(f"{name}_estimate")
            for name in sketch_columns
        ],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}s_to_date"
            )
            for name in sketch_columns
        ],
    )


def compute_stage_latency(extracted: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute latency percentiles per file format and stage, with rank error up to 1 / ``accuracy``."""
    stage_durations = {
        "ingest": seconds_between("source_modified_at", "ingested_at"),
        "parse": seconds_between("ingested_at", "parsed_at"),
        "extract": seconds_between("parsed_at", "extracted_at"),
    }
    files = extracted.withColumns(stage_durations).select(
        "source_file_path", "file_extension", *stage_durations
    )
    latencies = files.distinct().unpivot(
        "file_extension", list(stage_durations), "stage", "seconds"
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return latencies.groupBy("file_extension", "stage").agg(
        count("*").alias("file_count"),
        *[
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ],
        F.max("seconds").alias("max_seconds"),
    )
