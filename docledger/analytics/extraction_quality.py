"""How well extraction works, and where the documents have outgrown its schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    cardinality,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    try_variant_get,
    when,
)

from docledger.functions.answers import RESPONSE_PATH, json_kind
from docledger.functions.binding import with_columns_evaluated_once
from docledger.functions.keys import map_literal
from docledger.functions.measures import safe_divide
from docledger.operators.conversion import (
    EXTRACTION_COLUMN,
    extraction_json,
    select_extracted_fields,
    with_parsed_extraction,
)
from docledger.operators.extract import extract_fields, labelled_lines
from docledger.operators.headers import normalize_headers
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.schema import HEADER_FIELDS, HEADER_NAMES
from docledger.sources.scratch import checkpoint, scratch_table
from docledger.sources.vocabulary import Vocabulary

REVIEWED_FIELDS = (
    "document_type",
    "document_number",
    "document_date",
    "seller_name",
    "total_amount",
)


def unknown_labels(
    parsed: DataFrame, vocabulary: Vocabulary, max_edits: int = 2
) -> DataFrame:
    """The printed labels that the vocabulary lacks, each with a known label that is close to it."""
    known = {label: field.name for label, field in vocabulary.header_labels.items()}
    found = col("found_label")
    printed = parsed.select(
        "document_id",
        "parsed_at",
        explode(labelled_lines()["label"]).alias("found_label"),
    )
    unknown = (
        printed.filter(~found.isin("", *known))
        .groupBy("found_label")
        .agg(
            count_distinct("document_id").alias("document_count"),
            F.min("parsed_at").alias("first_seen_at"),
        )
    )

    def if_close(entry: Column) -> Column:
        edits = levenshtein(found, entry["key"], max_edits)
        return when(edits >= 0, struct(edits, entry.alias("entry")))

    nearest = array_min(transform(map_entries(map_literal(known)), if_close))["entry"]
    return unknown.withColumns(
        {"nearest_label": nearest["key"], "nearest_field": nearest["value"]}
    )


def profile_schema_drift(extracted: DataFrame) -> DataFrame:
    """Which fields the answers hold, with which kinds of JSON value, how often and since when.

    Answers that are no JSON, or whose response is no object, are counted as ``unreadable``.
    """
    response = try_variant_get(EXTRACTION_COLUMN, RESPONSE_PATH, "map<string,variant>")
    responses = with_columns_evaluated_once(
        with_parsed_extraction(extracted), members=response
    )
    members = responses.filter(isnull("members") | (cardinality("members") > 0)).select(
        "extracted_at", explode_outer("members").alias("field_name", "member")
    )
    name = col("field_name")
    member = col("member")
    wrapped_kind = json_kind(try_variant_get(member, "$.value", "variant"))
    kind = (
        when(name.isNull(), "unreadable")
        .when(name == "line_items", json_kind(member))
        .otherwise(coalesce(wrapped_kind, lit("unwrapped")))
    )
    return members.groupBy("field_name", kind.alias("value_kind")).agg(
        coalesce(name.isin("line_items", *HEADER_NAMES), lit(False)).alias("is_known"),
        count("*").alias("row_count"),
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
    )


def compute_field_fill_rates(headers: DataFrame) -> DataFrame:
    """How often each field is filled, or blank, for each type of document."""
    fields = [field for field in HEADER_FIELDS if field.name != "document_type"]

    def counts(name: str, kind: str) -> Column:
        is_text = kind in ("string", "currency")
        blank = count_if(col(name) == "") if is_text else lit(0).cast("long")
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("row_count"),
            (count(name) - blank).alias("filled_count"),
            blank.alias("blank_count"),
        )

    per_type = headers.groupBy("document_type").agg(
        array(*[counts(field.name, field.kind) for field in fields]).alias("fields")
    )
    return per_type.select("document_type", inline("fields")).withColumn(
        "fill_rate", safe_divide("filled_count", "row_count")
    )


def find_extraction_conflicts(extracted: DataFrame) -> DataFrame:
    """The fields for which copies of one file were given different values; null is a value too.

    Answers are first compared by their hash. Only where those differ is one of each kind parsed.
    """
    answers = extracted.groupBy(
        "document_id", sha2(extraction_json(extracted), 256)
    ).agg(
        count_distinct("source_file_path").alias("paths"),
        F.min("source_file_path").alias("source_file_path"),
    )
    answers = checkpoint(answers.select("document_id", "source_file_path", "paths"))
    disputed = answers.groupBy("document_id").count().filter("count > 1")
    # Written as a table, these are broadcast if they are few, and the answers are not shuffled.
    examples = scratch_table(
        lookup(answers, disputed, ["document_id"], "left_semi").drop("document_id")
    )
    versions = normalize_headers(
        extracted.join(examples, "source_file_path")
    ).dropDuplicates(["source_file_path"])
    as_text = [col(name).cast("string").alias(name) for name in HEADER_NAMES]
    values = (
        versions.unpivot(["document_id", "paths"], as_text, "field_name", "value")
        .groupBy("document_id", "field_name", "value")
        .agg(F.sum("paths").alias("paths"))
    )
    fields = values.groupBy("document_id", "field_name").agg(
        F.sum("paths").alias("path_count"),
        count("*").alias("value_count"),
        F.max("paths").alias("majority_count"),
    )
    return fields.filter(col("value_count") > 1)


def evaluate_extraction_accuracy(
    parsed: DataFrame, reviews: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Precision and recall of the rules against what clerks read, by field and file format."""
    labels = reviews.select("document_id", struct(*REVIEWED_FIELDS).alias("review"))
    reviewed = first_per_key(
        lookup(parsed, labels, ["document_id"], "inner"),
        ["document_id"],
        ["source_file_path"],
    )
    values = select_extracted_fields(
        extract_fields(reviewed, vocabulary), ["file_extension", "review"]
    )

    def outcome(name: str) -> Column:
        label = col("review")[name]
        return struct(
            lit(name).alias("field_name"),
            label.isNotNull().alias("is_reviewed"),
            isnotnull(name).alias("is_extracted"),
            (col(name) == label).alias("is_correct"),
        )

    outcomes = values.select(
        "file_extension", inline(array(*map(outcome, REVIEWED_FIELDS)))
    )
    counts = (
        outcomes.filter("is_reviewed")
        .groupBy("file_extension", "field_name")
        .agg(
            count("*").alias("reviewed_count"),
            count_if("is_extracted").alias("extracted_count"),
            count_if("is_correct").alias("correct_count"),
        )
    )
    return counts.withColumns(
        {
            "precision_rate": safe_divide("correct_count", "extracted_count"),
            "recall_rate": safe_divide("correct_count", "reviewed_count"),
        }
    )
