"""Cluster parsed documents by layout and report extraction failures for each layout.

Optional lines vary between documents, so a layout is identified by its stable features: the item
table header, the spacing around colons, and the label of each core field. A misread or missing line
changes one feature, and the resulting variant is merged into a more frequent neighbour. Neighbours
are found by using leave-one-out feature hashes as blocking keys, which avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    map_keys,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from docledger.functions.keys import map_literal
from docledger.functions.measures import zero_if_null, safe_divide
from docledger.learning.features import text_lines
from docledger.operators.extract import item_cells, labelled_lines, unreadable_fields
from docledger.operators.parse import ELEMENTS, get_readable_documents
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import top_per_key
from docledger.schema import TABLE_ROW, TEXT
from docledger.sources.scratch import checkpoint
from docledger.sources.vocabulary import Vocabulary

CORE_FIELDS = ("document_date", "seller_name", "currency", "subtotal", "total_amount")

_LAYOUT_FEATURES = ("table_heading", "separator", *CORE_FIELDS)


def assign_document_layouts(parsed_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each readable document's ``layout_id``, layout features and extraction failures."""
    documents_df = checkpoint(
        _extract_layout_features(get_readable_documents(parsed_df), vocabulary)
    )

    def build_blocking_entry(excluded_feature: str) -> Column:
        other_features = [
            col("traits")[name].alias(name)
            for name in _LAYOUT_FEATURES
            if name != excluded_feature
        ]
        blocking_key = xxhash64(lit(excluded_feature), to_json(struct(*other_features)))
        # A variant that lacks the excluded feature cannot be the merge target for this key.
        candidate = when(
            col("traits")[excluded_feature].isNotNull(), struct("count", "traits")
        )
        return struct(blocking_key.alias("pattern"), candidate.alias("offer"))

    variants_df = documents_df.groupBy("traits").count()
    blocks_df = variants_df.select(
        "*", inline(array(*map(build_blocking_entry, _LAYOUT_FEATURES)))
    )
    top_variants_df = blocks_df.groupBy("pattern").agg(F.max("offer").alias("leader"))
    can_merge = isnull("offer") | (col("leader.count") >= 2 * col("count"))
    merge_target = F.max(
        when(can_merge & (col("leader.count") >= col("count")), col("leader"))
    )
    layouts_df = (
        lookup(blocks_df, top_variants_df, ["pattern"], "inner")
        .groupBy("traits")
        .agg(coalesce(merge_target["traits"], "traits").alias("layout"))
        .withColumn("layout_id", F.substring(sha2(to_json("layout"), 256), 1, 16))
    )
    return lookup(documents_df, layouts_df, ["traits"], "inner").drop("traits")


def discover_layouts(
    parsed_df: DataFrame, vocabulary: Vocabulary, labels_shown: int = 5
) -> DataFrame:
    """Return one row per layout with its features, extraction failure counts and likely causes.

    A document fails if the rules cannot find or parse one of the :data:`CORE_FIELDS`, or find no
    line items in its table. ``not_found_count`` counts failures that need a new label; the rest
    need a new value format. ``unknown_label_count`` counts labels missing from the vocabulary, and
    ``unknown_labels`` lists the most frequent. See :func:`find_unknown_layout_labels` for them all.
    """
    documents_df = checkpoint(assign_document_layouts(parsed_df, vocabulary))
    has_failed = array_size("missed") > 0
    layouts_df = documents_df.groupBy("layout_id", "layout").agg(
        count("*").alias("document_count"),
        count_if(has_failed).alias("failed_count"),
        count_if("lacks_label").alias("not_found_count"),
        safe_divide(count_if(has_failed), count("*")).alias("failure_rate"),
        F.min(struct(~has_failed, "source_file_path"))["source_file_path"].alias(
            "example_path"
        ),
    )
    core_labels = concat_ws(", ", *[col("layout")[name] for name in CORE_FIELDS])
    missed_fields_df = _get_top_values_per_layout(
        documents_df, "missed", len(CORE_FIELDS) + 1
    ).drop("total")
    return (
        layouts_df.join(missed_fields_df, "layout_id", "left")
        .join(
            _get_top_values_per_layout(documents_df, "unknown_labels", labels_shown),
            "layout_id",
            "left",
        )
        .select(
            "layout_id",
            "layout.table_heading",
            "layout.separator",
            core_labels.alias("core_labels"),
            "document_count",
            "failed_count",
            "not_found_count",
            "failure_rate",
            col("missed").alias("missed_fields"),
            zero_if_null("total").alias("unknown_label_count"),
            "unknown_labels",
            "example_path",
        )
    )


def find_unknown_layout_labels(
    parsed_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count documents per layout for each label that is missing from the vocabulary."""
    counts_df = _count_values_per_layout(
        assign_document_layouts(parsed_df, vocabulary), "unknown_labels"
    )
    return counts_df.toDF("layout_id", "printed_label", "document_count")


def _extract_layout_features(
    documents_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    field_by_label = {
        label: field.name for label, field in vocabulary.header_labels.items()
    }

    def find_first_text(element_type: str, substring: str) -> Column:
        matches = F.filter(
            ELEMENTS,
            lambda e: (e["type"] == element_type) & e["text"].contains(substring),
        )
        return get(matches, 0)["text"]

    def find_field_label(name: str, labels_col: str) -> Column:
        known_labels = lit(
            [label for label in field_by_label if field_by_label[label] == name]
        ).cast("array<string>")
        return get(array_intersect(labels_col, known_labels), 0).alias(name)

    heading = find_first_text(TABLE_ROW, "|")
    features = struct(
        heading.alias("table_heading"),
        regexp_extract(find_first_text(TEXT, ":"), "(?<! ) *: *", 0).alias("separator"),
        *[find_field_label(name, "printed") for name in CORE_FIELDS],
    )
    missed_fields = unreadable_fields(vocabulary, CORE_FIELDS)
    is_missing_items = heading.isNotNull() & (array_size(item_cells(vocabulary)) == 0)
    missing_label_flags = [
        find_field_label(name, "ruled").isNull() for name in CORE_FIELDS
    ]
    labels = {"printed": text_lines()["label"], "ruled": labelled_lines()["label"]}
    return documents_df.withColumns(labels).select(
        "document_id",
        "source_file_path",
        features.alias("traits"),
        array_compact(
            array_append(missed_fields, when(is_missing_items, "line_items"))
        ).alias("missed"),
        greatest(is_missing_items, *missing_label_flags).alias("lacks_label"),
        array_except("ruled", map_keys(map_literal(field_by_label))).alias(
            "unknown_labels"
        ),
    )


def _count_values_per_layout(documents_df: DataFrame, array_col: str) -> DataFrame:
    exploded_df = documents_df.select("layout_id", explode(array_col).alias("text"))
    return exploded_df.groupBy("layout_id", "text").count()


def _get_top_values_per_layout(
    documents_df: DataFrame, array_col: str, top_n: int
) -> DataFrame:
    """Return each layout's ``top_n`` most frequent values and its distinct count, ``total``."""
    counts_df = _count_values_per_layout(documents_df, array_col)
    ranked_df = top_per_key(
        counts_df, ["layout_id"], [desc("count"), "text"], top_n, "place"
    )
    sorted_values = sort_array(collect_list(struct("place", "text")))["text"]
    top_values_df = ranked_df.groupBy("layout_id").agg(
        array_join(sorted_values, ", ").alias(array_col)
    )
    return top_values_df.join(
        counts_df.groupBy("layout_id").agg(count("*").alias("total")), "layout_id"
    )
