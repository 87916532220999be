"""Train document type and header field classifiers on manually reviewed documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    struct,
    transform,
    when,
)

from docledger.functions.keys import non_blank, translate
from docledger.functions.measures import safe_divide
from docledger.functions.printed import printed_date, printed_number
from docledger.functions.rules import first_matching_outcome
from docledger.learning.classifier import TRAIN, TokenClassifier, data_split
from docledger.learning.features import char_ngrams, word_shape, text_lines, words
from docledger.operators.extract import labelled_lines
from docledger.operators.parse import get_readable_documents
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.schema import MONEY_TYPE
from docledger.sources.scratch import checkpoint
from docledger.sources.vocabulary import Vocabulary

# Maps each learned field to the parser for its raw value.
LEARNED_FIELDS = {
    "document_number": non_blank,
    "document_date": printed_date,
    "seller_name": non_blank,
    "total_amount": lambda raw_value: printed_number(raw_value).try_cast(MONEY_TYPE),
}


def learn_document_type(parsed_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Train on reviewed documents and predict a type and confidence for every readable document.

    Features include field labels and value shapes as well as the title, so the model can also
    classify documents whose title is missing, unusual or misread.
    """

    def tokenize_line(line: Column) -> Column:
        label, value = line["label"], line["value"]
        return when(
            label == "", array_append(words(lower(value)), lower(value))
        ).otherwise(
            array(concat(label, lit(":")), concat(label, lit(":"), word_shape(value)))
        )

    all_tokens = array_distinct(flatten(transform(text_lines(), tokenize_line)))
    documents_df = get_readable_documents(parsed_df).select(
        "document_id", all_tokens.alias("tokens")
    )
    labels_df = reviews_df.select("document_id", col("document_type").alias("label"))
    documents_df = checkpoint(
        documents_df.join(labels_df, "document_id", "left").withColumn(
            "data_split", data_split(col("document_id"), isnotnull("label"))
        )
    )
    classifier = TokenClassifier.fit(documents_df.filter(col("data_split") == TRAIN))
    return classifier.predict(documents_df).selectExpr(
        "document_id",
        "data_split",
        "label AS reviewed_type",
        "predicted AS predicted_type",
        "confidence",
    )


def learn_header_fields(
    parsed_df: DataFrame, reviews_df: DataFrame, min_probability: float = 0.05
) -> DataFrame:
    """Extract :data:`LEARNED_FIELDS` from every readable document without a label vocabulary.

    Each training line is labelled with the field whose reviewed value it matches, or ``none``.
    A classifier is trained on the line's printed label, value shape and position. Each field is
    then parsed from the document's highest-probability line for that field.
    """
    documents_df = checkpoint(
        get_readable_documents(parsed_df)
        .select("document_id", text_lines().alias("lines"))
        .join(_select_reviewed_values(reviews_df), "document_id", "left")
        .withColumn("data_split", data_split(col("document_id"), isnotnull("review")))
    )
    train_df = _extract_line_features(documents_df.filter(col("data_split") == TRAIN))
    matched_field = first_matching_outcome(_compare_with_review(col("value")), "none")
    classifier = TokenClassifier.fit(
        train_df.withColumn("label", matched_field), penalty=0.3, steps=40
    )

    def select_best_value(name: str) -> Column:
        probability = classifier.probability_of(name)
        candidate = struct(probability, -col("place"), "value")
        return F.max(when(probability >= min_probability, candidate))["value"].alias(
            name
        )

    scored_lines_df = classifier.score(_extract_line_features(documents_df))
    fields_df = scored_lines_df.groupBy("document_id", "data_split").agg(
        *map(select_best_value, LEARNED_FIELDS)
    )
    return fields_df.withColumns(
        {name: parse(col(name)) for name, parse in LEARNED_FIELDS.items()}
    )


def suggest_field_labels(
    parsed_df: DataFrame,
    reviews_df: DataFrame,
    vocabulary: Vocabulary,
    min_lines: int = 3,
    min_percent: int = 80,
) -> DataFrame:
    """Suggest vocabulary rows for unknown labels whose values consistently match a reviewed field.

    A label-field pair qualifies with at least ``min_lines`` reviewed lines and ``min_percent``
    agreement. Each label is suggested for the qualifying field with the most matches.
    """
    field_types = {field.name: field.kind for field in vocabulary.header_fields}
    comparisons = [
        struct(lit(name).alias("field_name"), is_match.alias("agrees"))
        for name, is_match in _compare_with_review(col("raw_value")).items()
    ]
    agreement_df = (
        get_readable_documents(
            lookup(
                parsed_df, _select_reviewed_values(reviews_df), ["document_id"], "inner"
            )
        )
        .select("review", inline(labelled_lines()))
        .filter(~col("label").isin("", *vocabulary.header_labels))
        .select(col("label").alias("printed_label"), inline(array(*comparisons)))
        .groupBy("printed_label", "field_name")
        .agg(count("agrees").alias("lines"), count_if("agrees").alias("agreeing"))
    )
    line_count = col("lines")
    match_count = col("agreeing")
    candidates_df = agreement_df.filter(
        (line_count >= min_lines) & (match_count * 100 >= line_count * min_percent)
    )
    return first_per_key(
        candidates_df, ["printed_label"], [match_count.desc(), "field_name"]
    ).select(
        "printed_label",
        "field_name",
        translate(col("field_name"), field_types).alias("field_type"),
        lit("header").alias("field_scope"),
        line_count.alias("reviewed_count"),
        safe_divide(match_count, line_count).alias("agreement_rate"),
    )


def _select_reviewed_values(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.select("document_id", struct(*LEARNED_FIELDS).alias("review"))


def _compare_with_review(raw_value: Column) -> dict[str, Column]:
    """Check ``raw_value`` against each field's reviewed value; null if none was recorded."""
    review = col("review")
    return {
        name: when(review[name].isNotNull(), parse(raw_value).eqNullSafe(review[name]))
        for name, parse in LEARNED_FIELDS.items()
    }


def _extract_line_features(documents_df: DataFrame) -> DataFrame:
    """Explode lines into rows with ``place``, ``value`` and ``tokens``, keeping empty documents."""
    label = col("line.label")
    position = col("place")
    shape = col("shape")
    features = {
        "label": label,
        "shape": shape,
        "both": concat_ws(":", label, shape),
        "from top": least(position, lit(4)),
        "from bottom": least(col("line_count") - position, lit(4)),
    }
    feature_tokens = array(
        *[concat_ws("=", lit(name), feature) for name, feature in features.items()]
    )
    return (
        documents_df.withColumn("line_count", array_size("lines"))
        .select("*", posexplode_outer("lines").alias("place", "line"))
        .withColumns(
            {"value": col("line.value"), "shape": word_shape(col("line.value"))}
        )
        .withColumn(
            "tokens", concat(feature_tokens, coalesce(char_ngrams(label), array()))
        )
        .drop("lines")
    )
