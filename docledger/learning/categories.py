"""Learn expense categories from manually labeled item descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    trim,
)

from docledger.functions.keys import item_key
from docledger.learning.classifier import TRAIN, TokenClassifier, data_split
from docledger.learning.features import char_ngrams, words
from docledger.operators.copies import get_valid_originals
from docledger.operators.lines import normalize_lines
from docledger.schema import BUSINESS_TYPES


def learn_expense_category(documents: DataFrame, line_labels: DataFrame) -> DataFrame:
    """Train a classifier and predict a category for each distinct labeled or purchased item.

    ``line_labels`` has ``description`` and ``category`` columns and may contain duplicate or
    conflicting labels.
    """
    item = col("item")
    tokens = array_union(words(item), char_ngrams(item)).alias("tokens")
    item_hash = sha2(item, 256)
    labels = (
        line_labels.withColumn("description", trim("description"))
        .select(item_key(), col("category").alias("label"))
        .filter((item != "") & isnotnull("label"))
    )
    classifier = TokenClassifier.fit(
        labels.filter(data_split(item_hash, lit(True)) == TRAIN).select(tokens, "label")
    )

    lines = normalize_lines(get_valid_originals(documents, *BUSINESS_TYPES)).select(
        item_key()
    )
    items = (
        labels.unionByName(lines.filter(item != ""), allowMissingColumns=True)
        .groupBy("item")
        .agg(
            data_split(item_hash, count("label") > 0).alias("data_split"),
            count("label").alias("label_count"),
            count_if(isnull("label")).alias("line_count"),
        )
    )
    predictions = classifier.predict(items.select("*", tokens))
    return predictions.select(
        *items.columns, col("predicted").alias("predicted_category")
    )
