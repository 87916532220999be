"""Queries that train models on the input tables and apply them to every row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docledger.learning import anomalies, categories, documents, forecast, layouts
from docledger.queries import inputs


def learn_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's type, training on manual reviews."""
    reviews = inputs.read(spark, data_dir, inputs.REVIEWS)
    return documents.learn_document_type(inputs.read_parsed(spark, data_dir), reviews)


def learn_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's number, date, seller and total, training on manual reviews."""
    reviews = inputs.read(spark, data_dir, inputs.REVIEWS)
    return documents.learn_header_fields(inputs.read_parsed(spark, data_dir), reviews)


def suggest_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest vocabulary entries for unknown labels, based on manual reviews."""
    return documents.suggest_field_labels(
        inputs.read_parsed(spark, data_dir),
        inputs.read(spark, data_dir, inputs.REVIEWS),
        inputs.load_label_vocabulary(spark, data_dir),
    )


def learn_expense_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line item's expense category, training on labeled descriptions."""
    labels = inputs.read(spark, data_dir, inputs.LINE_LABELS)
    return categories.learn_expense_category(
        inputs.load_documents(spark, data_dir), labels
    )


def forecast_vendor_spend(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    history_months: int = 21,
) -> DataFrame:
    """Forecast the next three months of spend per recurring vendor, alongside the actuals."""
    spend = inputs.load_vendor_spend(spark, data_dir)
    return forecast.forecast_vendor_spend(spend, first_month, history_months)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid invoices by how anomalous they are for their vendor."""
    return anomalies.score_invoice_anomalies(inputs.load_documents(spark, data_dir))


def discover_layouts(
    spark: SparkSession, data_dir: str, labels_shown: int = 5
) -> DataFrame:
    """Identify document layouts and report how often the extraction rules fail on each."""
    vocabulary = inputs.vocabulary(spark, data_dir)
    return layouts.discover_layouts(
        inputs.read_parsed(spark, data_dir), vocabulary, labels_shown
    )


def layout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels missing from the vocabulary for each document layout."""
    return layouts.find_unknown_layout_labels(
        inputs.read_parsed(spark, data_dir),
        inputs.load_label_vocabulary(spark, data_dir),
    )
