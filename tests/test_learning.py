"""Model tests: holdout accuracy, label leakage and handling of missing labels."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lower,
    sha2,
    size,
    trim,
    when,
)

from docledger.learning.anomalies import score_invoice_anomalies
from docledger.learning.categories import learn_expense_category
from docledger.learning.classifier import TokenClassifier
from docledger.learning.documents import (
    LEARNED_FIELDS,
    learn_document_type,
    learn_header_fields,
)
from docledger.learning.forecast import forecast_vendor_spend
from docledger.learning.layouts import (
    discover_layouts,
    assign_document_layouts,
    find_unknown_layout_labels,
)
from docledger.operators.copies import get_valid_originals
from docledger.operators.parse import get_readable_documents
from docledger.queries import inputs, learning
from docledger.sources.vocabulary import Vocabulary
from tests.builders import (
    REVIEWS_SCHEMA,
    overrides_for_total,
    file_row,
    invoice,
    item,
    build_parsed_df,
    parsed_row,
    build_silver_df,
)
from tests.comparison import assert_same_rows


def corrupt_holdout_labels(labels_df, digest, **corrupt_values):
    """Replace the non-null labels of holdout rows with ``corrupt_values``."""
    is_holdout = digest.rlike("[0-3]$")
    return labels_df.withColumns(
        {
            name: when(is_holdout & isnotnull(name), value).otherwise(col(name))
            for name, value in corrupt_values.items()
        }
    )


def accuracy(df, prediction_col, label_col):
    holdout_df = df.filter((col("data_split") == "test") & label_col.isNotNull())
    total_count, correct_count = holdout_df.agg(
        count("*"), count_if(prediction_col == label_col)
    ).first()
    assert total_count >= 50
    return correct_count / total_count


def relative_error(forecasts_df):
    def sum_scaled_squared_errors(column):
        return F.sum(((col(column) - col("actual_spend")) / col("history_mean")) ** 2)

    return forecasts_df.agg(
        sum_scaled_squared_errors("forecast_spend")
        / sum_scaled_squared_errors("history_mean")
    ).first()[0]


def test_document_type_model_is_accurate_without_label_leakage(spark, medium_dir):
    result_df = learning.learn_document_type(spark, medium_dir)
    assert (
        accuracy(result_df, result_df.predicted_type, result_df.reviewed_type) >= 0.93
    )
    parsed_df = inputs.read_parsed(spark, medium_dir)
    assert (
        result_df.filter("confidence BETWEEN 0 AND 1").count()
        == get_readable_documents(parsed_df).count()
    )

    reviews_df = inputs.read(spark, medium_dir, inputs.REVIEWS)
    retrained_df = learn_document_type(
        parsed_df,
        corrupt_holdout_labels(
            reviews_df, reviews_df.document_id, document_type="memo"
        ),
    )
    assert_same_rows(
        retrained_df.drop("reviewed_type"), result_df.drop("reviewed_type")
    )


def test_header_field_model_is_accurate_without_label_leakage(spark, medium_dir):
    result_df = learning.learn_header_fields(spark, medium_dir)
    reviews_df = inputs.read(spark, medium_dir, inputs.REVIEWS)
    for name in LEARNED_FIELDS:
        assert (
            accuracy(
                result_df.join(reviews_df, "document_id"),
                result_df[name],
                reviews_df[name],
            )
            >= 0.9
        )

    corrupted_df = corrupt_holdout_labels(
        reviews_df,
        reviews_df.document_id,
        seller_name="Nobody",
        total_amount=Decimal(1),
    )
    assert_same_rows(
        learn_header_fields(inputs.read_parsed(spark, medium_dir), corrupted_df),
        result_df,
    )


def test_expense_category_model_is_accurate_without_label_leakage(spark, medium_dir):
    result_df = learning.learn_expense_category(spark, medium_dir)
    labels_df = inputs.read(spark, medium_dir, inputs.LINE_LABELS)
    item_key = lower(trim("description"))
    labeled_df = result_df.join(labels_df, item_key == result_df.item)
    assert (
        accuracy(labeled_df, result_df.predicted_category, labels_df.category) >= 0.85
    )

    corrupted_df = corrupt_holdout_labels(
        labels_df, sha2(item_key, 256), category="gifts"
    )
    assert_same_rows(
        learn_expense_category(inputs.load_documents(spark, medium_dir), corrupted_df),
        result_df,
    )


def test_readable_documents_are_preserved_with_one_class_or_no_labels(spark):
    parsed_df = build_parsed_df(
        spark,
        parsed_row("a", ["Invoice"], document_id="train9"),
        parsed_row("b", [None, "only | cells"], document_id="odd9"),
        file_row("unread"),
    )
    no_reviews_df = spark.createDataFrame([], REVIEWS_SCHEMA)
    one_review_df = spark.createDataFrame(
        [("train9", "invoice", None, None, None, None)], REVIEWS_SCHEMA
    )
    assert [
        row[3:] for row in learn_document_type(parsed_df, no_reviews_df).collect()
    ] == [(None, None)] * 2
    assert [
        row[3:] for row in learn_document_type(parsed_df, one_review_df).collect()
    ] == [("invoice", 1.0)] * 2
    assert [
        row[2:] for row in learn_header_fields(parsed_df, no_reviews_df).collect()
    ] == [(None,) * 4] * 2


def test_classifier_uses_rare_tokens_in_large_vocabulary(spark):
    common_tokens = [f"common {n}" for n in range(70_000)]
    examples = [
        (common_tokens, "a"),
        (common_tokens, "b"),
        (["rare a"], "a"),
        (["rare b"], "b"),
    ]
    train_df = spark.createDataFrame(examples, "tokens array<string>, label string")
    classifier = TokenClassifier.fit(train_df, features=1 << 20, steps=5)
    predictions = classifier.predict(train_df.filter(size("tokens") == 1)).collect()
    assert [row.predicted for row in predictions] == [row.label for row in predictions]


def test_forecasts_match_or_beat_mean_baseline_on_sample_data(spark, large_dir):
    forecasts_df = learning.forecast_vendor_spend(spark, large_dir)
    assert (
        forecasts_df.filter("forecast_spend >= 0").count()
        == forecasts_df.count()
        >= 300
    )
    assert relative_error(forecasts_df) <= 1


def test_forecasts_follow_vendor_trends_without_lookahead(spark):
    def build_forecasts(future_multiplier):
        rng = random.Random(9)
        rows = [
            (
                f"vendor {vendor}",
                "USD",
                date(2023 + month // 12, month % 12 + 1, 1),
                1,
                Decimal(1000 + (vendor - 10) * 3 * month + rng.randrange(60))
                * (future_multiplier if month > 20 else 1),
            )
            for vendor in range(21)
            for month in range(24)
            if vendor or month > 9
        ]
        base_schema = (
            "vendor_name string, currency string, spend_month date, document_count long"
        )
        spend_df = spark.createDataFrame(
            rows, f"{base_schema}, total_spend decimal(28,2)"
        )
        return forecast_vendor_spend(spend_df, date(2023, 1, 1), 21)

    forecasts_df = build_forecasts(1)
    assert forecasts_df.count() == 20 * 3
    assert relative_error(forecasts_df) < 0.1
    assert_same_rows(
        build_forecasts(50).drop("actual_spend"), forecasts_df.drop("actual_spend")
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark, scattered):
    def build_typical_invoice(total_offset, **overrides):
        fields = {
            "payment_terms": "Net 30",
            "due_date": "2024-04-08",
            **overrides_for_total(90 + total_offset),
        }
        return invoice(**fields | overrides)

    anomaly_overrides = {
        "amount": overrides_for_total(90_000),
        "tax": {"subtotal": 70, "tax_amount": 30},
        "price": {"line_items": [item(unit_price=250)]},
        "item": {"line_items": [item(description="yacht")]},
        "terms": {"payment_terms": "Today", "due_date": "2024-03-09"},
        "timing": {"document_date": "2022-03-12", "due_date": "2022-04-11"},
    }
    anomaly_rows = [
        file_row(
            name,
            document_id=name,
            extracted_document=build_typical_invoice(10, **overrides),
        )
        for name, overrides in anomaly_overrides.items()
    ]
    unknown_vendor_invoices = [
        build_typical_invoice(0, seller_name=name, **overrides_for_total(10**9))
        for name in ("New", "", None)
    ]
    documents_df = build_silver_df(
        spark,
        *map(build_typical_invoice, range(40)),
        *unknown_vendor_invoices,
        *anomaly_rows,
    )
    ranking = sorted(score_invoice_anomalies(documents_df).collect())
    assert [row.anomaly_rank for row in ranking] == list(range(1, 50))
    assert {row.document_id: row.main_reason for row in ranking[:6]} == {
        n: n for n in anomaly_overrides
    }
    assert {row.anomaly_score for row in ranking if row.total_amount == 10**9} == {0}


def test_every_valid_sample_invoice_has_finite_anomaly_score(spark, medium_dir):
    rows = learning.invoice_anomaly_scores(spark, medium_dir).collect()
    assert (
        len(rows)
        == get_valid_originals(
            inputs.load_documents(spark, medium_dir), "invoice"
        ).count()
    )
    assert len(rows) > 500 and all(0 <= row.anomaly_score < 1000 for row in rows)


def test_layout_discovery_tolerates_optional_lines_and_ocr_errors(spark):
    header = ["Date: 2024-03-09", "Vendor: A", "Currency: $", "Subtotal: 1", "Total: 1"]
    standard = [*header, "Qty | Amount", "1 | 1"]
    compact = [line.replace(": ", ":") for line in header] + ["AMOUNT | QTY", "1 | 1"]
    german = [
        "Datum : 1",
        "Vendor : A",
        "Currency : $",
        "Netto : 1",
        "Summe : 1",
        "Menge | Preis",
    ]
    # The OCR error is synthetic.
    variants = [
        header,
        [*standard, "Notes: x"],
        [line.replace("Total", "T0tal") for line in standard],
    ]
    pages = [standard] * 5 + variants + [compact] * 4 + [german] * 3
    parsed_df = build_parsed_df(
        spark, *[parsed_row(f"{n:02d}", lines) for n, lines in enumerate(pages)]
    )
    layouts_df = discover_layouts(
        parsed_df.union(parsed_df), Vocabulary.plain_english()
    )
    summary_df = layouts_df.select(
        "document_count", "failed_count", "unknown_labels", "example_path"
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        (3, 3, "datum, netto, summe", "12"),
        (4, 0, None, "08"),
        (8, 1, "t0tal", "07"),
    ]


def test_layout_reports_conversion_failures_and_counts_all_unknown_labels(spark):
    header = [
        "Date: 2024/03/09",
        "Vendor: A",
        "Currency: dollars",
        "Subtotal: 1",
        "Total: ten",
    ]
    parsed_df = build_parsed_df(
        spark, parsed_row("a", header + [f"extra {n}: x" for n in range(7)])
    )
    layout = discover_layouts(
        parsed_df, Vocabulary.plain_english(), labels_shown=2
    ).first()
    assert (layout.failed_count, layout.not_found_count) == (1, 0)
    assert layout.missed_fields == "currency, document_date, total_amount"
    assert (layout.unknown_label_count, layout.unknown_labels) == (
        7,
        "extra 0, extra 1",
    )
    labels = find_unknown_layout_labels(parsed_df, Vocabulary.plain_english()).collect()
    assert sorted(labels) == [(layout.layout_id, f"extra {n}", 1) for n in range(7)]


def test_layouts_isolate_failing_documents_in_sample_data(spark, medium_dir):
    layouts = learning.discover_layouts(spark, medium_dir).collect()
    readable_count = get_readable_documents(
        inputs.read_parsed(spark, medium_dir)
    ).count()
    assert sum(row.document_count for row in layouts) == readable_count
    not_found_in_failing_layouts = sum(
        row.not_found_count for row in layouts if row.failure_rate > 0.9
    )
    assert not_found_in_failing_layouts > 0.6 * sum(
        row.not_found_count for row in layouts
    )


def test_invoice_layouts_map_mostly_one_to_one_to_sellers(spark, medium_dir):
    layouts_df = assign_document_layouts(
        inputs.read_parsed(spark, medium_dir),
        inputs.load_label_vocabulary(spark, medium_dir),
    )
    reviews_df = inputs.read(spark, medium_dir, inputs.REVIEWS).filter(
        "document_type = 'invoice'"
    )
    reviewed_df = layouts_df.join(reviews_df, "document_id")
    pair_counts_df = reviewed_df.groupBy("layout_id", "seller_name").count().dropna()
    (invoice_count,) = pair_counts_df.agg(F.sum("count")).first()
    for group_key in ("layout_id", "seller_name"):
        majority_count = sum(
            max_count
            for _, max_count in pair_counts_df.groupBy(group_key).max("count").collect()
        )
        assert majority_count >= 0.85 * invoice_count
