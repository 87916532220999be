"""Rank invoices by how far they deviate from their vendor's baseline.

Each invoice header and line item yields several observations. Each observation is compared with a
leave-one-out baseline for the same vendor and scored by its surprisal relative to a typical
observation, in nats. Baselines need only counts and sums, so even the largest vendor's can be
computed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    concat_ws,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    struct,
    trim,
    var_pop,
    weekday,
    when,
)

from docledger.functions.keys import item_key, non_blank, vendor_key
from docledger.functions.measures import zero_if_null, safe_divide, utc_day
from docledger.operators.copies import get_valid_originals
from docledger.operators.lines import normalize_lines
from docledger.scaling.joins import lookup
from docledger.scaling.running import accumulate, count_before
from docledger.schema import INVOICE
from docledger.sources.scratch import checkpoint

ANOMALY_ASPECTS = ("amount", "tax", "price", "item", "terms", "timing")

# Weight of the prior (``usual_spread``) in a vendor's variance estimate, in pseudo-observations.
_PRIOR_WEIGHT = 4

_INVOICE_COLUMNS = ("document_id", "vendor_key", "currency", "total_amount")
_BASELINE_KEYS = ("vendor_key", "aspect", "subject")


def score_invoice_anomalies(documents: DataFrame) -> DataFrame:
    """Score every valid invoice on each of the :data:`ANOMALY_ASPECTS` and rank by total score.

    ``main_reason`` is the highest-scoring aspect. An invoice whose vendor is unknown or has no
    other invoices has no baseline and scores 0.
    """
    invoices = checkpoint(
        get_valid_originals(documents, INVOICE).select(
            "document_id",
            non_blank(vendor_key()).alias("vendor_key"),
            "currency",
            "total_amount",
            "subtotal",
            "tax_amount",
            "payment_terms",
            "line_items",
            "document_date",
            "due_date",
            "ingested_at",
        )
    )
    observations = checkpoint(_extract_observations(invoices))
    scores = _score_numeric_observations(
        observations.filter(isnotnull("measure"))
    ).unionByName(
        _score_categorical_observations(observations.filter(isnotnull("choice")))
    )

    def max_score(aspect: str) -> Column:
        return F.round(F.max(when(col("aspect") == aspect, col("surprise"))), 4)

    score_columns = {aspect: f"{aspect}_score" for aspect in ANOMALY_ASPECTS}
    aspect_scores = scores.groupBy("document_id").agg(
        *[max_score(aspect).alias(name) for aspect, name in score_columns.items()]
    )
    total = F.round(sum(map(col, score_columns.values())), 4)
    highest = greatest(
        *[
            struct(col(name).alias("score"), lit(aspect).alias("aspect"))
            for aspect, name in score_columns.items()
        ]
    )
    scored = (
        invoices.select(*_INVOICE_COLUMNS)
        .join(aspect_scores, "document_id", "left")
        .fillna(0.0, list(score_columns.values()))
        .withColumns(
            {"anomaly_score": total, "main_reason": when(total > 0, highest["aspect"])}
        )
    )
    ranked = accumulate(
        scored, [], [-col("anomaly_score"), "document_id"], ahead=count_before()
    )
    return ranked.select((col("ahead") + 1).alias("anomaly_rank"), *scored.columns)


def _extract_observations(invoices: DataFrame) -> DataFrame:
    """Extract numeric (``measure``, with a prior stddev) and categorical (``choice``) features."""

    def build_feature(
        aspect: str,
        subject: Column | str,
        value: Column | None = None,
        prior_stddev: float | None = None,
        category: Column | None = None,
    ) -> Column:
        return struct(
            lit(aspect).alias("aspect"),
            lit(subject).alias("subject"),
            lit(value).cast("double").alias("measure"),
            lit(prior_stddev).cast("double").alias("usual_spread"),
            lit(category).cast("string").alias("choice"),
        )

    currency = col("currency")
    issue_date = col("document_date")
    ingestion_lag_days = datediff(utc_day("ingested_at"), issue_date)
    header_features = array(
        build_feature("amount", currency, log1p("total_amount"), 1.0),
        build_feature(
            "tax",
            "rate",
            asinh(safe_divide(zero_if_null("tax_amount"), "subtotal")),
            0.02,
        ),
        build_feature(
            "terms", "days to pay", asinh(datediff("due_date", issue_date) / 30), 0.2
        ),
        build_feature("terms", "wording", category=lower(trim("payment_terms"))),
        build_feature("terms", "currency", category=currency),
        build_feature("timing", "delay", asinh(ingestion_lag_days / 7), 0.5),
        build_feature("timing", "weekend", category=weekday(issue_date) >= 5),
    )
    line_features = array(
        build_feature(
            "price", concat_ws(" ", currency, item_key()), log("unit_price"), 0.15
        ),
        build_feature("item", "description", category=item_key()),
    )
    with_vendor = invoices.filter(isnotnull("vendor_key"))
    return with_vendor.select(
        "document_id", "vendor_key", inline(header_features)
    ).union(
        normalize_lines(with_vendor).select(
            "document_id", "vendor_key", inline(line_features)
        )
    )


def _score_numeric_observations(observations: DataFrame) -> DataFrame:
    """Score values with a Student's t-distribution, whose heavy tails limit outlier influence."""
    value, count = col("measure"), col("count")
    baselines = observations.groupBy(*_BASELINE_KEYS).agg(
        F.count("*").alias("count"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )
    sq_deviation = (value - col("mean")) ** 2 * count / (count - 1)
    leave_one_out_sum_sq = greatest(col("variance") * count - sq_deviation, lit(0.0))
    prior_sum_sq = _PRIOR_WEIGHT * col("usual_spread") ** 2
    smoothed_variance = (leave_one_out_sum_sq + prior_sum_sq) / (
        count - 2 + _PRIOR_WEIGHT
    )
    surprisal = (
        (_PRIOR_WEIGHT + 1)
        / 2
        * log1p(sq_deviation / smoothed_variance / _PRIOR_WEIGHT)
    )
    joined = lookup(observations, baselines.filter(count > 1), _BASELINE_KEYS, "inner")
    return joined.select("document_id", "aspect", surprisal.alias("surprise"))


def _score_categorical_observations(observations: DataFrame) -> DataFrame:
    """Score categories by their frequency relative to the vendor's most frequent one.

    A new item therefore scores 0 if each of the vendor's items occurs only once.
    """
    category_counts = observations.groupBy(*_BASELINE_KEYS, "choice").count()
    max_counts = category_counts.groupBy(*_BASELINE_KEYS).agg(
        F.max("count").alias("most")
    )
    category_scores = lookup(
        category_counts, max_counts, _BASELINE_KEYS, "inner"
    ).select(
        *_BASELINE_KEYS, "choice", log(col("most") / col("count")).alias("surprise")
    )
    joined = lookup(observations, category_scores, [*_BASELINE_KEYS, "choice"], "inner")
    return joined.select("document_id", "aspect", "surprise")
