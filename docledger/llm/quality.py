"""Filter out documents whose text statistics are outliers for their language and source.

Instead of using per-statistic thresholds, each group's distribution is fitted on all of its
documents with a robust estimator, so low-quality documents do not inflate the covariance. Each
document is then scored by its Mahalanobis distance from that distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
)

from docledger.llm.covariance import (
    chi_square_quantile,
    fit_robust_models,
    squared_mahalanobis_distance,
)
from docledger.llm.rows import exclude_documents
from docledger.llm.text_statistics import compute_text_statistics
from docledger.scaling.joins import lookup
from docledger.sources.scratch import scratch_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP_SIZE = 100
TAIL_PROBABILITY = 1e-9

_GROUP_COLUMNS = ("lang", "source")

# Feature name -> (expression that makes the statistic roughly normal, minimum standard deviation).
# Ratios are smoothed so that a single phone number does not make a short text an outlier.
_FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / (word_chars + 30)))", 0.02),
    "capitals": ("asin(sqrt(n_capitals / (word_chars + 30)))", 0.04),
    "digits": ("asin(sqrt(n_digits / (word_chars + 30)))", 0.1),
    "marks": ("asin(sqrt(n_marks / (word_chars + 30)))", 0.03),
    "dup_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    "repeats": ("asin(sqrt(n_repeat_words / n_words))", 0.15),
    "echoes": ("asin(sqrt(n_echo_words / n_words))", 0.06),
}


def evaluate_quality(
    documents: DataFrame,
    tail_probability: float = TAIL_PROBABILITY,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each row's text statistics, ``base_failed``, ``group``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or if
    more than 20% of its words are in repeated windows. Its distance is then null. Any other text is
    kept unless its distance has a p-value below ``tail_probability`` under a multivariate normal
    distribution. The default is small because real statistics have heavier tails.

    A null ``lang`` or ``source`` is treated as a regular value. Feature vectors are deduplicated
    per language and source before fitting, so duplicates cannot dominate the model. A group with
    fewer than ``min_group_size`` vectors falls back to its language, then to the whole corpus, and
    finally to the base rules alone. Empty input produces empty output, and other columns are
    ignored.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    stats = compute_text_statistics(documents, *_GROUP_COLUMNS)
    flagged_stats = scratch_table(stats.withColumn("base_failed", base_failed))
    base_passed = ~col("base_failed")
    features = {
        name: when(base_passed, F.expr(expr)) for name, (expr, _) in _FEATURES.items()
    }
    with_features = flagged_stats.withColumns(features)
    vectors = scratch_table(
        with_features.filter(base_passed).select(*_GROUP_COLUMNS, *features).distinct()
    )

    group_mapping = scratch_table(_choose_groups(vectors, min_group_size))
    candidates = vectors.select(explode(_group_hierarchy()).alias("group"), *features)
    training_vectors = scratch_table(
        lookup(candidates, group_mapping.select("group").distinct(), ["group"], "inner")
    )
    models = fit_robust_models(
        training_vectors, {name: min_std for name, (_, min_std) in _FEATURES.items()}
    )
    group_models = scratch_table(
        lookup(group_mapping, models, ["group"]).hint("rebalance")
    )

    threshold = chi_square_quantile(1 - tail_probability, len(features)) ** 0.5
    is_inlier = coalesce(col("distance") <= threshold, lit(True))
    return (
        lookup(with_features, group_models, _GROUP_COLUMNS)
        .select(
            *flagged_stats.columns,
            "group",
            sqrt(squared_mahalanobis_distance([*features])).alias("distance")
        )
        .withColumn("kept", base_passed & is_inlier)
    )


def drop_low_quality(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = evaluate_quality(documents, **settings).filter("NOT kept")
    return exclude_documents(documents, rejected, *_GROUP_COLUMNS)


def _group_hierarchy() -> Column:
    levels = [
        F.slice(array(*_GROUP_COLUMNS), 1, depth)
        for depth in range(len(_GROUP_COLUMNS), -1, -1)
    ]
    return array(*map(to_json, levels))


def _choose_groups(vectors: DataFrame, min_group_size: int) -> DataFrame:
    """Map each language and source to the most specific ``group`` large enough to fit a model."""
    counts = vectors.groupBy(*_GROUP_COLUMNS).count()
    candidates = counts.select(
        "*", posexplode(_group_hierarchy()).alias("level", "group")
    )
    sizes = candidates.groupBy("group").agg(F.sum("count").alias("size"))
    eligible = lookup(
        candidates, sizes.filter(col("size") >= min_group_size), ["group"], "inner"
    )
    return eligible.groupBy(*_GROUP_COLUMNS).agg(
        min_by("group", "level").alias("group")
    )
