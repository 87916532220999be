"""Minimum-covariance-determinant estimates per group (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) recomputes the mean and covariance from the vectors closest to the
current estimate, which never increases the determinant. To avoid sorting each group, Spark
pre-aggregates moments into narrow distance bins and the step sums the nearest bins. A task
therefore only receives a few hundred rows per group.
"""

import itertools
from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, log1p, posexplode, rint

from docledger.scaling.joins import lookup
from docledger.sources.scratch import scratch_table

SUPPORT_FRACTION = 0.75
MAX_STEPS = 20

_BINS_PER_LOG_UNIT = 32
_GRID_STEPS_PER_FLOOR = 8
_CONVERGENCE_TOLERANCE = 0.02
_STANDARD_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)
_MODEL_SCHEMA = (
    "group string, centre array<double>, whitening array<array<double>>,"
    " log_determinant double, is_settled boolean"
)


def fit_robust_models(
    vectors_df: DataFrame,
    std_floors: Mapping[str, float],
    support_fraction: float = SUPPORT_FRACTION,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit a ``centre`` and ``whitening`` matrix to each group's most central ``support_fraction``.

    ``std_floors`` maps each feature column to a standard deviation used to regularize the
    covariance, keeping it invertible when a feature is constant for most of a group. Models are
    initialized from medians and quartiles, and converge once their determinant stops decreasing.
    """
    feature_cols = list(std_floors)
    floor_values = np.array(list(std_floors.values()))
    products = [
        f"{a} * {b}"
        for a, b in itertools.combinations_with_replacement(feature_cols, 2)
    ]
    sums_sql = ", ".join(f"sum({term})" for term in ["1d", *feature_cols, *products])
    distance_bin = F.floor(
        log1p(squared_mahalanobis_distance(feature_cols)) * _BINS_PER_LOG_UNIT
    ).alias("shell")

    def update_model(bins: pa.Table) -> pa.Table:
        return _run_concentration_step(bins, floor_values, support_fraction)

    converged_dfs = []
    current_df = scratch_table(_initialize_models(vectors_df, std_floors))
    for _ in range(max_steps):
        joined_df = lookup(vectors_df, current_df, ["group"], "inner")
        grouped_by_bin = joined_df.groupBy("group", "log_determinant", distance_bin)
        moments_df = grouped_by_bin.agg(expr(f"array({sums_sql})").alias("moments"))
        models_df = scratch_table(
            moments_df.groupBy("group").applyInArrow(update_model, _MODEL_SCHEMA)
        )
        converged_dfs.append(models_df.filter("is_settled"))
        current_df = models_df.filter("NOT is_settled")
        if current_df.isEmpty():
            break
    for models_df in converged_dfs:
        current_df = current_df.union(models_df)
    return current_df.select("group", "centre", "whitening")


def squared_mahalanobis_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of ``feature_cols`` from the same row's model."""
    centred_terms = [
        f"({name} - centre[{index}])" for index, name in enumerate(feature_cols)
    ]
    whitened_terms = [
        " + ".join(
            f"whitening[{row}][{index}] * {centred_terms[index]}"
            for index in range(row + 1)
        )
        for row in range(len(feature_cols))
    ]
    return expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _initialize_models(
    vectors_df: DataFrame, std_floors: Mapping[str, float]
) -> DataFrame:
    """Initialize each group's model from its medians and interquartile ranges.

    Values are first counted in fine bins, so a task receives only a group's histogram.
    """
    bin_widths = {
        name: floor / _GRID_STEPS_PER_FLOOR for name, floor in std_floors.items()
    }
    rounded = array(
        *[rint(col(name) / width) * width for name, width in bin_widths.items()]
    )
    binned_df = vectors_df.select("group", posexplode(rounded).alias("axis", "value"))
    histogram_df = binned_df.groupBy(*binned_df.columns).count()
    percentile_sql = (
        "percentile(if(axis = {}, value, NULL), array(0.25, 0.5, 0.75), count)"
    )
    quartiles_df = histogram_df.groupBy("group").agg(
        *[
            expr(percentile_sql.format(axis)).alias(name)
            for axis, name in enumerate(std_floors)
        ]
    )
    inverse_scales = {
        name: f"1 / hypot(({name}[2] - {name}[0]) / {_STANDARD_NORMAL_IQR}d, {floor}d)"
        for name, floor in std_floors.items()
    }
    whitening_rows = [
        "array({})".format(
            ", ".join(scale if other == name else "0d" for other in std_floors)
        )
        for name, scale in inverse_scales.items()
    ]
    return quartiles_df.select(
        "group",
        array(*[col(name)[1] for name in std_floors]).alias("centre"),
        array(*map(expr, whitening_rows)).alias("whitening"),
        lit(float("inf")).alias("log_determinant"),
    )


def _run_concentration_step(
    bins: pa.Table, std_floors: np.ndarray, support_fraction: float
) -> pa.Table:
    """Run one C-step for a group, giving the last included bin fractional weight to handle ties."""
    num_features = len(std_floors)
    moments = np.array(bins.sort_by("shell")["moments"].to_pylist())
    counts = moments[:, 0]
    bin_weights = np.clip(
        (support_fraction * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    means = bin_weights @ moments / (bin_weights @ counts)
    centre = means[1 : num_features + 1]
    second_moments = np.zeros((num_features, num_features))
    second_moments[np.triu_indices(num_features)] = means[num_features + 1 :]
    second_moments += np.triu(second_moments, 1).T
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    consistency_factor = 1.0
    if support_fraction < 1:
        squared_radius = chi_square_quantile(support_fraction, num_features)
        consistency_factor = _wilson_hilferty_distribution(num_features + 2).cdf(
            (squared_radius / (num_features + 2)) ** (1 / 3)
        )
    covariance = (
        second_moments - np.outer(centre, centre)
    ) / consistency_factor + np.diag(std_floors**2)
    cholesky_factor = np.linalg.cholesky(covariance)
    log_determinant = 2 * float(np.log(cholesky_factor.diagonal()).sum())
    model = {
        "group": bins["group"][0].as_py(),
        "centre": centre.tolist(),
        "whitening": np.linalg.inv(cholesky_factor).tolist(),
        "log_determinant": log_determinant,
        "is_settled": log_determinant
        > bins["log_determinant"][0].as_py() - _CONVERGENCE_TOLERANCE,
    }
    return pa.Table.from_pylist([model])
