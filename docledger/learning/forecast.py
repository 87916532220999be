"""Forecast the monthly spend of regular vendors.

A single vendor's series is too short and noisy to fit on its own. Each series is therefore
normalized by its mean, and all are pooled to fit a global trend and yearly seasonality. Per-vendor
trends are then added, weighted by their signal-to-noise ratio (empirical Bayes shrinkage).
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    regr_slope,
    regr_sxx,
    regr_syy,
    when,
)

from docledger.analytics.spend import aggregate_monthly_spend
from docledger.functions.measures import month_index, zero_if_null, safe_divide
from docledger.sources.scratch import checkpoint

_SERIES_KEYS = ("vendor_name", "currency")


def forecast_vendor_spend(
    vendor_spend_df: DataFrame,
    first_month: date,
    history_months: int,
    horizon_months: int = 3,
    min_active_months: int = 12,
) -> DataFrame:
    """Forecast spend for the months after the history window that starts in ``first_month``.

    Only vendors with spend in at least ``min_active_months`` of the history are included.
    ``actual_spend`` is the spend recorded so far in each forecast month and never affects forecasts.
    """
    month = col("month")
    spend = col("total_spend")
    total_months = history_months + horizon_months
    is_history = month < history_months
    monthly_spend = [
        zero_if_null(F.max(when(month == offset, spend)))
        for offset in range(total_months)
    ]
    series_df = checkpoint(
        aggregate_monthly_spend(vendor_spend_df)
        .withColumn("month", month_index("spend_month") - month_index(lit(first_month)))
        .filter(month.between(0, total_months - 1))
        .groupBy(*_SERIES_KEYS)
        .agg(
            array(*monthly_spend).alias("spends"),
            safe_divide(F.sum(when(is_history, spend)), lit(history_months)).alias(
                "history_mean"
            ),
            count_if(is_history & (spend > 0)).alias("active_months"),
        )
        .filter(col("active_months") >= min_active_months)
    )
    panel_df = series_df.select("*", posexplode("spends").alias("month", "total_spend"))
    history_df = panel_df.filter(is_history).withColumn(
        "level", safe_divide(spend, "history_mean")
    )

    global_level = get(
        lit(_fit_global_curve(history_df, history_months, total_months)), month
    )
    trends_df = _fit_series_trends(
        history_df.withColumn("excess", col("level") - global_level), history_months
    )
    level = global_level + col("trend") * (month - (history_months - 1) / 2)
    return (
        panel_df.filter(~is_history)
        .join(trends_df, list(_SERIES_KEYS))
        .select(
            *_SERIES_KEYS,
            add_months(lit(first_month.replace(day=1)), month).alias("spend_month"),
            "history_mean",
            spend.alias("actual_spend"),
            (col("history_mean") * greatest(level, lit(0.0))).alias("forecast_spend"),
        )
    )


def _fit_global_curve(
    history_df: DataFrame, history_months: int, total_months: int
) -> list[float]:
    """Fit trend and seasonality to the monthly means and return each month's normalized spend."""
    observed = np.ones(history_months)
    for month, level in history_df.groupBy("month").avg("level").collect():
        observed[month] = level
    years = np.arange(total_months) / 12
    design_matrix = np.column_stack(
        [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )
    design_matrix -= design_matrix[:history_months].mean(axis=0)
    fitted_deviation = (
        design_matrix @ np.linalg.lstsq(design_matrix[:history_months], observed - 1)[0]
    )

    # James-Stein shrinkage: discount the part of the fit expected from noise alone.
    explained_ss = np.sum(fitted_deviation[:history_months] ** 2)
    residual_ss = np.sum((observed - 1) ** 2) - explained_ss
    noise_ss = (
        residual_ss
        * design_matrix.shape[1]
        / max(history_months - design_matrix.shape[1] - 1, 1)
    )
    shrinkage_factor = (
        max(0.0, 1 - noise_ss / explained_ss) if explained_ss > 0 else 0.0
    )
    return np.round(1 + shrinkage_factor * fitted_deviation, 9).tolist()


def _fit_series_trends(history_df: DataFrame, history_months: int) -> DataFrame:
    """Fit each series' monthly ``trend`` relative to the global curve, shrunk by its variance."""
    slope = regr_slope("excess", "month")
    scaled_residual_ss = (
        safe_divide(regr_syy("excess", "month"), regr_sxx("excess", "month")) - slope**2
    )
    fits_df = history_df.groupBy(*_SERIES_KEYS).agg(
        slope.alias("slope"),
        (scaled_residual_ss / max(history_months - 2, 1)).alias("noise"),
    )
    (variance_estimate,) = fits_df.agg(avg(col("slope") ** 2 - col("noise"))).first()
    prior_variance = lit(round(max(variance_estimate or 0.0, 0.0), 12))
    shrinkage_factor = safe_divide(prior_variance, prior_variance + col("noise"))
    return fits_df.select(
        *_SERIES_KEYS, zero_if_null(col("slope") * shrinkage_factor).alias("trend")
    )
