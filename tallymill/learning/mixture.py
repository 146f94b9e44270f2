"""Two-component log-normal mixture model of regular and large transaction amounts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import finite_or_null
from tallymill.operators.quantiles import value_counts
from tallymill.schemas import AMOUNT
from tallymill.scratch import materialize_with_metrics
from tallymill.sources.tables import small_table

_COMPONENTS = ("regular", "large")
# Initial weights, log means and log standard deviations of the two components.
_INITIAL_PARAMETERS = ((0.9, 0.1), (4.0, 8.0), (1.0, 1.0))
_MIN_DISTINCT = 100
# Warm-start histogram: minimum number of bins and maximum bin width in log units.
_BINS, _WIDEST_BIN = 2048, 1 / 512
_WARM_START_STEPS = 20_000
_TOLERANCE = 1e-6
# Keeps the density finite when a component collapses onto one value.
_MIN_STDDEV = 1e-9


def fit_amount_mixture(transactions_df: DataFrame) -> DataFrame:
    """Fit the mixture to the positive amounts; return no rows if fewer than 100 are distinct.

    Expectation-maximization (EM) runs until convergence, with one aggregation over all distinct
    amounts per iteration. Since that can take thousands of iterations, it is warm-started from a
    fit on a histogram.
    """
    counts_df, metrics = materialize_with_metrics(
        value_counts(transactions_df.filter(finite_or_null(AMOUNT) > 0), AMOUNT),
        distinct=F.count("*"),
        amounts=F.sum("occurrences"),
        low=F.min(F.log("value")),
        high=F.max(F.log("value")),
    )
    has_enough_data = metrics["distinct"] >= _MIN_DISTINCT
    parameters = np.array(_INITIAL_PARAMETERS)
    if has_enough_data:
        warm_start = _fit_warm_start(
            *_histogram(counts_df, metrics["low"], metrics["high"])
        )
        parameters = _run_em(counts_df, warm_start)
    sorted_components = parameters.T[np.argsort(parameters[1])].tolist()
    rows = (
        {
            "component": name,
            "weight": weight,
            "log_mean": mean,
            "log_std": stddev,
            "amount_count": metrics["amounts"] or 0,
        }
        for name, (weight, mean, stddev) in zip(_COMPONENTS, sorted_components)
    )
    return small_table(transactions_df.sparkSession, rows).filter(
        F.lit(has_enough_data)
    )


def _run_em(counts_df: DataFrame, parameters: np.ndarray) -> np.ndarray:
    while True:
        previous = parameters
        parameters = _em_step(counts_df, parameters)
        if np.allclose(parameters, previous, rtol=_TOLERANCE, atol=_MIN_STDDEV):
            return parameters


def _em_step(counts_df: DataFrame, parameters: np.ndarray) -> np.ndarray:
    weights, means, stddevs = parameters
    stddevs = np.maximum(stddevs, _MIN_STDDEV)
    residuals = [F.log("value") - mean for mean in means.tolist()]
    log_coeffs = np.log(weights / stddevs).tolist()
    log_p1, log_p2 = (
        log_coeff - (residual / stddev) ** 2 / 2
        for log_coeff, residual, stddev in zip(log_coeffs, residuals, stddevs.tolist())
    )
    soft_counts = (
        F.col("occurrences") / (1 + F.exp(log_odds))
        for log_odds in (log_p2 - log_p1, log_p1 - log_p2)
    )
    moments = (
        F.sum(soft_count * residual**n)
        for soft_count, residual in zip(soft_counts, residuals)
        for n in range(3)
    )
    sizes, sums, sum_squares = np.reshape(counts_df.agg(*moments).first(), (2, 3)).T
    sizes += np.finfo(float).tiny
    variances = np.maximum(sum_squares / sizes - (sums / sizes) ** 2, 0)
    return np.array([sizes / sizes.sum(), means + sums / sizes, np.sqrt(variances)])


def _histogram(counts_df: DataFrame, log_min: float, log_max: float) -> np.ndarray:
    """Return the count, mean and variance of the log amounts in each non-empty bin.

    Positive doubles span under 1,500 log units, which bounds the number of bins.
    """
    n_bins = max(_BINS, int((log_max - log_min) / _WIDEST_BIN))
    log_value = F.log("value")
    weight = F.col("occurrences")
    count = F.sum(weight)
    mean_offset = F.sum(weight * (log_value - log_min)) / count
    variance = (
        F.sum(weight * F.pow(log_value - log_min, 2)) / count
        - mean_offset * mean_offset
    )
    bins_df = counts_df.groupBy(
        F.width_bucket(log_value, F.lit(log_min), F.lit(log_max), n_bins)
    ).agg(count, mean_offset + log_min, F.greatest(variance, F.lit(0.0)))
    return np.array(sorted(bins_df.collect()), dtype=float)[:, 1:].T


def _fit_warm_start(
    bin_counts: np.ndarray, bin_means: np.ndarray, bin_variances: np.ndarray
) -> np.ndarray:
    parameters = np.array(_INITIAL_PARAMETERS)
    for _ in range(_WARM_START_STEPS):
        weights, means, stddevs = parameters[:, :, None]
        stddevs = np.maximum(stddevs, _MIN_STDDEV)
        log_probs = (
            np.log(weights / stddevs)
            - ((bin_means - means) ** 2 + bin_variances) / stddevs**2 / 2
        )
        soft_counts = (
            bin_counts * np.exp(log_probs - np.logaddexp(*log_probs))
            + np.finfo(float).tiny
        )
        totals = soft_counts.sum(axis=1)
        means = soft_counts @ bin_means / totals
        variances = (
            soft_counts * ((bin_means - means[:, None]) ** 2 + bin_variances)
        ).sum(axis=1) / totals
        previous = parameters
        parameters = np.array([totals / totals.sum(), means, np.sqrt(variances)])
        if np.allclose(parameters, previous, rtol=1e-9, atol=1e-12):
            break
    return parameters
