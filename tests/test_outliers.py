"""Test quartiles and outlier detection against NumPy."""

import math
import random

import numpy as np
import pytest

from tallymill.operators import outliers
from tallymill.operators.quantiles import compute_quartiles, value_counts
from tallymill.queries.quality import outlier_fences_approx, outliers_sigma_clip
from tests.support import assert_same_rows, collect_rows, read_stored_rows, table


def make_amounts_df(spark, amounts):
    return table(spark, "row_ord bigint, transaction_amount double", enumerate(amounts))


def read_finite_amounts(data_dir):
    rows = read_stored_rows(data_dir, "customer_transactions")
    pairs = ((row["row_ord"], row["transaction_amount"]) for row in rows)
    return {
        i: amount for i, amount in pairs if amount is not None and math.isfinite(amount)
    }


def compute_expected_outliers(amounts):
    remaining, outlier_rows, iteration = dict(amounts), [], 0
    while len(set(remaining.values())) > 1:
        iteration += 1
        values = np.array(list(remaining.values()))
        z_scores = (abs(values - values.mean()) / values.std(ddof=1)).tolist()
        new_outliers = [
            (i, x, iteration, z)
            for (i, x), z in zip(remaining.items(), z_scores)
            if z > 3
        ]
        if not new_outliers:
            break
        outlier_rows += new_outliers
        for row in new_outliers:
            del remaining[row[0]]
    return outlier_rows


@pytest.mark.parametrize("sort_limit", [1, 50_000])
def test_quartiles_match_numpy_across_group_sizes(spark, no_broadcasts, sort_limit):
    rng = random.Random(3)
    samplers = (
        lambda: round(rng.gauss(0, 500), 2),
        lambda: round(rng.gauss(1e6, 1), 2),
        lambda: rng.choice((-1.0, 0.0, 0.0, 2.5)),
    )
    groups = {
        size: [samplers[size % 3]() for _ in range(size)]
        for size in (*range(1, 40), 1000)
    }
    df = table(
        spark, "k int, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    quartiles_df = compute_quartiles(value_counts(df, "x", ["k"]), ["k"], sort_limit)
    assert_same_rows(
        quartiles_df.selectExpr("k", "n", "double(q1)", "double(q3)"),
        [(k, k, *np.quantile(xs, [0.25, 0.75]).tolist()) for k, xs in groups.items()],
    )


def test_amount_equal_to_iqr_bound_is_not_an_outlier(spark):
    inliers = [0.1, 0.1, 0.2, 0.3, 0.3]
    outliers_df = outliers.iqr_outliers(
        make_amounts_df(spark, [-0.21, -0.2, *inliers, 0.6, 0.61])
    )
    assert_same_rows(
        outliers_df, [(0, -0.21, -0.2, 0.6, 2, 2 / 9), (8, 0.61, -0.2, 0.6, 2, 2 / 9)]
    )


def test_detects_outlier_outside_decimal_range(spark):
    df = make_amounts_df(spark, [*map(float, range(9)), 1e300]).selectExpr(
        "*", "'m' AS merchant"
    )
    assert [row.row_ord for row in outliers.iqr_outliers(df).collect()] == [9]
    assert outliers.iqr_outliers_per_group(df, ["merchant"]).first().outlier_count == 1


@pytest.mark.parametrize(
    "amounts", [[5.0], [0.1] * 30, [1 / 3] * 30, [None, math.nan, math.inf]]
)
@pytest.mark.parametrize(
    "check", [*outliers.OUTLIER_METHODS.values(), outliers.sigma_clip]
)
def test_constant_or_non_finite_amounts_have_no_outliers(spark, check, amounts):
    assert collect_rows(check(make_amounts_df(spark, amounts))) == []


def test_sigma_clip_matches_reference_implementation(spark, data_dir):
    assert_same_rows(
        outliers_sigma_clip(spark, data_dir),
        compute_expected_outliers(read_finite_amounts(data_dir)),
    )


def test_sigma_clip_preserves_precision_after_extreme_outlier(spark):
    amounts = [1000 + i / 100 for i in range(200)] + [1010.0, 1e9, -1e18, 1e100]
    expected = compute_expected_outliers(dict(enumerate(amounts)))
    assert len(expected) == 4
    assert_same_rows(outliers.sigma_clip(make_amounts_df(spark, amounts)), expected)


def test_approximate_iqr_bounds_respect_rank_error_tolerance(spark, data_dir):
    amounts = np.array(list(read_finite_amounts(data_dir).values()))
    (result,) = outlier_fences_approx(spark, data_dir).collect()
    n = len(amounts)
    if not n:
        assert tuple(result) == (0, None, None, None, None, 0)
        return
    for quantile, estimate in ((0.25, result.q1), (0.75, result.q3)):
        assert (amounts < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (amounts <= estimate).sum() >= (quantile - 0.001) * n - 1
    iqr_margin = 1.5 * (result.q3 - result.q1)
    lower_bound = result.q1 - iqr_margin
    upper_bound = result.q3 + iqr_margin
    outlier_count = ((amounts < lower_bound) | (amounts > upper_bound)).sum()
    assert tuple(result) == (
        n,
        result.q1,
        result.q3,
        lower_bound,
        upper_bound,
        outlier_count,
    )
