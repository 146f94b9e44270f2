"""Test sums, means, standard deviations and quartiles against exact fractions across magnitudes."""

import random
import statistics
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest

from tallymill.operators import cohorts, customers, outliers, periods, trends
from tests.support import assert_same_rows, collect_rows, transactions

AMOUNT_GROUPS = [
    [0.0050004],
    [0.005],
    [-0.015],
    [0.0025, 0.0025, 1e-20],
    [0.005, 0.025, -1e-15],
    [3e12 + 0.01, 3e12 + 1.01, 3e12 + 2.01, 3e12 + 7.01],
    [1e18, 5.0, 7.25],
    [9e19, 9e19, -9e19, -9e19, 0.01],
    [1e300, -1e300, 0.03],
    [1e25, 3e25],
    [1e-300, 5e-324],
    [0.0, 0.0, 0.0, 0.03],
    [0.001, 0.006, 0.011],
]


def exact(amount):
    return Fraction(repr(amount))


def cents(value):
    return float(round(Fraction(value), 2))


def test_customer_sum_mean_and_stddev_match_exact_arithmetic(spark):
    rng = random.Random(1)
    random_groups = [
        [round(rng.uniform(-1, 1), n % 9) for _ in range(n % 7 + 1)] for n in range(300)
    ]
    groups = dict(enumerate(AMOUNT_GROUPS + random_groups))
    rows = [
        (str(n), None, x, "ab"[i % 2])
        for n, xs in groups.items()
        for i, x in enumerate(xs)
    ]
    for customer_id, total, mean, _, stddev, *_ in collect_rows(
        customers.customer_metrics(transactions(spark, rows))
    ):
        amounts = groups[int(customer_id)]
        assert total == cents(sum(map(exact, amounts))), amounts
        assert mean == cents(sum(map(exact, amounts)) / len(amounts)), amounts
        if len(amounts) > 1 and max(amounts) < 1e100:
            with localcontext(prec=80):
                expected = cents(statistics.stdev(Decimal(repr(x)) for x in amounts))
            assert stddev == pytest.approx(expected, rel=1e-14), amounts


def test_extreme_amount_does_not_affect_precision_of_other_days(spark):
    amounts = [0.0050004, 1e18, 1e300, 0.25, 0.5]
    df = transactions(
        spark, [("a", f"2024-01-0{day}", x) for day, x in enumerate(amounts, 1)]
    )
    rolling_df = trends.rolling_metrics(periods.daily_summary(df), [2])
    expected = [(0.01, 0.01), (1e18, 5e17), (1e300, 5e299), (0.25, 5e299), (0.5, 0.38)]
    assert_same_rows(
        rolling_df.select("transaction_amount_sum", "rolling_sum_2d"), expected
    )
    spend_df = customers.compute_rolling_spend(df, [2]).select("spend_2d")
    assert_same_rows(spend_df, zip([0.01, 1e18, 1e300, 1e300, 0.75]))
    assert collect_rows(cohorts.cohort_revenue(df).select("cumulative_sum")) == [
        (1e300,)
    ]


@pytest.mark.parametrize("scale", ["1e-300", "1e-8", "0.1", "1e18", "1e300"])
def test_iqr_bounds_are_not_rounded_at_any_scale(spark, scale):
    amounts = [float(Fraction(scale) * n) for n in (-1, 1, 2, 3, 3, 3, 4, 7, 40)]
    outliers_df = outliers.iqr_outliers(
        transactions(spark, [("a", None, x) for x in amounts])
    )
    bounds_df = outliers_df.select("row_ord", "lower_bound", "upper_bound")
    assert collect_rows(bounds_df) == [(8, amounts[0], amounts[7])]
