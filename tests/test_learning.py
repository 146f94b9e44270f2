"""Test the ML models against NumPy fits on the full dataset and against simple baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallymill.learning import returns, segments
from tallymill.learning.forecast import forecast_daily_revenue
from tallymill.learning.merchants import impute_and_evaluate
from tallymill.learning.mixture import fit_amount_mixture
from tallymill.queries import learning
from tallymill.queries.inputs import CUTOVER
from tallymill.queries.sql import TRANSACTIONS_SQL
from tallymill.sources.tables import read_transactions
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_stored_rows,
    table,
    transactions,
)

FEATURE_SCHEMA = "transaction_count bigint, mean_abs_amount double, days_active int"


def query_clean_transactions(data_dir, select_sql):
    return (
        connect_duckdb(data_dir).execute(f"{TRANSACTIONS_SQL} {select_sql}").fetchall()
    )


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def kmeans_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(100):
        distances = squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def area_under_roc(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def fit_reference_mixture(log_amounts):
    weights = np.array([0.9, 0.1])
    means = np.array([4.0, 8.0])
    stddevs = np.ones(2)
    for _ in range(5000):
        log_probs = (
            np.log(weights / stddevs) - ((log_amounts - means) / stddevs) ** 2 / 2
        )
        responsibilities = np.exp(log_probs - np.logaddexp(*log_probs.T)[:, None])
        weights = responsibilities.mean(axis=0)
        means = (responsibilities * log_amounts).mean(axis=0) / weights
        stddevs = np.sqrt(
            (responsibilities * (log_amounts - means) ** 2).mean(axis=0) / weights
        )
    return np.array([weights, means, stddevs]).T[means.argsort()]


def test_segments_converge_with_cost_near_best_of_ten_kmeans_runs(spark, data_dir):
    rows = collect_rows(learning.customer_segments(spark, data_dir))
    features_sql = """
        SELECT customer_id, count(*), avg(abs(transaction_amount)),
            max(transaction_date) - min(transaction_date)
        FROM clean WHERE customer_id || transaction_date || exact IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows], query_clean_transactions(data_dir, features_sql)
    )
    if not rows:
        return
    log_features = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    cost = distances[np.arange(len(rows)), labels].sum()
    assert cost <= 1.05 * min(kmeans_cost(points, seed) for seed in range(10))


def test_segment_model_separates_close_points_and_round_trips(spark, tmp_path):
    amounts = (10.0, 10.01, 10.02, 10.03, 1e9)
    features_df = table(
        spark, FEATURE_SCHEMA, [(1, amount, 0) for amount in amounts] * 3
    )
    model = segments.fit(features_df)
    model.save(spark, str(tmp_path))
    assignments = collect_rows(
        segments.SegmentModel.load(spark, str(tmp_path)).assign(features_df)
    )
    assert assignments == collect_rows(model.assign(features_df))
    assert {row[-1] for row in assignments} == set(range(5))


@pytest.mark.parametrize("amounts", [[0.1] * 7, [0.1] * 7 + [0.7] * 3])
def test_segment_model_handles_fewer_distinct_points_than_clusters(spark, amounts):
    features_df = table(spark, FEATURE_SCHEMA, [(1, amount, 0) for amount in amounts])
    assignments = collect_rows(segments.fit(features_df).assign(features_df))
    assert len({row[-1] for row in assignments}) == len(set(amounts))


def test_return_model_scores_all_customers_known_at_cutoff(spark, data_dir):
    known_customers_sql = """
        SELECT customer_id, min(cutoff - transaction_date) FILTER (transaction_date <= cutoff) AS r,
            bool_or(transaction_date > cutoff)
        FROM (SELECT *, max(transaction_date) OVER () - 90 AS cutoff
            FROM raw WHERE customer_id IS NOT NULL)
        GROUP BY 1 HAVING r IS NOT NULL"""
    rows = collect_rows(learning.customer_return_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        query_clean_transactions(data_dir, known_customers_sql),
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_return_model_matches_or_beats_recency_and_constant_baselines(
    spark, medium_dir, tmp_path
):
    result = returns.train_and_evaluate(
        read_transactions(spark, medium_dir), str(tmp_path)
    )
    _, recency, returned, probability = map(np.array, zip(*collect_rows(result.scores)))
    auc = area_under_roc(probability, returned)
    brier_score = ((probability - returned) ** 2).mean()
    assert auc >= area_under_roc(-recency, returned) - 0.01
    assert brier_score < returned.var()
    expected = (len(returned), returned.mean(), brier_score, auc)
    assert tuple(result.metrics.first()) == pytest.approx(expected, abs=1e-12)


def test_return_model_learns_from_short_history(spark, tmp_path):
    rng = np.random.default_rng(2)
    start_date = date(2024, 1, 1)
    rows = [
        (str(customer), str(start_date + timedelta(int(day))), 1.0)
        for customer in range(1500)
        for day in rng.integers(170 if customer % 12 else rng.integers(5, 60), size=12)
    ]
    scores_df = returns.train_and_evaluate(
        transactions(spark, rows), str(tmp_path)
    ).scores
    _, recency, returned, probability = map(np.array, zip(*collect_rows(scores_df)))
    assert (
        area_under_roc(probability, returned)
        >= area_under_roc(-recency, returned) - 0.03
    )
    assert ((probability - returned) ** 2).mean() < returned.var()


def test_return_model_has_no_holdout_leakage(spark, small_dir, tmp_path):
    full_df = read_transactions(spark, small_dir)
    filtered_df = full_df.filter(
        "transaction_date NOT BETWEEN '2024-10-03' AND '2024-12-30'"
    )
    full_scores_df, filtered_scores_df = (
        returns.train_and_evaluate(input_df, str(tmp_path)).scores.drop("returned")
        for input_df in (full_df, filtered_df)
    )
    assert_same_rows(full_scores_df, collect_rows(filtered_scores_df))


def test_forecast_matches_least_squares(spark, data_dir):
    daily_totals = query_clean_transactions(
        data_dir,
        """SELECT transaction_date, sum(exact)::DOUBLE FROM clean
        WHERE transaction_date IS NOT NULL AND exact IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    expected = []
    if daily_totals:
        last_date = daily_totals[-1][0]

        def build_features(day):
            return [*np.eye(7)[day.weekday()], (day - last_date).days]

        coefs = np.linalg.lstsq(
            [build_features(day) for day, _ in daily_totals],
            [total for _, total in daily_totals],
        )[0]
        forecast_dates = [last_date + timedelta(horizon) for horizon in range(1, 31)]
        expected = [
            (day, day.weekday(), float(coefs @ build_features(day)), float(coefs[-1]))
            for day in forecast_dates
        ]
    assert_same_rows(learning.daily_revenue_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("days", "rows"),
    [(range(1, 8), 0), (range(1, 9), 30), ([*range(1, 7), *range(8, 14)], 0)],
)
def test_forecast_requires_every_weekday_and_at_least_eight_days(spark, days, rows):
    history_df = transactions(
        spark, [("a", f"2024-01-{day:02d}", float(day)) for day in days]
    )
    assert forecast_daily_revenue(history_df).count() == rows


def test_merchant_imputation_matches_or_beats_most_frequent_baseline(spark, data_dir):
    counts_by_customer = defaultdict(Counter)
    global_counts = Counter()
    targets = {}
    for row in read_stored_rows(data_dir, "customer_transactions"):
        merchant, customer = row["merchant"], row["customer_id"]
        if merchant is None or (row["transaction_date"] or date.min) >= CUTOVER.date():
            targets[row["row_ord"]] = (merchant, customer)
        else:
            global_counts[merchant] += 1
            if customer is not None:
                counts_by_customer[customer][merchant] += 1

    predictions_df, accuracy = impute_and_evaluate(
        read_transactions(spark, data_dir), CUTOVER.date()
    )
    rows = collect_rows(predictions_df)
    assert_same_rows([row[:2] for row in rows], [(i, t[0]) for i, t in targets.items()])
    assert {row[2] for row in rows} <= set(global_counts)
    if holdout := [target for target in targets.values() if target[0] is not None]:
        merchant_counts = [
            counts_by_customer[customer] or global_counts for _, customer in holdout
        ]
        baseline_preds = [
            max(sorted(counts), key=counts.get) for counts in merchant_counts
        ]
        baseline_accuracy = np.mean(
            [pred == actual for pred, (actual, _) in zip(baseline_preds, holdout)]
        )
        assert accuracy == pytest.approx(
            sum(row[1] == row[2] for row in rows) / len(holdout)
        )
        assert accuracy >= baseline_accuracy - 0.01


def test_holdout_only_merchants_are_never_predicted(spark):
    df = transactions(
        spark, [("a", "2024-10-01", 1.0, None, "later"), ("a", None, 1.0)]
    )
    predictions_df, accuracy = impute_and_evaluate(df, CUTOVER.date())
    assert_same_rows(predictions_df, [(0, "later", "Unknown"), (1, None, "Unknown")])
    assert accuracy == 0


def test_mixture_matches_expectation_maximization_on_full_dataset(spark, data_dir):
    log_amounts = np.log(
        query_clean_transactions(
            data_dir, "SELECT transaction_amount FROM clean WHERE exact > 0"
        )
    )
    rows = collect_rows(learning.amount_mixture(spark, data_dir))
    if not log_amounts.size:
        assert rows == []
        return
    assert [(row[0], row[4]) for row in rows] == [
        ("regular", len(log_amounts)),
        ("large", len(log_amounts)),
    ]
    assert np.array([row[1:4] for row in rows]) == pytest.approx(
        fit_reference_mixture(log_amounts), rel=1e-3
    )


def test_mixture_is_accurate_across_magnitudes(spark):
    amounts = [
        *np.random.default_rng(1).lognormal(0.3, 1, 5000).tolist(),
        1e-300,
        1e290,
        1e300,
    ]
    rows = collect_rows(
        fit_amount_mixture(transactions(spark, [("a", None, x) for x in amounts]))
    )
    expected = fit_reference_mixture(np.log(amounts)[:, None])
    assert np.array([row[1:4] for row in rows]) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(("distinct", "rows"), [(99, 0), (100, 2)])
def test_mixture_requires_at_least_100_distinct_amounts(spark, distinct, rows):
    input_rows = [("a", None, 50 + i / 100) for i in range(distinct)] * 2
    assert fit_amount_mixture(transactions(spark, input_rows)).count() == rows
