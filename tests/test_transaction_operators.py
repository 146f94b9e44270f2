"""Tests for transaction cleaning and analysis against hand-computed and pure Python results."""

import math
import random
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.operators import cleaning, cohorts, periods, quality, trends
from tallymill.operators.customers import customer_metrics
from tallymill.operators.duplicates import inject_duplicates, keep_first
from tallymill.operators.filling import forward_fill, mean_fill
from tallymill.queries import cleaning as cleaning_queries
from tallymill.sources.synthetic import generate_transactions
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    table,
    transactions,
)

EXAMPLE = [
    ("A", "2023-01-01", 10.0, "refund", None),
    ("A", "2023-01-31", 20.0, "purchase", "M1"),
    ("B", "2023-01-31", 30.0, "purchase", None),
    ("A", "2023-02-01", None, "subscription", "M2"),
    ("C", "2023-02-10", 40.0, "refund", None),
    ("B", "2023-04-02", 1000.0, "refund", "M3"),
    ("B", "2023-01-31", 30.0, "purchase", None),
    ("A", "2023-01-31", 20.0, "refund", "M1"),
]


@pytest.fixture
def raw(spark):
    return transactions(spark, EXAMPLE)


@pytest.fixture
def clean(raw):
    return cleaning.deduplicate(raw)


def test_input_validation(raw):
    assert quality.validate_input(raw) == 8
    with pytest.raises(ValidationError, match="customer_id"):
        quality.validate_input(raw.drop("customer_id"))
    with pytest.raises(ValidationError, match="at least 9"):
        quality.validate_input(raw, min_rows=9)


def test_quality_thresholds_are_exclusive(raw):
    def get_flagged_columns(threshold):
        flagged_df = quality.completeness(raw.drop("created_at"), threshold).filter(
            "below_threshold"
        )
        return [row.column_name for row in flagged_df.collect()]

    assert get_flagged_columns(0.5) == []
    assert get_flagged_columns(0.875) == ["merchant"]
    without_ids_df = raw.drop("transaction_id")
    assert collect_rows(quality.duplicate_rate(without_ids_df, 0.125)) == [
        (8, 1, 0.125, False)
    ]
    assert quality.duplicate_rate(without_ids_df, 0.12).first().above_threshold


def test_cleaning_fills_nulls_before_deduplicating(spark):
    rows = [("A", None, 1.0), ("A", None, 1.0, None, "dropped"), ("B", None, 1.0)]
    cleaned_df = cleaning.clean(transactions(spark, rows)).select("row_ord", "merchant")
    assert_same_rows(cleaned_df, [(0, "Unknown"), (2, "dropped")])


def test_customer_metrics(clean):
    assert_same_rows(
        customer_metrics(clean).drop("transaction_date_min", "transaction_date_max"),
        [
            ("A", 30.0, 15.0, 2, 7.07, "purchase", 31, 0.06),
            ("B", 1030.0, 515.0, 2, 685.89, "purchase", 61, 0.03),
            ("C", 40.0, 40.0, 1, None, "refund", 0, 1.0),
        ],
    )


def test_rolling_sum_averages_daily_totals_over_observed_dates(clean):
    rolling_df = trends.rolling_metrics(periods.daily_summary(clean), [2])
    assert [row.rolling_sum_2d for row in sorted(rolling_df.collect())] == [
        10,
        30,
        25,
        20,
        520,
    ]
    summary_df = trends.trend_summary(trends.with_growth(rolling_df))
    assert ("rolling_sum_2d", 665.83, "increasing", 1227.1) in collect_rows(summary_df)


def test_growth_from_zero_is_null(clean):
    growth_df = trends.with_growth(
        trends.rolling_metrics(periods.daily_summary(clean), [1])
    )
    growth_rates = [row.rolling_sum_1d_growth for row in sorted(growth_df.collect())]
    assert growth_rates == [None, 400, -100, None, 2400]


def test_cohorts(clean):
    retention_df = cohorts.cohort_retention(clean)
    matrix_df = cohorts.cohort_matrix(
        retention_df, "retention_rate", cohorts.get_observed_periods(retention_df)
    )
    assert matrix_df.columns == ["cohort_month", "0", "1", "3"]
    assert collect_rows(matrix_df) == [
        ("2023-01", 1.0, 0.5, 0.5),
        ("2023-02", 1.0, None, None),
    ]
    assert collect_rows(cohorts.cohort_summary(retention_df)) == [(2, 1.0, 0.5)]


@pytest.mark.parametrize("block_bits", [3, 12])
def test_forward_fill_crosses_blocks_and_gaps(spark, block_bits):
    rng = random.Random(block_bits)
    positions = sorted(
        {-(2**63), 2**63 - 1, *(rng.randrange(-9000, 9000) for _ in range(900))}
    )
    values = [
        None if i < 40 or rng.random() < 0.97 else f"v{i}"
        for i in range(len(positions))
    ]
    expected_values = accumulate(values, lambda last, value: value or last)
    df = table(spark, "row_ord bigint, v string", zip(positions, values)).repartition(5)
    filled_df = forward_fill(df, "v", "none", block_bits=block_bits)
    assert_same_rows(
        filled_df, zip(positions, (value or "none" for value in expected_values))
    )


def test_keep_first_preserves_nulls_in_first_row(spark):
    df = table(
        spark, "row_ord bigint, k string, v string", [(2, None, "b"), (1, None, None)]
    )
    assert collect_rows(keep_first(df, ["k"])) == [(1, None, None)]


def test_mean_fill_covers_every_numeric_column(spark):
    schema = "row_ord bigint, a double, b int, c double, d string"
    rows = [
        (0, 1.0, None, None, None),
        (1, math.inf, 1, None, "x"),
        (2, 2.0, 2, math.nan, None),
    ]
    assert_same_rows(
        mean_fill(table(spark, schema, rows)),
        [
            (0, 1.0, 1.5, None, None),
            (1, 1.5, 1.0, None, "x"),
            (2, 2.0, 2.0, None, None),
        ],
    )


def test_injection_duplicates_exactly_two_percent_of_rows(spark, data_dir):
    rows = read_stored_rows(data_dir, "customer_transactions")
    originals = {row.pop("row_ord"): tuple(row.values()) for row in rows}
    result = collect_rows(cleaning_queries.inject_duplicates(spark, data_dir))
    source_ords = [
        source_ord for _, source_ord, is_copy, *_ in sorted(result) if is_copy
    ]
    assert len(set(source_ords)) == len(originals) // 50
    next_ord = max(originals, default=0) + 1
    duplicates = [
        (i, source_ord, True, *originals[source_ord])
        for i, source_ord in enumerate(source_ords, next_ord)
    ]
    assert_same_rows(
        result, [(i, i, False, *row) for i, row in originals.items()] + duplicates
    )


def test_injection_is_uniform_and_independent_of_partitioning(spark):
    def collect_duplicates(num_partitions, seed):
        df = spark.range(0, 200_000, 1, num_partitions).toDF("row_ord")
        return sorted(collect_rows(inject_duplicates(df, seed=seed).filter("is_copy")))

    duplicates = collect_duplicates(1, seed=42)
    assert (
        duplicates == collect_duplicates(7, seed=42) != collect_duplicates(1, seed=43)
    )
    decile_counts = [
        sum(row[1] // 20_000 == decile for row in duplicates) for decile in range(10)
    ]
    assert sum(decile_counts) == 4000 and all(
        320 < count < 480 for count in decile_counts
    )


def test_generated_transactions_match_expected_distributions(spark):
    df = generate_transactions(spark, 50_000, datetime(2025, 1, 1))
    stats = df.agg(
        F.count("*"),
        F.count_distinct("transaction_id"),
        F.count_distinct("customer_id"),
        F.count_distinct("transaction_date"),
        F.avg(F.col("merchant").isNull().cast("int")),
        F.avg((F.col("transaction_type") == "refund").cast("int")),
        F.avg(F.log("transaction_amount")),
        F.var_pop(F.log("transaction_amount")),
    ).first()
    assert stats[:4] == (51_000, 50_000, 1000, 365)
    assert stats[4:] == pytest.approx((0.05, 0.2, 4.4, 2.44), rel=0.06)
    assert quality.duplicate_rate(df).first().duplicate_count == 1000
