"""Tests that compare approximate distinct customer counts with exact counts."""

from collections import defaultdict

from pyspark.sql import functions as F

from tallymill.operators import sketches
from tallymill.queries.cohorts import COHORT_RETENTION_SQL, cohort_retention_approx
from tallymill.queries.transactions import (
    active_customers_approx,
    rolling_customers_approx,
)
from tests.support import connect_duckdb, collect_rows, read_stored_rows


def read_customers_by_day(data_dir):
    customers_by_day = defaultdict(set)
    for row in read_stored_rows(data_dir, "customer_transactions"):
        if row["customer_id"] is not None and row["transaction_date"]:
            customers_by_day[row["transaction_date"]].add(row["customer_id"])
    return customers_by_day


def assert_close(estimates, expected):
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - exact) <= max(2, 0.05 * exact)
        for key, exact in expected.items()
    )


def test_active_customers(spark, data_dir):
    customers_by_period = defaultdict(set)
    for day, customers in read_customers_by_day(data_dir).items():
        for key in (("day", str(day)), ("month", f"{day:%Y-%m}"), ("all", "all")):
            customers_by_period[key] |= customers
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(active_customers_approx(spark, data_dir))
    }
    assert_close(
        estimates,
        {key: len(customers) for key, customers in customers_by_period.items()},
    )


def test_rolling_customers(spark, data_dir):
    by_day = read_customers_by_day(data_dir)
    windows = (7, 30, 90)
    expected = {
        (day, window): len(
            set().union(*(by_day[d] for d in by_day if 0 <= (day - d).days < window))
        )
        for day in by_day
        for window in windows
    }
    rows = collect_rows(rolling_customers_approx(spark, data_dir))
    assert_close(
        {(day, w): n for day, *counts in rows for w, n in zip(windows, counts)},
        expected,
    )


def test_cohort_retention(spark, data_dir):
    expected = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).execute(COHORT_RETENTION_SQL).fetchall()
    }
    rows = collect_rows(cohort_retention_approx(spark, data_dir))
    estimates = {row[:2]: row[2] for row in rows}
    assert_close(estimates, expected)
    for cohort, _, customer_count, cohort_size, rate in rows:
        assert cohort_size == estimates[cohort, 0] and rate == min(
            1, customer_count / cohort_size
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(900_000).selectExpr(
        "string(id div 2) AS customer_id",
        "date_add(DATE '2024-01-01', int(id div 300000)) AS transaction_date",
    )
    sketches_df = sketches.daily_sketches(df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    expected = {"all": 450_000, "2024-01": 450_000} | {
        f"2024-01-0{d}": 150_000 for d in (1, 2, 3)
    }
    assert_close(
        dict(
            collect_rows(sketches.estimate_active_customers(sketches_df).drop("grain"))
        ),
        expected,
    )
