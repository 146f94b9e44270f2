"""Synthetic transaction data of any size, for testing the jobs."""

import math
from collections.abc import Mapping
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import timestamp_ntz_lit
from tallymill.functions.text import customer_id, transaction_id
from tallymill.operators.duplicates import inject_duplicates
from tallymill.schemas import ROW_ORDER, TRANSACTION_COLUMNS

# Distributions of transaction types and merchants. The remaining 5% of rows have a null merchant.
TYPE_SHARES = {"purchase": 0.7, "refund": 0.2, "subscription": 0.1}
MERCHANT_SHARES = {"Amazon": 0.3, "Walmart": 0.25, "Target": 0.2, "Best Buy": 0.2}
# Amounts follow a mixture of two log-normal distributions (sigma = 1): regular and high-value.
LOG_MEAN_SHARES = {4.0: 0.9, 8.0: 0.1}


def generate_transactions(
    spark: SparkSession,
    rows: int,
    created_at: datetime,
    num_customers: int | None = None,
    start_date: date = date(2023, 1, 1),
    days: int = 365,
    duplicate_fraction: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Generate ``rows`` transactions, followed by exact duplicates of a fraction of them.

    Random values are derived from a hash of the row number and seed, so the output is
    deterministic across task retries and partitionings. Defaults to one customer per ten rows,
    capped at 1,000.
    """
    num_customers = num_customers or max(1, min(1000, rows // 10))

    def uniform(salt: str) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), F.lit(salt)), 12)
        return (bits + 0.5) / 2**52

    def weighted_choice(salt: str, probabilities: Mapping) -> Column:
        cdf = zip(probabilities, accumulate(probabilities.values()))
        sample = uniform(salt)
        return F.coalesce(
            *(F.when(sample < round(bound, 12), value) for value, bound in cdf)
        )

    normal = F.sqrt(-2 * F.log(uniform("radius"))) * F.cos(math.tau * uniform("angle"))
    base_df = spark.range(rows).select(
        "id",
        transaction_id("id"),
        customer_id(F.floor(uniform("customer") * num_customers) + 1),
        F.date_add(F.lit(start_date), F.floor(uniform("day") * days).cast("int")),
        F.round(F.exp(weighted_choice("population", LOG_MEAN_SHARES) + normal), 2),
        weighted_choice("type", TYPE_SHARES),
        weighted_choice("merchant", MERCHANT_SHARES),
        timestamp_ntz_lit(created_at),
    )
    columns = (ROW_ORDER, *TRANSACTION_COLUMNS)
    return inject_duplicates(base_df.toDF(*columns), duplicate_fraction, seed).select(
        *columns
    )
