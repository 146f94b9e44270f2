"""Cleaning and deduplication of raw transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.money import finite_or_null
from tallymill.operators.duplicates import (
    RepeatFilter,
    keep_first,
    split_duplicate_candidates,
)
from tallymill.operators.filling import forward_fill, mean_fill
from tallymill.schemas import AMOUNT, TRANSACTION_KEY

UNKNOWN_MERCHANT = "Unknown"


def with_finite_amounts(transactions: DataFrame) -> DataFrame:
    """Set NaN and infinite amounts to null, and normalize -0.0 to 0.0 so both give the same key."""
    return transactions.withColumn(AMOUNT, finite_or_null(AMOUNT) + 0.0)


def fill_merchants(transactions: DataFrame) -> DataFrame:
    """Forward-fill missing merchants in file order, across customers."""
    return forward_fill(transactions, "merchant", UNKNOWN_MERCHANT)


FILL_STRATEGIES = {"forward_fill": fill_merchants, "mean_fill": mean_fill}


def build_transaction_duplicate_filter(transactions: DataFrame) -> RepeatFilter:
    """Build and store a filter of duplicate (customer, date, finite amount) keys."""
    return RepeatFilter.of(
        with_finite_amounts(transactions), TRANSACTION_KEY, store=True
    )


def deduplicate(
    transactions: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    whole_rows: bool = False,
    repeats: RepeatFilter | None = None,
) -> DataFrame:
    """Keep the first row per key, by default customer, date and amount.

    Analyses that don't use merchants need no other cleaning.

    Set ``whole_rows`` if all columns will be used and the input is materialized. The result is the
    same, but the input is scanned three times so that only duplicate candidates are shuffled.
    Passing ``repeats`` from :func:`build_transaction_duplicate_filter` saves one of those scans.
    """
    normalized = with_finite_amounts(transactions)
    # Sorts use the first key's first eight bytes as a prefix. Amounts differ there, but ids don't.
    keys = list(dict.fromkeys(key))[::-1]
    if not whole_rows:
        return keep_first(normalized, keys)
    unique_rows, candidates = split_duplicate_candidates(
        normalized, keys, repeats=repeats
    )
    return unique_rows.union(keep_first(candidates, keys))


def clean(transactions: DataFrame) -> DataFrame:
    """Forward-fill merchants, then deduplicate, so dropped duplicates still supply fill values."""
    return deduplicate(fill_merchants(transactions))
