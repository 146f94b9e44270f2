"""Impute missing merchants from each customer's transaction history rather than from file order."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named_struct
from tallymill.operators.cleaning import UNKNOWN_MERCHANT
from tallymill.operators.lookup import Lookup
from tallymill.schemas import ROW_ORDER
from tallymill.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def predict_merchants(
    train_df: DataFrame, rows: DataFrame, prior_visits: float = 2.0
) -> DataFrame:
    """Add a ``predicted_merchant`` column with the most likely merchant for each row's customer.

    Each customer's visit counts are smoothed with ``prior_visits`` pseudo-counts, distributed in
    proportion to overall merchant popularity. Popularity therefore breaks near-ties and is the
    only signal for customers without history.
    """
    visits_df = materialize(
        train_df.filter(F.col("merchant").isNotNull())
        .groupBy("customer_id", "merchant")
        .agg(F.count("*").alias("visits"))
    )
    merchant = F.col("merchant")
    popularity_lookup = Lookup.of(
        visits_df.groupBy(merchant).agg(
            F.sum("visits").alias("total"), F.count("*").alias("patrons")
        ),
        ["merchant"],
        "patrons",
    )
    total_visits, most_popular = popularity_lookup.facts.agg(
        F.sum("total"), F.min(named_struct(rank=-F.col("total"), name=merchant))["name"]
    ).first()

    score = F.col("visits") + F.col("total") * (prior_visits / (total_visits or 1))
    top_merchants_df = (
        popularity_lookup.attach(visits_df, spread_by="customer_id")
        .groupBy("customer_id")
        .agg(
            F.min(named_struct(rank=-score, name=merchant))["name"].alias("_favourite")
        )
    )
    row_counts_df = rows.groupBy("customer_id").agg(F.count("*").alias("_rows"))
    top_merchant_lookup = Lookup.of(
        row_counts_df.join(top_merchants_df, "customer_id", "left"),
        ["customer_id"],
        "_rows",
    )
    fallback = F.lit(UNKNOWN_MERCHANT if most_popular is None else most_popular)
    return top_merchant_lookup.attach(rows, spread_by=ROW_ORDER, how="left").select(
        *rows.columns, F.coalesce("_favourite", fallback).alias("predicted_merchant")
    )


def impute_and_evaluate(
    transactions_df: DataFrame, holdout_start: date
) -> tuple[DataFrame, float | None]:
    """Predict missing and held-out merchants, returning the predictions and the holdout accuracy.

    Rows dated on or after ``holdout_start`` are excluded from training. The accuracy is ``None``
    if none of them has a merchant.
    """
    is_holdout = F.coalesce(
        F.col("transaction_date") >= F.lit(holdout_start), F.lit(False)
    )
    targets_df = transactions_df.filter(is_holdout | F.col("merchant").isNull()).select(
        ROW_ORDER, "customer_id", F.col("merchant").alias("actual_merchant")
    )
    is_correct = F.col("actual_merchant") == F.col("predicted_merchant")
    predictions_df, metrics = materialize_with_metrics(
        predict_merchants(transactions_df.filter(~is_holdout), targets_df).drop(
            "customer_id"
        ),
        accuracy=F.avg(is_correct.cast("int")),
    )
    log.info("Held-out accuracy of the merchant fill: %s", metrics["accuracy"])
    return predictions_df, metrics["accuracy"]
