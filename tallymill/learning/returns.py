"""Predict the probability that a customer transacts again within a horizon.

The last horizon of the data is held out for evaluation. Training features are computed as of one
horizon before that cutoff, and the label is whether the customer returned by the cutoff. If the
history before the cutoff is shorter than two horizons, the lookback is half of that history.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import named_struct
from tallymill.functions.windows import running_total
from tallymill.operators.cohorts import drop_missing_customer_or_date
from tallymill.scratch import materialize
from tallymill.sources.files import store_parquet
from tallymill.sources.tables import small_table

log = logging.getLogger(__name__)

_REG_PARAM = 1e-3


@dataclass(frozen=True)
class Evaluation:
    """Per-customer scores and a single row of metrics for the holdout period."""

    scores: DataFrame
    metrics: DataFrame


def customer_history_as_of(as_of_date: date, horizon: int) -> Column:
    """Aggregate a customer's history up to ``as_of_date``. ``rows`` is 0 if first seen later."""
    age_days = F.datediff(F.lit(as_of_date), "transaction_date")
    observed_age = F.when(age_days >= 0, age_days)
    return named_struct(
        recency=F.min(observed_age),
        tenure=F.max(observed_age),
        rows=F.count(observed_age),
        recent_rows=F.count_if(observed_age < horizon),
    )


def _build_features(history: Column) -> dict[str, Column]:
    avg_gap_days = (history["tenure"] - history["recency"] + 30) / history["rows"]
    return {
        "log_recency": F.log1p(history["recency"]),
        "root_recency": F.sqrt(history["recency"]),
        "log_rows": F.log(history["rows"]),
        "log_recent_rows": F.log1p(history["recent_rows"]),
        "log_gaps_missed": F.log1p(history["recency"] / avg_gap_days),
    }


def return_probability(history: Column, weights: dict[str, float]) -> Column:
    """Score a :func:`customer_history_as_of` struct with the logistic model."""
    terms = (
        value * weights[name]
        for name, value in _build_features(history).items()
        if name in weights
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights["intercept"]))))


def _build_prior_examples(spark: SparkSession, horizon: int) -> DataFrame:
    """Build two synthetic examples: a customer active today returns, a long-inactive one doesn't.

    They act as a weak prior, so the model can be fitted even if all real examples share a label.
    """
    examples = (
        {
            "history": dict(recency=days, tenure=days, rows=1, recent_rows=1),
            "came_back": not days,
        }
        for days in (0, horizon)
    )
    return small_table(spark, examples)


def _fit(examples: DataFrame) -> dict[str, float]:
    features = _build_features(F.col("history"))
    train_df = examples.withColumns(
        {**features, "label": F.col("came_back").cast("double")}
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    # IRLS converges in a few passes over the data, whereas gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    ).fit(vectors)
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the customer count, return rate, mean squared error and ROC AUC.

    The AUC is exact. Probabilities are ranked within narrow bands, then offset by the lower bands.
    """
    returned = F.col("returned")
    probability = F.col("return_probability")
    score_counts = scores.groupBy(
        F.round(probability, 4).alias("band"), probability
    ).agg(
        F.count_if(returned).cast("double").alias("back"),
        F.count_if(~returned).cast("double").alias("gone"),
        F.sum(F.pow(probability - returned.cast("int"), 2)).alias("errors"),
    )
    bands = score_counts.groupBy("band").agg(F.sum("gone").alias("gone"))
    bands = bands.select(
        "band", running_total("gone", Window.orderBy("band"), lag=1).alias("below")
    )
    running_negatives = running_total(
        "gone", Window.partitionBy("band").orderBy(probability)
    )
    concordant_pairs = F.col("back") * (
        F.col("below") + running_negatives - F.col("gone") / 2
    )
    positives = F.sum("back")
    negatives = F.sum("gone")
    return (
        score_counts.join(F.broadcast(bands), "band")
        .withColumn("wins", concordant_pairs)
        .agg(
            F.coalesce(positives + negatives, F.lit(0)).cast("long").alias("customers"),
            (positives / (positives + negatives)).alias("return_rate"),
            (F.sum("errors") / (positives + negatives)).alias("mean_squared_error"),
            F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        )
    )


def train_and_evaluate(
    transactions: DataFrame, output_dir: str, horizon: int = 90
) -> Evaluation:
    """Train a model, save it in ``output_dir`` and score the holdout with the saved copy."""
    valid_df = drop_missing_customer_or_date(transactions)
    min_date, max_date = valid_df.agg(
        F.min("transaction_date"), F.max("transaction_date")
    ).first()
    cutoff = (max_date or date.max) - timedelta(horizon)
    lookback = max(min(horizon, (cutoff - (min_date or cutoff)).days // 2), 1)
    customers = valid_df.groupBy("customer_id").agg(
        customer_history_as_of(cutoff - timedelta(lookback), lookback).alias("earlier"),
        customer_history_as_of(cutoff, lookback).alias("current"),
        (F.max("transaction_date") > F.lit(cutoff)).alias("returned"),
    )
    customers = materialize(customers.filter(F.col("current.rows") > 0))
    examples = customers.filter("earlier.rows > 0").selectExpr(
        "earlier AS history", "current.recent_rows > 0 AS came_back"
    )
    weights = _fit(
        examples.unionByName(_build_prior_examples(transactions.sparkSession, horizon))
    )
    model_df = store_parquet(
        small_table(transactions.sparkSession, [weights]), f"{output_dir}/model"
    )

    scores = customers.select(
        "customer_id",
        F.col("current.recency").alias("recency_days"),
        "returned",
        return_probability(F.col("current"), model_df.first().asDict()).alias(
            "return_probability"
        ),
    )
    metrics = store_parquet(evaluate_scores(scores), f"{output_dir}/metrics")
    log.info("Return model on the last %d days: %s", horizon, metrics.first().asDict())
    return Evaluation(scores, metrics)
