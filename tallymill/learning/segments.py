"""Customer segmentation with k-means on transaction count, mean amount and days active.

k-means can converge to a poor local optimum, so several restarts run concurrently on all customers.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.schemas import AMOUNT, TRANSACTION_KEY
from tallymill.session import run_concurrently
from tallymill.sources.files import write_parquet
from tallymill.sources.tables import small_table

FEATURES = ("transaction_count", "mean_abs_amount", "days_active")
_SCALED_FEATURES = tuple(f"_{name}_scaled" for name in FEATURES)
_RESTARTS = 24
_SEEDING_ROUNDS = 5
_MAX_STEPS = 10_000
# A run has converged when no centroid moves by this many standard deviations.
_TOLERANCE = 2e-3


def customer_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's transaction count, mean absolute amount and active span in days."""
    date = F.col("transaction_date")
    aggregates = (
        F.count("*"),
        F.avg(F.abs(AMOUNT)),
        F.datediff(F.max(date), F.min(date)),
    )
    valid_df = transactions.dropna(subset=list(TRANSACTION_KEY))
    return (
        valid_df.groupBy("customer_id").agg(*aggregates).toDF("customer_id", *FEATURES)
    )


@dataclass(frozen=True)
class SegmentModel:
    """Nearest-centroid model on features scaled as ``(ln(1 + feature) - mean) * factor``."""

    means: np.ndarray
    factors: np.ndarray
    centres: np.ndarray

    def assign(self, features: DataFrame) -> DataFrame:
        """Add each customer's ``segment``."""
        nearest = _nearest_centroid(self.centres)["segment"]
        return self.points(features).select(*features.columns, nearest.alias("segment"))

    def points(self, features: DataFrame) -> DataFrame:
        """Add the standardized feature columns."""
        scaling = zip(
            _SCALED_FEATURES, FEATURES, self.means.tolist(), self.factors.tolist()
        )
        return features.withColumns(
            {
                output: (F.log1p(name) - mean) * factor
                for output, name, mean, factor in scaling
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet with one row per feature."""
        params = zip(FEATURES, self.means, self.factors, self.centres.T.tolist())
        rows = (
            dict(zip(("feature", "mean", "factor", "centres"), row)) for row in params
        )
        write_parquet(small_table(spark, rows), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a saved model."""
        schema = "feature string, mean double, factor double, centres array<double>"
        by_feature = {
            row.feature: row
            for row in spark.read.schema(schema).parquet(path).collect()
        }
        _, means, factors, centroids = zip(*(by_feature[name] for name in FEATURES))
        return cls(np.array(means), np.array(factors), np.array(centroids).T)


def fit(features: DataFrame, segments: int = 5, seed: int = 42) -> SegmentModel:
    """Fit the scaling and centroids. Materialize ``features`` first, as it is read repeatedly."""
    aggregates = (
        F.array(F.avg(log), F.stddev_pop(log), F.min(log), F.max(log))
        for log in map(F.log1p, FEATURES)
    )
    stats = np.nan_to_num(np.array(features.agg(*aggregates).first(), dtype=float))
    means, stddevs, mins, maxs = stats.T
    factors = np.divide(1, stddevs, out=np.zeros_like(means), where=mins < maxs)
    model = SegmentModel(means, factors, np.zeros((segments, len(FEATURES))))
    if not factors.any():
        return model

    points = model.points(features).select(
        array_to_vector(F.array(*_SCALED_FEATURES)).alias("features")
    )
    runs = (
        partial(_fit_kmeans, points, segments, seed + restart)
        for restart in range(_RESTARTS)
    )
    _, best_centroids = min(
        run_concurrently(features.sparkSession, runs), key=lambda run: run[0]
    )
    return replace(model, centres=best_centroids)


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run k-means to convergence and return the training cost and centroids."""
    kmeans = KMeans(
        k=segments,
        seed=seed,
        initSteps=_SEEDING_ROUNDS,
        maxIter=_MAX_STEPS,
        tol=_TOLERANCE,
    )
    model = kmeans.fit(points)
    if model.summary.numIter == _MAX_STEPS:
        raise RuntimeError(f"k-means hasn't settled after {_MAX_STEPS} steps")
    return model.summary.trainingCost, np.array(model.clusterCenters())


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``segment`` index."""

    def distance_expr(segment: int, centroid: list[float]) -> str:
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_SCALED_FEATURES, centroid)
        )
        return f"named_struct('distance', {distance}, 'segment', {segment})"

    return F.array_min(
        F.array(
            *(F.expr(distance_expr(*item)) for item in enumerate(centroids.tolist()))
        )
    )
