"""Cluster assets into maintenance segments with k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import is_corrective, order_cost
from millwright.models.current import Orders, current_orders
from millwright.models.marts import COST_INPUTS
from millwright.session import run_concurrently
from millwright.sources.scratch import materialize

FEATURES = ("log_orders", "failure_share", "log_downtime", "log_cost")


def asset_profiles(orders: Orders) -> DataFrame:
    """Compute order count, failure share, downtime and cost features for each asset.

    Log scaling limits the influence of outliers such as a catch-all asset.
    """

    def log_total(amount: Column) -> Column:
        return F.log1p(
            F.when(F.sum(amount).between(0, 1e308), F.sum(amount)).otherwise(0.0)
        )

    asset_orders = current_orders(orders, *COST_INPUTS, "horas_parada").dropna(
        subset=["equipamento_id"]
    )
    return asset_orders.groupBy("equipamento_id").agg(
        F.count("*").alias("total_os"),
        F.ln(F.count("*")).alias("log_orders"),
        (F.count_if(is_corrective()) / F.count("*")).alias("failure_share"),
        log_total(F.col("horas_parada")).alias("log_downtime"),
        log_total(order_cost()).alias("log_cost"),
    )


def assign_segments(
    profiles: DataFrame, k: int = 4, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add a ``segment`` column with a cluster id from 0 to ``k - 1``.

    K-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is used.
    """
    profiles = materialize(profiles, "asset-profiles")
    stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not standardized:
        return profiles.withColumn("segment", F.lit(0))
    training_data = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(training_data)

    best_model = min(
        run_concurrently(profiles.sparkSession, fit, seeds),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(training_data).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the asset count and feature means for each segment."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("assets"), *means)
