"""Queries that train models on a data directory's earlier records and apply them to held-out data.

Models are saved to the new directory given by ``location``, which defaults to one under the shared scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.analytics.reliability import count_survival_intervals
from millwright.learning import (
    classification,
    downtime,
    effects,
    forecast,
    lifetimes,
    risk,
    segments,
    themes,
)
from millwright.periods import AS_OF_DATE, shift_month
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS
from millwright.sources.scratch import materialize, new_scratch_dir, write_new_parquet
from millwright.sources.tables import read_table, read_tables

LAST_QUARTER = shift_month(AS_OF_DATE, -3)
LAST_MONTH = shift_month(AS_OF_DATE, -1)


def predict_downtime_hours(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = LAST_QUARTER,
    location: str | None = None,
) -> DataFrame:
    """Train on orders opened before ``cut_off`` and predict downtime for those opened on or after it."""
    repairs = downtime.timed_repairs(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT, TECHNICIANS)
    )
    repairs = materialize(repairs, "timed-repairs")
    is_train = F.col("data_abertura") < F.lit(cut_off)
    if repairs.filter(is_train).isEmpty():
        return repairs.select(
            "id", "horas_parada", F.lit(None).cast("double").alias("predicted_hours")
        )
    model_dir = location or new_scratch_dir(spark, "downtime-model")
    downtime.train(repairs.filter(is_train), model_dir)
    return downtime.score(repairs.filter(~is_train), model_dir).select(
        "id", "horas_parada", "predicted_hours"
    )


def predict_failure_risk(
    spark: SparkSession,
    data_dir: str,
    month: date = LAST_MONTH,
    training_months: int = 3,
    location: str | None = None,
) -> DataFrame:
    """Return each asset's predicted failure probability for ``month``, with its past failures and actual outcome.

    The classifier is trained on one labelled row per asset for each of the preceding ``training_months``. Features
    cover the asset's full history up to each snapshot.
    """
    orders = read_table(spark, data_dir, ORDERS)
    snapshots = materialize(
        risk.build_month_start_snapshots(orders, month, training_months), "asset-states"
    )
    model_dir = location or new_scratch_dir(spark, "risk-model")
    risk.train(snapshots.filter(F.col("month") < F.lit(month)), model_dir)
    scored = risk.score(snapshots.filter(F.col("month") == F.lit(month)), model_dir)
    return scored.select("equipamento_id", "past_failures", "failed", "risk")


def classify_maintenance_type(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = LAST_QUARTER,
    location: str | None = None,
) -> DataFrame:
    """Train on labelled descriptions before ``cut_off`` and predict the type of all other orders with a description."""
    orders = materialize(
        classification.described_orders(read_table(spark, data_dir, ORDERS)),
        "described-orders",
    )
    is_train = (
        classification.has_valid_type() & (F.col("data_abertura") < F.lit(cut_off))
    ).eqNullSafe(True)
    if orders.filter(is_train).isEmpty():
        return orders.select(
            "id", "tipo_manutencao", F.lit(None).cast("string").alias("predicted_type")
        )
    model_dir = location or new_scratch_dir(spark, "type-model")
    classification.train(orders.filter(is_train), model_dir)
    return classification.score(orders.filter(~is_train), model_dir).select(
        "id", "tipo_manutencao", "predicted_type"
    )


def equipment_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster assets into four maintenance segments and save each segment's size and feature means."""
    segmented = segments.assign_segments(
        segments.asset_profiles(read_table(spark, data_dir, ORDERS))
    )
    write_new_parquet(
        segments.describe_segments(segmented),
        location or new_scratch_dir(spark, "segment-profiles"),
    )
    return segmented.select("equipamento_id", "total_os", "segment")


def forecast_sector_cost(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = LAST_QUARTER,
    location: str | None = None,
) -> DataFrame:
    """Forecast each sector's cost for the three months starting at ``cut_off`` and compare it with actuals."""
    costs = materialize(
        forecast.monthly_costs(*read_tables(spark, data_dir, ORDERS, EQUIPMENT)),
        "monthly-costs",
    )
    parameters = write_new_parquet(
        forecast.fit(costs, cut_off),
        location or new_scratch_dir(spark, "cost-forecast"),
    )
    return forecast.compare_forecast_to_actuals(parameters, costs)


def adjusted_technician_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each technician's service time relative to peers, controlling for asset and maintenance type."""
    return effects.estimate_technician_time_factors(read_table(spark, data_dir, ORDERS))


def weibull_failure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to the time between failures for each equipment type."""
    return lifetimes.fit_weibull_distributions(
        count_survival_intervals(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))
    )


def failure_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring themes in each equipment type's failure descriptions, with the downtime for each theme."""
    return themes.compute_downtime_by_theme(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )
