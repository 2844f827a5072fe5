"""Predict each asset's probability of failure in the coming month.

The model is trained on point-in-time snapshots taken at the start of earlier months. Features use only the history
available at that time, and the label is whether the asset failed during that month.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import is_corrective
from millwright.models.current import Orders, current_orders
from millwright.periods import shift_month
from millwright.sources.tables import create_small_dataframe

FEATURES = ("past_failures", "recent_failures", "past_orders")
RECENT_MONTHS = 3


def build_month_start_snapshots(
    orders: Orders, month: date, training_months: int = 3
) -> DataFrame:
    """Build each asset's features and ``failed`` label for ``month`` and the preceding ``training_months``.

    An asset is included only if it had an order before the snapshot date. All snapshots share a single aggregation.
    """
    opened_at = F.col("data_abertura")

    def count_failures_between(start: date, end: date) -> Column:
        return F.count_if(
            is_corrective() & (opened_at >= F.lit(start)) & (opened_at < F.lit(end))
        )

    def build_snapshot(start: date) -> Column:
        return F.struct(
            F.lit(start).alias("month"),
            F.count_if(opened_at < F.lit(start)).alias("past_orders"),
            F.count_if(is_corrective() & (opened_at < F.lit(start))).alias(
                "past_failures"
            ),
            count_failures_between(shift_month(start, -RECENT_MONTHS), start).alias(
                "recent_failures"
            ),
            (count_failures_between(start, shift_month(start, 1)) > 0).alias("failed"),
        )

    return (
        current_orders(orders, "equipamento_id", "tipo_manutencao", "data_abertura")
        .dropna(subset=["equipamento_id"])
        .groupBy("equipamento_id")
        .agg(
            F.array(
                *(
                    build_snapshot(shift_month(month, -lag))
                    for lag in range(training_months + 1)
                )
            ).alias("states")
        )
        .select("equipamento_id", F.inline("states"))
        .filter(F.col("past_orders") > 0)
    )


def train(snapshots: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on completed months from :func:`build_month_start_snapshots`.

    One pseudo-observation per class acts as a prior, avoiding overconfidence when there is little or no history.
    """
    schema = ", ".join([*(f"{feature} long" for feature in FEATURES), "failed boolean"])
    prior = create_small_dataframe(
        snapshots.sparkSession, [(0, 0, 1, False), (0, 0, 1, True)], schema
    )
    training_data = _with_features(snapshots.select(*prior.columns).unionByName(prior))
    regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5)
    regression.fit(
        training_data.withColumn("label", F.col("failed").cast("double"))
    ).save(model_dir)


def score(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``risk`` column with the saved model's failure probability for the coming month."""
    scored = LogisticRegressionModel.load(model_dir).transform(
        _with_features(snapshots)
    )
    return scored.select(
        *snapshots.columns, vector_to_array("probability")[1].alias("risk")
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )
