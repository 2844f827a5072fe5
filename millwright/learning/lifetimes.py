"""Fit a Weibull distribution to the time between failures.

A shape above 1 indicates wear-out, so scheduled maintenance helps. A shape below 1 indicates that equipment tends to
fail again soon after a repair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_FAILURES = 30


def fit_weibull_distributions(
    interval_counts: DataFrame, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Estimate ``shape`` and ``scale_days`` for each equipment type by maximum likelihood.

    The input comes from ``count_survival_intervals`` and has one row per type and duration in days, so each fit runs
    on a small histogram. Types with too few failures or only one distinct time to failure are omitted.
    """

    def fit_group(histogram: pa.Table) -> pa.Table:
        days, failures, censored = (
            histogram[name].to_numpy()
            for name in ("spell_days", "failures", "censored")
        )
        log_days = np.log(days / days.max())
        # The log-likelihood gradient with respect to shape changes sign exactly once, so bisection finds the maximum.
        low, high = 1e-6, 1e12
        while high / low > 1 + 1e-12:
            shape = np.sqrt(low * high)
            exposure = (failures + censored) * np.exp(shape * log_days)
            gradient = (
                1 / shape
                + np.average(log_days, weights=failures)
                - np.average(log_days, weights=exposure)
            )
            low, high = (shape, high) if gradient > 0 else (low, shape)
        scale = days.max() * (exposure.sum() / failures.sum()) ** (1 / shape)
        result = {
            "failures": failures.sum(),
            "censored": censored.sum(),
            "shape": shape,
            "scale_days": scale,
        }
        return pa.table(
            {
                "nome_equipamento": histogram["nome_equipamento"][:1],
                **{k: [v] for k, v in result.items()},
            }
        )

    by_type = Window.partitionBy("nome_equipamento")
    can_fit = (F.sum("failures").over(by_type) >= min_failures) & (
        F.count_if(F.col("failures") > 0).over(by_type) > 1
    )
    return (
        interval_counts.withColumn("fittable", can_fit)
        .filter("fittable")
        .groupBy("nome_equipamento")
        .applyInArrow(
            fit_group,
            "nome_equipamento string, failures long, censored long, shape double, scale_days double",
        )
    )
