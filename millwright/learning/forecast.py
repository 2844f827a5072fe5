"""Forecast each sector's monthly cost as baseline * seasonality * growth.

The baseline is the sector's mean monthly cost over the last year. A sector has only one or two observations per
calendar month, which is too noisy to fit, so seasonality and growth come from one smooth curve fitted to plant-wide
monthly totals. Fewer orders and more variable costs shrink the curve more strongly toward a flat line. Old months and
outliers are smoothly down-weighted rather than dropped. Residuals that recur in the same calendar month, such as an
annual shutdown, are added to that month's seasonal effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millwright.functions.orders import opening_month, order_cost
from millwright.models.current import Orders, orders_by_equipment
from millwright.operators.lookup import lookup
from millwright.periods import shift_month

# Prior standard deviations of the coefficients: the annual trend, then the sine and cosine terms of the annual and
# semiannual harmonics.
PRIOR_STDDEVS = np.array([0.05, 0.1, 0.1, 0.025, 0.025])
# Relative noise in monthly cost from holidays and weather, independent of order volume.
MONTHLY_NOISE = 0.01
# The log residual and the age in years at which a month's weight is halved.
TYPICAL_VARIATION = 0.3
MEMORY_YEARS = 4.0
# A recurring peak is shrunk by half when its square is this multiple of the variance of its estimate.
PEAK_EVIDENCE = 18


class _ForecastCurve(NamedTuple):
    slopes: np.ndarray
    peaks: np.ndarray


def monthly_costs(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Aggregate cost by sector and month. ``variance`` is the sum of squared costs, assuming independent orders."""
    return (
        orders_by_equipment(
            orders, equipment, "setor", "data_abertura", "custo_pecas", "custo_mao_obra"
        )
        .groupBy("setor", opening_month().alias("ano_mes"))
        .agg(
            F.sum(order_cost()).alias("custo_total"),
            F.sum(order_cost() ** 2).alias("variance"),
        )
    )


def fit(costs: DataFrame, cut_off: date, months_ahead: int = 3) -> DataFrame:
    """Estimate ``baseline``, ``season`` and ``growth`` per sector and forecast month from costs before ``cut_off``."""
    month = F.col("ano_mes")
    history = costs.filter(month < F.lit(cut_off))
    plant_totals = history.groupBy(F.year(month) * 12 + F.month(month) - 1).agg(
        F.sum("custo_total").alias("cost"), F.sum("variance").alias("variance")
    )
    curve = _fit_curve(
        plant_totals.filter(
            (F.col("cost") > 0) & (F.col("variance") < float("inf"))
        ).collect(),
        cut_off,
    )

    past_months = [shift_month(cut_off, offset) for offset in range(-12, 0)]
    forecast_months = [shift_month(cut_off, offset) for offset in range(months_ahead)]
    past_seasonality, past_growth = _compute_season_and_growth(
        curve, _to_month_indices(past_months)
    )
    seasonality, growth = _compute_season_and_growth(
        curve, _to_month_indices(forecast_months)
    )
    factors = F.arrays_zip(
        F.lit(forecast_months).alias("ano_mes"),
        F.lit((seasonality / past_seasonality.mean()).tolist()).alias("season"),
        F.lit(
            (growth / np.average(past_growth, weights=past_seasonality)).tolist()
        ).alias("growth"),
    )
    baseline = F.zeroifnull(
        F.sum(F.when(month >= F.lit(past_months[0]), F.col("custo_total")))
    ) / len(past_months)
    return (
        history.groupBy("setor")
        .agg(baseline.alias("baseline"))
        .select("*", F.inline(factors))
    )


def _fit_curve(plant_totals: Sequence[Row], cut_off: date) -> _ForecastCurve:
    """Fit a robust ridge regression of log daily cost on :func:`_build_design_matrix`, with one row per month."""
    if not plant_totals:
        return _ForecastCurve(np.zeros_like(PRIOR_STDDEVS), np.zeros(12))
    months, cost, variance = map(np.array, zip(*sorted(plant_totals)))
    age_years = (_to_month_indices([cut_off]) - months) / 12
    precision = (
        1
        / (variance / cost / cost + MONTHLY_NOISE**2)
        / (1 + (age_years / MEMORY_YEARS) ** 4)
    )
    design_matrix = _build_design_matrix(months)
    log_costs = np.log(cost / _days(months))
    sort_order = np.argsort(log_costs)
    residuals = (
        log_costs
        - log_costs[sort_order][
            np.searchsorted(precision[sort_order].cumsum(), precision.sum() / 2)
        ]
    )
    for _ in range(20):
        weights = precision / (1 + (residuals / TYPICAL_VARIATION) ** 4)
        centred = design_matrix - np.average(design_matrix, axis=0, weights=weights)
        weighted = centred.T * weights
        coefs = np.linalg.solve(
            weighted @ centred + np.diag(PRIOR_STDDEVS**-2), weighted @ log_costs
        )
        residuals = log_costs - centred @ coefs - np.average(log_costs, weights=weights)
    month_masks = (months % 12 == month for month in range(12))
    return _ForecastCurve(
        coefs,
        np.array(
            [
                _estimate_recurring_residual(residuals[mask], precision[mask])
                for mask in month_masks
            ]
        ),
    )


def _estimate_recurring_residual(residuals: np.ndarray, precision: np.ndarray) -> float:
    """Estimate a calendar month's recurring residual, shrinking noisy estimates toward zero.

    The median is zero-padded so that a residual must be reached in most years, and in at least two.
    """
    median_residual = np.median([*residuals, *[0] * (1 + len(residuals) % 2)])
    return median_residual**3 / (
        median_residual**2 + PEAK_EVIDENCE / (precision.sum() or 1)
    )


def _compute_season_and_growth(
    curve: _ForecastCurve, months: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return unnormalized seasonal and growth factors. The seasonal factor accounts for month length."""
    effects = _build_design_matrix(months) * curve.slopes
    return _days(months) * np.exp(
        effects[:, 1:].sum(axis=1) + curve.peaks[months % 12]
    ), np.exp(effects[:, 0])


def _to_month_indices(months: Sequence[date]) -> np.ndarray:
    """Convert dates to the number of months since January of year 0."""
    return np.array([month.year * 12 + month.month - 1 for month in months])


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    years = months / 12 - 2000
    fourier_terms = [
        trig_fn(2 * np.pi * frequency * years)
        for frequency in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([years, *fourier_terms])


def _days(months: np.ndarray) -> np.ndarray:
    month_starts = np.datetime64("0000-01") + months
    return ((month_starts + 1).astype("datetime64[D]") - month_starts).astype(int)


def compare_forecast_to_actuals(parameters: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the forecast from fitted parameters and return it with the baseline and actual cost."""
    forecast = F.greatest(
        F.col("baseline") * F.col("season") * F.col("growth"), F.lit(0.0)
    )
    return lookup(parameters, costs, ["setor", "ano_mes"], match_nulls=True).select(
        "setor",
        "ano_mes",
        F.zeroifnull("custo_total").alias("custo_total"),
        "baseline",
        forecast.alias("forecast"),
    )
