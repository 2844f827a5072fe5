"""Estimate each technician's effect on repair time, controlling for equipment and maintenance type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import repair_hours
from millwright.models.current import Orders, current_orders
from millwright.operators.lookup import lookup, with_group_totals
from millwright.sources.scratch import materialize, temporary_results

MAX_ITERATIONS = 500


def estimate_technician_time_factors(
    orders: Orders, penalty: float = 10.0
) -> DataFrame:
    """Estimate each technician's repair time multiplier relative to peers on the same assets; below 1 is faster.

    Log hours are mean-centered by maintenance type and decomposed into an asset effect and a technician effect.
    The ridge ``penalty`` shrinks the effects of assets and technicians with few orders toward the average.
    """
    repairs = (
        current_orders(
            orders,
            "equipamento_id",
            "tecnico_id",
            "tipo_manutencao",
            "horas_parada",
            "status",
        )
        .filter(repair_hours() > 0)
        .dropna(subset=["equipamento_id", "tecnico_id"])
        .select(
            "equipamento_id",
            "tecnico_id",
            "tipo_manutencao",
            F.ln("horas_parada").alias("log_hours"),
        )
        .filter(F.col("log_hours") < float("inf"))
    )
    with temporary_results(repairs.sparkSession) as persist:
        with_type_mean = with_group_totals(
            repairs, ["tipo_manutencao"], usual=F.avg("log_hours")
        )
        centered = with_type_mean.withColumn(
            "excess", F.col("log_hours") - F.col("usual")
        )
        effects = persist(
            fit_crossed_effects(
                centered, "tecnico_id", "equipamento_id", "excess", penalty
            ),
            "time-factors",
        )
    return effects.select(
        "tecnico_id",
        F.col("rows").alias("total_os"),
        F.exp("effect").alias("time_factor"),
    )


def fit_crossed_effects(
    df: DataFrame,
    factor: str,
    control: str,
    target: str,
    penalty: float,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate the effect of each ``factor`` level by ridge regression on ``target = factor effect + control effect``.

    There is one coefficient per ID, far too many to hold in a single process. The control effects are therefore
    eliminated from the normal equations, and the reduced system is solved by preconditioned conjugate gradients with
    each vector stored as a column. An iteration costs two joins against the distinct ID pairs, not the input rows.

    The inverse of the reduced matrix has no negative entries, so the error in each effect is bounded by the largest
    ratio of absolute residual to row sum. Iteration stops when that bound is within ``tolerance``.
    """
    cells = materialize(
        df.groupBy(factor, control).agg(
            F.count("*").alias("n"), F.sum(target).alias("y")
        ),
        "cells",
    )
    controls = cells.groupBy(control).agg(
        (F.sum("n") + penalty).alias("weight"), F.sum("y").alias("control_y")
    )
    cells = materialize(
        lookup(cells, controls, [control]).withColumn(
            "share", F.col("n") / F.col("weight")
        ),
        "cells",
    )

    n = F.col("n")
    share = F.col("share")
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    equations = cells.groupBy(factor).agg(
        F.sum(n).alias("rows"),
        (F.sum(n * (1 - share)) + penalty).alias("diagonal"),
        ((F.sum(share) + 1) * penalty).alias("row_sum"),
        F.sum(F.col("y") - share * F.col("control_y")).alias("residual"),
    )
    state = materialize(
        equations.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)}),
        "effects",
    )
    prev_norm_sq = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm_sq, error_bound = state.agg(
            F.sum(residual**2 / diagonal), F.max(F.abs(residual) / F.col("row_sum"))
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state.select(factor, "rows", "effect")
        with_direction = state.withColumn(
            "direction",
            residual / diagonal + F.col("direction") * (norm_sq / prev_norm_sq),
        )
        product = (F.col("rows") + penalty) * F.col("direction") - F.col("absorbed")
        step_state = with_direction.join(
            _compute_control_adjustment(cells, with_direction, factor, control), factor
        )
        step_state = materialize(
            step_state.select(*state.columns, product.alias("product")), "effects"
        )
        step_size = (
            norm_sq
            / step_state.agg(F.sum(F.col("direction") * F.col("product"))).first()[0]
        )
        updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "residual": residual - step_size * F.col("product"),
        }
        state = step_state.withColumns(updates).drop("product")
        prev_norm_sq = norm_sq
    raise ArithmeticError(
        f"the effects of {factor} did not settle within {MAX_ITERATIONS} iterations"
    )


def _compute_control_adjustment(
    cells: DataFrame, state: DataFrame, factor: str, control: str
) -> DataFrame:
    """Compute how much of a change in the factor effects along ``direction`` is absorbed by the control effects."""
    cell_directions = lookup(
        cells, state.select(factor, "direction"), [factor], "inner"
    )
    responses = cell_directions.groupBy(control).agg(
        F.sum(F.col("share") * F.col("direction")).alias("response")
    )
    cell_responses = lookup(cells, responses, [control], "inner")
    return cell_responses.groupBy(factor).agg(
        F.sum(F.col("n") * F.col("response")).alias("absorbed")
    )
