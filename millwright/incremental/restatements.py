"""Compute how incoming records would restate previously published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.amounts import ExactAmounts
from millwright.functions.flags import any_of
from millwright.functions.orders import opening_month
from millwright.models.current import current_orders, with_equipment
from millwright.models.marts import COST_INPUTS
from millwright.operators.union import union_all

# Maps each summed mart column to its source cost columns.
_COST_SOURCE_COLUMNS = {
    "custo_pecas_total": ("custo_pecas",),
    "custo_mao_obra_total": ("custo_mao_obra",),
    "custo_total": ("custo_pecas", "custo_mao_obra"),
}


def compute_cost_changes(
    orders_df: DataFrame,
    equipment_df: DataFrame,
    new_orders_df: DataFrame,
    new_equipment_df: DataFrame,
) -> DataFrame:
    """Return the cost mart rows that the new records would change, with the delta for each measure.

    Costs are summed in whole cents, so unchanged amounts cancel exactly. A measure going to or from null counts as
    changed even if its other value is 0. Null measures are treated as 0 when computing the delta.
    """
    all_orders_df = union_all([orders_df, new_orders_df])
    exact = ExactAmounts.wide_enough_for(all_orders_df, "custo_pecas", "custo_mao_obra")
    inputs_by_side = {
        "now": (orders_df, equipment_df),
        "then": (all_orders_df, union_all([equipment_df, new_equipment_df])),
    }
    costs_df = union_all(
        with_equipment(
            current_orders(staged_df, *COST_INPUTS), assets_df, "setor"
        ).withColumn("side", F.lit(side))
        for side, (staged_df, assets_df) in inputs_by_side.items()
    ).withColumns(
        {
            name: exact.of(*cost_columns)
            for name, cost_columns in _COST_SOURCE_COLUMNS.items()
        }
    )

    agg_exprs = []
    sign = F.when(F.col("side") == "now", -1).otherwise(1)
    for side in inputs_by_side:
        side_costs = {
            name: F.when(F.col("side") == side, F.col(name))
            for name in _COST_SOURCE_COLUMNS
        }
        agg_exprs += [
            exact.total(value).alias(f"{name}_{side}")
            for name, value in side_costs.items()
        ]
        agg_exprs.append(F.count(side_costs["custo_total"]).alias(f"costed_{side}"))
    totals_df = costs_df.groupBy(
        "setor", opening_month().alias("ano_mes"), "tipo_manutencao"
    ).agg(
        F.sum(sign).alias("total_os_change"),
        *agg_exprs,
        *(exact.total(F.col(name), sign).alias(name) for name in _COST_SOURCE_COLUMNS),
    )

    avg_before, avg_after = (
        F.try_divide(exact.to_double(F.col(f"custo_total_{side}")), f"costed_{side}")
        for side in inputs_by_side
    )
    sums_differ = (
        ~F.col(f"{name}_now").eqNullSafe(F.col(f"{name}_then"))
        for name in _COST_SOURCE_COLUMNS
    )
    return totals_df.filter(
        any_of(
            [
                F.col("total_os_change") != 0,
                *sums_differ,
                ~avg_before.eqNullSafe(avg_after),
            ]
        )
    ).select(
        *totals_df.columns[:4],
        *(
            F.zeroifnull(exact.to_double(F.col(name))).alias(f"{name}_change")
            for name in _COST_SOURCE_COLUMNS
        ),
        (F.zeroifnull(avg_after) - F.zeroifnull(avg_before)).alias(
            "custo_medio_por_os_change"
        ),
    )
