"""Reconcile mart totals against the orders to detect rows dropped or duplicated by joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import is_corrective, is_finished, order_cost
from millwright.models.catalog import COST_MART, DOWNTIME_MART, TECHNICIAN_MART
from millwright.models.current import current_orders
from millwright.operators.union import union_all
from millwright.schema.tables import ORDERS
from millwright.sources.tables import Tables

# Floating-point sums depend on summation order, so allow half a cent plus a billionth of the total.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9


def _control_totals() -> dict[str, dict[str, Column]]:
    """Map each mart's additive measures to the order aggregates that their sums must match."""
    return {
        DOWNTIME_MART.name: {
            "total_os": F.count("*"),
            "total_os_corretivas": F.count_if(is_corrective()),
            "horas_parada_total": F.sum("horas_parada"),
        },
        COST_MART.name: {
            "total_os": F.count("*"),
            "custo_pecas_total": F.sum("custo_pecas"),
            "custo_mao_obra_total": F.sum("custo_mao_obra"),
            "custo_total": F.sum(order_cost()),
        },
        TECHNICIAN_MART.name: {
            "total_os_concluidas": F.count_if(is_finished()),
            "custo_mao_obra_total": F.sum("custo_mao_obra"),
        },
    }


def reconcile_marts(current_orders: DataFrame, marts: Tables) -> DataFrame:
    """Compare the sum of each additive mart measure with its control total from the orders before any join."""
    order_totals, mart_total_dfs = [], []
    for mart, totals in _control_totals().items():
        order_totals += [
            _measure_struct(mart, measure, total, "orders_value")
            for measure, total in totals.items()
        ]
        mart_totals = [
            _measure_struct(mart, measure, F.sum(measure), "mart_value")
            for measure in totals
        ]
        mart_total_dfs.append(_aggregate_measures(marts[mart], mart_totals))
    difference = F.abs(F.col("mart_value") - F.col("orders_value"))
    return (
        union_all([*mart_total_dfs, _aggregate_measures(current_orders, order_totals)])
        .groupBy("mart", "measure")
        .agg(
            F.max("mart_value").alias("mart_value"),
            F.max("orders_value").alias("orders_value"),
        )
        .withColumn(
            "balanced",
            difference
            <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs("orders_value"),
        )
    )


def count_differences(tables: Tables) -> dict[tuple[str, str], int]:
    """Return the absolute difference between each mart's order count and the count expected from staging."""
    count_columns = {
        DOWNTIME_MART.name: "total_os",
        COST_MART.name: "total_os",
        TECHNICIAN_MART.name: "total_os_concluidas",
    }
    count_exprs = [
        _control_totals()[mart][column] for mart, column in count_columns.items()
    ]
    expected_counts = (
        current_orders(tables[ORDERS.name], "status").agg(*count_exprs).first()
    )
    return {
        (mart, column): abs(
            (tables[mart].agg(F.sum(column)).first()[0] or 0) - expected
        )
        for (mart, column), expected in zip(
            count_columns.items(), expected_counts, strict=True
        )
    }


def _measure_struct(
    mart: str, measure: str, total: Column, value_column: str
) -> Column:
    value = F.zeroifnull(total).cast("double")
    return F.struct(
        F.lit(mart).alias("mart"),
        F.lit(measure).alias("measure"),
        value.alias(value_column),
    )


def _aggregate_measures(df: DataFrame, measure_structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*measure_structs).alias("entries")).select(
        F.inline("entries")
    )
