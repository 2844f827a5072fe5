"""Maintenance cost reports: per-asset costs, sector trends, a cost cube and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.analytics.kpis import compute_monthly_sector_cost
from millwright.functions.amounts import ExactAmounts
from millwright.functions.orders import is_corrective, order_cost
from millwright.models.current import (
    Orders,
    all_versions,
    current_equipment,
    current_orders,
    with_equipment,
)
from millwright.models.history import installations
from millwright.models.marts import COST_INPUTS
from millwright.operators.asof import asof_join
from millwright.operators.calendar import fill_calendar
from millwright.operators.lookup import lookup, materialize_lookup, with_group_totals
from millwright.operators.quantiles import nearest_rank_quantile, value_positions
from millwright.periods import REPORTING_PERIOD, Period, shift_month
from millwright.sources.scratch import materialize


def compute_asset_costs(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Return each asset's total cost, corrective maintenance cost and share of its sector's cost."""
    asset_costs = (
        current_orders(orders, *COST_INPUTS)
        .groupBy("equipamento_id")
        .agg(
            F.count("*").alias("total_os"),
            F.sum(order_cost()).alias("custo_total"),
            F.sum(F.when(is_corrective(), order_cost())).alias("custo_corretivas"),
        )
        .join(
            current_equipment(equipment, "tag_ativo", "setor"), "equipamento_id", "left"
        )
        .select(
            "equipamento_id",
            "tag_ativo",
            "setor",
            "total_os",
            "custo_total",
            "custo_corretivas",
        )
    )
    with_totals = with_group_totals(
        asset_costs, ["setor"], sector_cost=F.sum("custo_total")
    )
    return with_totals.select(
        *asset_costs.columns,
        F.try_divide("custo_total", "sector_cost").alias("sector_share"),
    )


def compute_cost_trend(
    orders: Orders, equipment: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return sector cost for every month in the period, with prior-month, prior-year and year-to-date values."""
    extended_period = Period(shift_month(period.first_day, -12), period.last_day)
    series = fill_calendar(
        compute_monthly_sector_cost(orders, equipment),
        ["setor"],
        "ano_mes",
        extended_period.months(),
    )
    sector_window = Window.partitionBy("setor").orderBy("ano_mes")
    ytd_window = Window.partitionBy("setor", F.year("ano_mes")).orderBy("ano_mes")
    return series.withColumns(
        {
            "previous_month": F.lag("custo_total", 1).over(sector_window),
            "previous_year": F.lag("custo_total", 12).over(sector_window),
            "year_to_date": F.sum("custo_total").over(ytd_window),
        }
    ).filter(F.array_contains(period.months(), F.col("ano_mes")))


def build_cost_cube(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Build a cube of order count, asset count, cost and downtime by sector, criticality, maintenance type and year.

    ``omitted`` is a bitmask of the rolled-up dimensions: sector (8), criticality (4), type (2) and year (1).

    An asset has one sector and one criticality, so asset counts are additive across those dimensions. Only type
    and year are expanded per asset; sector and criticality are expanded on the much smaller aggregate. This
    gives exact distinct asset counts without replicating every order sixteen times.
    """
    sum_exprs = [
        F.sum(measure).alias(measure)
        for measure in ("total_os", "custo_total", "horas_parada_total")
    ]
    by_asset = (
        current_orders(orders, *COST_INPUTS, "horas_parada")
        .groupBy(
            "equipamento_id", "tipo_manutencao", F.year("data_abertura").alias("ano")
        )
        .agg(
            F.count("*").alias("total_os"),
            F.sum(order_cost()).alias("custo_total"),
            F.sum("horas_parada").alias("horas_parada_total"),
        )
        .join(
            current_equipment(equipment, "setor", "criticidade"),
            "equipamento_id",
            "left",
        )
    )
    dimensions = ["omitted", "setor", "criticidade", "tipo_manutencao", "ano"]
    partial_cube = (
        _expand_grouping_sets(
            by_asset.withColumn("omitted", F.lit(0)), tipo_manutencao=2, ano=1
        )
        .groupBy("equipamento_id", *dimensions)
        .agg(*sum_exprs)
        .groupBy(*dimensions)
        .agg(F.count("equipamento_id").alias("equipment"), *sum_exprs)
    )
    return (
        _expand_grouping_sets(partial_cube, setor=8, criticidade=4)
        .groupBy(*dimensions)
        .agg(F.sum("equipment").alias("equipment"), *sum_exprs)
        .select(
            *dimensions, "total_os", "equipment", "custo_total", "horas_parada_total"
        )
    )


def _expand_grouping_sets(df: DataFrame, **dimension_bits: int) -> DataFrame:
    """Replicate each row per grouping set, nulling rolled-up dimensions. Unlike ``cube``, preserves partitioning."""
    for dimension, bit in dimension_bits.items():
        df = df.withColumn("_bit", F.explode(F.lit([0, bit]))).withColumns(
            {
                dimension: F.when(F.col("_bit") == 0, F.col(dimension)),
                "omitted": F.col("omitted") + F.col("_bit"),
            }
        )
    return df.drop("_bit")


def find_cost_outliers(
    orders: Orders, equipment: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return orders whose cost exceeds their group's upper fence, ``Q3 + iqr_multiplier * IQR``.

    Orders are grouped by equipment type and maintenance type. Quartiles are exact and computed in cents.
    """
    group_keys = ["nome_equipamento", "tipo_manutencao"]
    exact = ExactAmounts.wide_enough_for(
        all_versions(orders), "custo_pecas", "custo_mao_obra"
    )
    cost = exact.of("custo_pecas", "custo_mao_obra")
    costed_orders = current_orders(orders, "id", *COST_INPUTS).filter(
        order_cost().isNotNull()
    )
    order_costs = materialize(
        with_equipment(costed_orders, equipment, "nome_equipamento").select(
            "id", *group_keys, cost.alias("custo_total")
        ),
        "order-costs",
    )
    upper_fences = (
        value_positions(order_costs, group_keys, F.col("custo_total"))
        .groupBy(*group_keys)
        .agg(
            nearest_rank_quantile(0.25).alias("q1"),
            nearest_rank_quantile(0.75).alias("q3"),
        )
        .withColumn(
            "fence",
            exact.combination(
                (1 + iqr_multiplier, F.col("q3")), (-iqr_multiplier, F.col("q1"))
            ),
        )
    )
    return (
        lookup(
            order_costs,
            materialize_lookup(upper_fences),
            group_keys,
            "inner",
            match_nulls=True,
        )
        .filter(F.col("custo_total") > F.col("fence"))
        .select(
            "id",
            *group_keys,
            *(
                exact.to_double(F.col(c)).alias(c)
                for c in ("custo_total", "q1", "q3", "fence")
            ),
        )
    )


def compute_cost_by_historical_sector(
    orders: Orders, equipment: DataFrame
) -> DataFrame:
    """Aggregate cost by the asset's sector as of the order's opening date and by its current sector.

    The cost mart attributes an asset's full history to its current sector; rows where the sectors differ show how
    much cost is reattributed. Both sides are reduced to one row per asset and day before the as-of join.
    """
    daily_costs = (
        current_orders(orders, *COST_INPUTS)
        .groupBy("equipamento_id", "data_abertura")
        .agg(F.count("*").alias("orders"), F.sum(order_cost()).alias("cost"))
    )
    sector_history = installations(equipment, "setor").withColumnRenamed(
        "setor", "setor_na_abertura"
    )
    joined = asof_join(
        daily_costs,
        sector_history,
        ["equipamento_id"],
        "data_abertura",
        "data_instalacao",
        bounded=True,
    )
    return (
        joined.join(current_equipment(equipment, "setor"), "equipamento_id", "left")
        .groupBy("setor_na_abertura", F.col("setor").alias("setor_atual"))
        .agg(F.sum("orders").alias("total_os"), F.sum("cost").alias("custo_total"))
    )
