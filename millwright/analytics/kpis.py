"""The eleven core KPIs for cost, downtime and technician performance.

KPIs are computed from orders rather than marts, because averaging a mart's averages would weight months or
technicians equally regardless of order volume. Orders are attributed to the month in which they were opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import (
    is_corrective,
    is_finished,
    opening_month,
    order_cost,
    repair_hours,
)
from millwright.models.current import (
    Orders,
    current_equipment,
    current_orders,
    orders_by_equipment,
    orders_by_technician,
)
from millwright.operators.latest import top_n_per_key
from millwright.schema import labels

STATUS_COLUMNS = {
    labels.FINISHED: "finalizada",
    labels.IN_PROGRESS: "em_andamento",
    labels.AWAITING_SPARES: "aguardando_pecas",
    labels.CANCELLED: "cancelada",
}


def compute_monthly_sector_cost(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Return ``custo_total`` for each ``setor`` and ``ano_mes`` with at least one order."""
    return (
        orders_by_equipment(
            orders, equipment, "setor", "data_abertura", "custo_pecas", "custo_mao_obra"
        )
        .groupBy("setor", opening_month().alias("ano_mes"))
        .agg(F.sum(order_cost()).alias("custo_total"))
    )


def sector_cost(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Return monthly and yearly cost per sector. ``grain`` distinguishes yearly totals from rows for undated orders."""
    monthly = compute_monthly_sector_cost(orders, equipment).withColumns(
        {"ano": F.year("ano_mes"), "mes": F.month("ano_mes")}
    )
    grain = F.when(F.grouping("mes") == 1, "year").otherwise("month")
    return (
        monthly.groupingSets(
            [["setor", "ano", "mes"], ["setor", "ano"]], "setor", "ano", "mes"
        )
        .agg(grain.alias("grain"), F.sum("custo_total").alias("custo_total"))
        .select("grain", "setor", "ano", "mes", "custo_total")
    )


def mean_order_cost_by_sector(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Return the mean order cost per sector, over the ``costed_os`` orders with non-null parts and labour costs."""
    return (
        orders_by_equipment(orders, equipment, "setor", "custo_pecas", "custo_mao_obra")
        .groupBy("setor")
        .agg(
            F.count("*").alias("total_os"),
            F.count(order_cost()).alias("costed_os"),
            F.avg(order_cost()).alias("custo_medio_por_os"),
        )
    )


def maintenance_type_share(orders: Orders) -> DataFrame:
    """Return the order count and percentage of all orders per maintenance type."""
    counts = (
        current_orders(orders, "tipo_manutencao")
        .groupBy("tipo_manutencao")
        .agg(F.count("*").alias("total_os"))
    )
    total_orders = counts.select(F.sum("total_os")).scalar()
    return counts.withColumn("percentual", 100.0 * F.col("total_os") / total_orders)


def monthly_status_counts(orders: Orders) -> DataFrame:
    """Count orders by month and status. ``outros`` counts null or unrecognized statuses."""
    status = F.col("status")
    return (
        current_orders(orders, "data_abertura", "status")
        .groupBy(opening_month().alias("ano_mes"))
        .agg(
            *(
                F.count_if(status == label).alias(column)
                for label, column in STATUS_COLUMNS.items()
            ),
            F.count_if(status.isNull() | ~status.isin(*STATUS_COLUMNS)).alias("outros"),
            F.count("*").alias("total_os"),
        )
    )


def equipment_mttr(orders: Orders) -> DataFrame:
    """Return each asset's mean downtime (MTTR) over all orders and, as in the downtime mart, over completed orders."""
    return (
        current_orders(orders, "equipamento_id", "horas_parada", "status")
        .groupBy("equipamento_id")
        .agg(
            F.avg("horas_parada").alias("mttr_todas"),
            F.avg(repair_hours()).alias("mttr_finalizadas"),
        )
    )


def downtime_rollup(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Roll up downtime to asset, sector and plant level. ``grain`` distinguishes subtotals from null keys."""
    asset_downtime = (
        current_orders(orders, "equipamento_id", "horas_parada")
        .groupBy("equipamento_id")
        .agg(F.sum("horas_parada").alias("hours"))
        .join(current_equipment(equipment, "setor"), "equipamento_id", "left")
    )
    grain = (
        F.when(F.grouping("setor") == 1, "total")
        .when(F.grouping("equipamento_id") == 1, "sector")
        .otherwise("equipment")
    )
    return (
        asset_downtime.rollup("setor", "equipamento_id")
        .agg(grain.alias("grain"), F.sum("hours").alias("horas_parada_total"))
        .select("grain", "setor", "equipamento_id", "horas_parada_total")
    )


def monthly_failures(orders: Orders) -> DataFrame:
    """Count corrective orders for each asset and month with at least one order of any type."""
    return (
        current_orders(orders, "equipamento_id", "tipo_manutencao", "data_abertura")
        .groupBy("equipamento_id", opening_month().alias("ano_mes"))
        .agg(F.count_if(is_corrective()).alias("total_os_corretivas"))
    )


def slowest_critical_repairs(
    orders: Orders, equipment: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` assets by mean time to repair (MTTR) in the highest criticality class.

    MTTR is rounded to eight decimals for ranking, so floating-point error from summation order cannot break ties.
    """
    attributes = ("tag_ativo", "nome_equipamento", "setor")
    critical_assets = current_equipment(equipment, *attributes, "criticidade").filter(
        F.col("criticidade") == labels.MOST_CRITICAL
    )
    asset_mttr = (
        current_orders(orders, "equipamento_id", "horas_parada", "status")
        .filter(repair_hours().isNotNull())
        .groupBy("equipamento_id")
        .agg(F.avg("horas_parada").alias("mttr"))
    )
    order_by = [F.round("mttr", 8).desc(), F.col("equipamento_id")]
    top_assets = top_n_per_key(
        asset_mttr.join(critical_assets, "equipamento_id"),
        ["criticidade"],
        order_by,
        count,
    )
    return top_assets.select("place", "equipamento_id", *attributes, "mttr")


def monthly_completions(orders: Orders) -> DataFrame:
    """Count completed orders for each technician and month with at least one order."""
    return (
        current_orders(orders, "tecnico_id", "data_abertura", "status")
        .groupBy("tecnico_id", opening_month().alias("ano_mes"))
        .agg(F.count_if(is_finished()).alias("total_os_concluidas"))
    )


def labour_cost_by_specialty(orders: Orders, technicians: DataFrame) -> DataFrame:
    """Return the mean labour cost per order by technician specialty."""
    return _mean_by_technician_attribute(
        orders, technicians, "especialidade", "custo_mao_obra", "custo_mao_obra_medio"
    )


def service_time_by_seniority(orders: Orders, technicians: DataFrame) -> DataFrame:
    """Return the mean downtime per order by technician seniority level."""
    return _mean_by_technician_attribute(
        orders,
        technicians,
        "nivel_experiencia",
        "horas_parada",
        "tempo_medio_atendimento",
    )


def _mean_by_technician_attribute(
    orders: Orders,
    technicians: DataFrame,
    group_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    enriched_orders = orders_by_technician(orders, technicians, group_col, value_col)
    return enriched_orders.groupBy(group_col).agg(
        F.count("*").alias("total_os"), F.avg(value_col).alias(output_col)
    )
