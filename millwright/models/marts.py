"""Aggregations for the marts. Each expects current orders, deduplicated by id.

Only mean time to repair and the finished order count filter on status. All other measures
include open and cancelled orders.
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

ASSET_LABELS = ("tag_ativo", "nome_equipamento", "setor", "criticidade")

# Order columns required by each aggregation.
DOWNTIME_INPUTS = ("equipamento_id", "tipo_manutencao", "horas_parada", "status")
COST_INPUTS = (
    "equipamento_id",
    "tipo_manutencao",
    "data_abertura",
    "custo_pecas",
    "custo_mao_obra",
)
TECHNICIAN_INPUTS = ("tecnico_id", "horas_parada", "custo_mao_obra", "status")
MART_INPUTS = tuple(dict.fromkeys(DOWNTIME_INPUTS + COST_INPUTS + TECHNICIAN_INPUTS))


def asset_downtime(orders: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate order and failure counts, downtime, MTTR and recurrence rate by asset and ``attributes``."""
    failure_count = F.count_if(is_corrective())
    return orders.groupBy("equipamento_id", *attributes).agg(
        F.count("*").alias("total_os"),
        failure_count.alias("total_os_corretivas"),
        F.sum("horas_parada").alias("horas_parada_total"),
        F.avg(repair_hours()).alias("mttr"),
        F.try_divide(failure_count, F.count("*")).alias("taxa_recorrencia"),
    )


def downtime_mart(downtime_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Join asset labels onto the output of :func:`asset_downtime`. Both inputs have one row per asset."""
    measures = [column for column in downtime_df.columns if column != "equipamento_id"]
    return downtime_df.join(assets_df, "equipamento_id", "left").select(
        "equipamento_id", *ASSET_LABELS, *measures
    )


def sort_by_downtime_desc(mart_df: DataFrame) -> DataFrame:
    """Sort the downtime mart by total downtime, descending. Stored tables do not preserve row order."""
    return mart_df.orderBy(
        F.desc_nulls_last("horas_parada_total"), F.asc_nulls_last("equipamento_id")
    )


def cost_mart(orders: DataFrame) -> DataFrame:
    """Aggregate costs by sector, opening month and maintenance type. ``orders`` must include ``setor``.

    Orders with a null parts or labour cost are excluded from ``custo_total``, so it can differ from the sum of
    the parts and labour totals.
    """
    return orders.groupBy(
        "setor", opening_month().alias("ano_mes"), "tipo_manutencao"
    ).agg(
        F.count("*").alias("total_os"),
        F.sum("custo_pecas").alias("custo_pecas_total"),
        F.sum("custo_mao_obra").alias("custo_mao_obra_total"),
        F.sum(order_cost()).alias("custo_total"),
        F.avg(order_cost()).alias("custo_medio_por_os"),
    )


def technician_performance(orders: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate finished order count, labour cost and mean service time by technician and ``attributes``."""
    return orders.groupBy("tecnico_id", *attributes).agg(
        F.count_if(is_finished()).alias("total_os_concluidas"),
        F.sum("custo_mao_obra").alias("custo_mao_obra_total"),
        F.avg("custo_mao_obra").alias("custo_mao_obra_medio"),
        F.avg("horas_parada").alias("tempo_medio_atendimento"),
    )
