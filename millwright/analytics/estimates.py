"""Approximate metrics from fixed-size sketches, used where exact results would need another shuffle of all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.orders import opening_month
from millwright.models.current import Orders, orders_by_equipment

AMOUNT_COLUMNS = ("horas_parada", "custo_pecas", "custo_mao_obra")

# 2^14 HyperLogLog registers take about 8 KB and have a standard error under 1 percent.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def build_monthly_activity_sketches(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Return the order count and mergeable HyperLogLog sketches of asset and technician ids per sector and month."""
    enriched_orders = orders_by_equipment(
        orders, equipment, "setor", "tecnico_id", "data_abertura"
    )
    return (
        enriched_orders.dropna(subset=["data_abertura"])
        .groupBy("setor", opening_month().alias("ano_mes"))
        .agg(
            F.count("*").alias("total_os"),
            F.hll_sketch_agg("equipamento_id", HLL_LOG_REGISTERS).alias(
                "equipment_sketch"
            ),
            F.hll_sketch_agg("tecnico_id", HLL_LOG_REGISTERS).alias(
                "technician_sketch"
            ),
        )
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct assets and technicians by month and by year from :func:`build_monthly_activity_sketches`."""
    periods = F.create_map(
        F.lit("month"), F.col("ano_mes"), F.lit("year"), F.trunc("ano_mes", "year")
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "setor", "period_start")
        .agg(
            F.sum("total_os").alias("total_os"),
            F.hll_sketch_estimate(F.hll_union_agg("equipment_sketch")).alias(
                "equipment"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("technician_sketch")).alias(
                "technicians"
            ),
        )
    )


def estimate_amount_quantiles(orders: Orders, equipment: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of downtime, parts cost and labour cost per equipment type."""
    enriched_orders = orders_by_equipment(
        orders, equipment, "nome_equipamento", *AMOUNT_COLUMNS
    )
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for measure in AMOUNT_COLUMNS
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        enriched_orders.groupBy("nome_equipamento")
        .agg(F.array(*summaries).alias("summaries"))
        .select("nome_equipamento", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("nome_equipamento", "measure", "value_count", *quantiles)
    )
