"""Downtime reports: availability, maintenance episodes and asset rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.amounts import ExactAmounts
from millwright.functions.orders import has_valid_interval, opening_month
from millwright.models.current import (
    Orders,
    all_versions,
    current_equipment,
    current_orders,
    with_equipment,
)
from millwright.operators.intervals import with_chain_start
from millwright.operators.latest import top_n_per_key
from millwright.operators.running import Ordering, total_before
from millwright.operators.union import union_all
from millwright.periods import REPORTING_PERIOD, Period


def compute_monthly_availability(
    orders: Orders, equipment: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the fraction of equipment hours not lost to maintenance, per sector and month.

    An asset is in service from its installation month, or always if that is unknown. Its monthly downtime is
    clamped between zero and the hours in the month, so a data entry error cannot dominate its sector's result.
    """
    assets = current_equipment(equipment, "setor", "data_instalacao").select(
        "equipamento_id",
        "setor",
        F.trunc("data_instalacao", "month").alias("installed"),
    )
    in_service = F.col("installed").isNull() | (F.col("installed") <= F.col("ano_mes"))
    month_hours = 24 * F.dayofmonth(F.last_day("ano_mes"))

    asset_counts = (
        assets.groupBy("setor", "installed")
        .agg(F.count("*").alias("assets"))
        .withColumn("ano_mes", F.explode(period.months()))
    )
    monthly_downtime = (
        current_orders(orders, "equipamento_id", "data_abertura", "horas_parada")
        .filter(
            opening_month().between(period.first_day.replace(day=1), period.last_day)
        )
        .groupBy("equipamento_id", opening_month().alias("ano_mes"))
        .agg(F.sum("horas_parada").alias("hours"))
        .join(assets, "equipamento_id")
    )
    return (
        union_all([asset_counts, monthly_downtime])
        .filter(in_service)
        .groupBy("setor", "ano_mes")
        .agg(
            F.sum("assets").alias("equipment"),
            F.sum(F.least(F.greatest("hours", F.lit(0.0)), month_hours)).alias(
                "horas_parada_total"
            ),
        )
        .withColumn(
            "availability",
            1 - F.col("horas_parada_total") / (F.col("equipment") * month_hours),
        )
    )


def build_maintenance_episodes(orders: Orders) -> DataFrame:
    """Merge each asset's completed orders with overlapping date ranges into continuous maintenance episodes."""
    intervals = (
        current_orders(
            orders,
            "equipamento_id",
            "data_abertura",
            "data_conclusao",
            "horas_parada",
            "status",
        )
        .filter(has_valid_interval() & F.col("equipamento_id").isNotNull())
        .groupBy("equipamento_id", "data_abertura")
        .agg(
            F.max("data_conclusao").alias("closed"),
            F.count("*").alias("orders"),
            F.sum("horas_parada").alias("hours"),
        )
    )
    episode_intervals = with_chain_start(
        intervals, ["equipamento_id"], "data_abertura", F.col("closed"), bounded=True
    )
    return episode_intervals.groupBy(
        "equipamento_id", F.col("chain_start").alias("start_date")
    ).agg(
        F.max("closed").alias("end_date"),
        (F.datediff(F.max("closed"), F.min("data_abertura")) + 1).alias(
            "calendar_days"
        ),
        F.sum("orders").alias("total_os"),
        F.sum("hours").alias("horas_parada_total"),
    )


def compute_downtime_pareto(orders: Orders, cutoff_percent: int = 80) -> DataFrame:
    """Rank assets by downtime and flag the top assets needed to reach ``cutoff_percent`` of the total.

    Only orders with positive downtime are included. Ranks are computed per range bucket to avoid a single-task window.
    """
    exact = ExactAmounts.wide_enough_for(all_versions(orders), "horas_parada")
    hours = F.col("hours")
    asset_downtime = (
        current_orders(orders, "equipamento_id", "horas_parada")
        .filter(F.col("equipamento_id").isNotNull() & (F.round("horas_parada", 2) > 0))
        .withColumn("hours", exact.of("horas_parada"))
        .groupBy("equipamento_id")
        .agg(exact.total(hours).alias("hours"))
        .withColumn("most_first", exact.combination((-1, hours)))
    )
    ordering = Ordering([], ["most_first", "equipamento_id"])
    bucketed = ordering.slice(asset_downtime)
    prefix_sums = {
        f"ahead_{index}": total_before(part)
        for index, part in enumerate(exact.split(hours))
    }
    ranked = ordering.running(
        bucketed, assets_ahead=total_before(F.lit(1)), **prefix_sums
    ).withColumns(
        {
            "hours_ahead": exact.join(map(F.col, prefix_sums)),
            "all_hours": bucketed.select(exact.total(hours)).scalar(),
        }
    )
    preceding_hours = F.col("hours_ahead")
    total_hours = F.col("all_hours")
    cumulative_hours = exact.combination((1, preceding_hours), (1, hours))
    return ranked.select(
        "equipamento_id",
        exact.to_double(hours).alias("horas_parada_total"),
        (F.col("assets_ahead") + 1).alias("place"),
        (exact.to_double(cumulative_hours) / exact.to_double(total_hours)).alias(
            "cumulative_share"
        ),
        (
            exact.combination((100, preceding_hours))
            < exact.combination((cutoff_percent, total_hours))
        ).alias("vital_few"),
    )


def get_top_downtime_assets_by_sector(
    orders: Orders, equipment: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` assets by downtime per sector and month."""
    exact = ExactAmounts.wide_enough_for(all_versions(orders), "horas_parada")
    monthly_downtime = (
        current_orders(orders, "equipamento_id", "data_abertura", "horas_parada")
        .dropna()
        .withColumn("hours", exact.of("horas_parada"))
        .groupBy("equipamento_id", opening_month().alias("ano_mes"))
        .agg(F.count("*").alias("total_os"), exact.total(F.col("hours")).alias("hours"))
    )
    order_by = [F.desc("hours"), F.asc("equipamento_id")]
    top_assets = top_n_per_key(
        with_equipment(monthly_downtime, equipment, "setor"),
        ["setor", "ano_mes"],
        order_by,
        count,
    )
    hours = exact.to_double(F.col("hours")).alias("horas_parada_total")
    return top_assets.select(
        "setor", "ano_mes", "place", "equipamento_id", "total_os", hours
    )
