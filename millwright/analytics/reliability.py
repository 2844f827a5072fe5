"""Reliability reports: failure rates, preventive service intervals, rework and survival analysis.

A catch-all asset can hold a large share of all orders and skew partitions. Orders are therefore reduced to one row
per asset and day before any per-asset window, so the date range bounds the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.orders import (
    has_valid_interval,
    is_corrective,
    is_failure,
    is_completed_preventive,
    repair_hours,
)
from millwright.models.current import Orders, current_equipment, current_orders
from millwright.operators.asof import asof_join
from millwright.operators.lookup import lookup, with_group_totals
from millwright.operators.quantiles import interpolated_quantile, value_positions
from millwright.periods import AS_OF_DATE
from millwright.sources.scratch import materialize

ASSET_DAY_KEYS = ("equipamento_id", "data_abertura")


def failures(orders: Orders, *columns: str) -> DataFrame:
    """Return ``columns``, the asset id and the opening date of each current corrective order, regardless of status."""
    current = current_orders(orders, *columns, *ASSET_DAY_KEYS, "tipo_manutencao")
    return current.filter(is_failure()).drop("tipo_manutencao")


def _with_next_failure(failure_days: DataFrame) -> DataFrame:
    asset_window = Window.partitionBy("equipamento_id").orderBy("data_abertura")
    return failure_days.withColumn(
        "next_failure", F.lead("data_abertura").over(asset_window)
    )


def compute_time_between_failures(orders: Orders) -> DataFrame:
    """Return the mean, minimum and maximum number of days between distinct failure dates per asset."""
    gap_days = F.datediff("next_failure", "data_abertura")
    return (
        _with_next_failure(failures(orders).distinct())
        .groupBy("equipamento_id")
        .agg(
            F.count("*").alias("failure_days"),
            F.min("data_abertura").alias("first_failure"),
            F.max("data_abertura").alias("last_failure"),
            F.avg(gap_days).alias("mtbf_days"),
            F.min(gap_days).alias("shortest_gap_days"),
            F.max(gap_days).alias("longest_gap_days"),
        )
    )


def count_recent_failures(
    orders: Orders, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return each failure with its asset's rolling failure count per window size, including all same-day failures."""
    failure_orders = materialize(failures(orders, "id"), "failures")
    asset_window = Window.partitionBy("equipamento_id").orderBy(
        F.unix_date("data_abertura").cast("long")
    )
    rolling_counts = (
        failure_orders.groupBy(*ASSET_DAY_KEYS)
        .count()
        .select(
            *ASSET_DAY_KEYS,
            *(
                F.sum("count")
                .over(asset_window.rangeBetween(1 - days, 0))
                .alias(f"failures_{days}d")
                for days in window_days
            ),
        )
    )
    return lookup(failure_orders, rolling_counts, ASSET_DAY_KEYS)


def find_last_service_before_failure(orders: Orders) -> DataFrame:
    """Join each failure to its asset's latest completed preventive service as of that day, with no lookback limit."""
    current = current_orders(
        orders, "id", *ASSET_DAY_KEYS, "tipo_manutencao", "data_conclusao", "status"
    )
    events = materialize(
        current.filter(is_failure() | is_completed_preventive()),
        "failures-and-services",
    )
    services = (
        events.filter(is_completed_preventive() & F.isnotnull("id"))
        .groupBy("equipamento_id", F.col("data_conclusao").alias("preventive_date"))
        .agg(F.max("id").alias("preventive_id"))
    )
    failure_orders = events.filter(is_failure()).select("id", *ASSET_DAY_KEYS)
    return asof_join(
        failure_orders, services, ["equipamento_id"], "data_abertura", "preventive_date"
    ).select(
        *failure_orders.columns,
        "preventive_id",
        "preventive_date",
        F.datediff("data_abertura", "preventive_date").alias("days_since"),
    )


def find_overdue_services(
    orders: Orders, equipment: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return registered assets whose time since the last preventive service exceeds ``usual_days``.

    ``usual_days`` is the median interval between service dates for the equipment type. Assets that have never been
    serviced fall back to their installation date.
    """
    service_date = F.col("data_conclusao")
    asset_window = Window.partitionBy("equipamento_id").orderBy(service_date)
    service_days = (
        current_orders(
            orders, "equipamento_id", "tipo_manutencao", "data_conclusao", "status"
        )
        .filter(is_completed_preventive() & (service_date <= F.lit(as_of)))
        .select("equipamento_id", service_date)
        .distinct()
        .withColumn(
            "gap", F.datediff(F.lead(service_date).over(asset_window), service_date)
        )
    )
    type_col = "nome_equipamento"
    attributes = ["tag_ativo", "nome_equipamento", "criticidade"]
    assets = current_equipment(equipment, *attributes, "data_instalacao")
    service_history = materialize(
        assets.join(service_days, "equipamento_id", "left"), "service-history"
    )
    ranked_gaps = value_positions(
        service_history, [type_col], F.col("gap"), bounded=True
    )
    median_gaps = ranked_gaps.groupBy(type_col).agg(
        interpolated_quantile(0.5).alias("usual_days")
    )
    elapsed_days = F.datediff(F.lit(as_of), F.coalesce(service_date, "data_instalacao"))
    return (
        lookup(
            service_history.filter(F.isnull("gap")),
            median_gaps,
            [type_col],
            "inner",
            match_nulls=True,
        )
        .filter(elapsed_days > F.col("usual_days"))
        .select(
            "equipamento_id",
            *attributes,
            service_date.alias("last_service"),
            elapsed_days.alias("days_waited"),
            "usual_days",
        )
    )


def compute_rework_by_technician(orders: Orders, within_days: int = 30) -> DataFrame:
    """Return the share of each technician's repairs where the asset failed again 1 to ``within_days`` days later."""
    failure_orders = materialize(
        failures(orders, "tecnico_id", "data_conclusao", "status"), "failures"
    )
    repairs = (
        failure_orders.filter(has_valid_interval())
        .groupBy(
            "tecnico_id",
            "equipamento_id",
            F.date_add("data_conclusao", 1).alias("day_after"),
        )
        .count()
    )
    failure_days = failure_orders.select(
        "equipamento_id", F.col("data_abertura").alias("next_failure")
    ).distinct()
    joined = asof_join(
        repairs,
        failure_days,
        ["equipamento_id"],
        "day_after",
        "next_failure",
        forward=True,
    )
    rework_count = F.sum(
        F.when(
            F.datediff("next_failure", "day_after") < within_days, F.col("count")
        ).otherwise(0)
    )
    return joined.groupBy("tecnico_id").agg(
        F.sum("count").alias("repairs"),
        rework_count.alias("reworked"),
        (rework_count / F.sum("count")).alias("rework_rate"),
    )


def compute_reliability_by_manufacturer(
    orders: Orders, equipment: DataFrame
) -> DataFrame:
    """Compare manufacturers by failures per installed asset and MTTR within each equipment type.

    Assets with no orders are included in the denominator, so equipment that never fails lowers the failure rate.
    """
    asset_stats = (
        current_orders(
            orders, "equipamento_id", "tipo_manutencao", "horas_parada", "status"
        )
        .groupBy("equipamento_id")
        .agg(
            F.count_if(is_corrective()).alias("failures"),
            F.sum(repair_hours()).alias("repair_hours"),
            F.count(repair_hours()).alias("repairs"),
        )
    )
    manufacturer_stats = (
        current_equipment(equipment, "nome_equipamento", "fabricante")
        .join(asset_stats, "equipamento_id", "left")
        .groupBy("nome_equipamento", "fabricante")
        .agg(
            F.count("*").alias("equipment"),
            F.zeroifnull(F.sum("failures")).alias("total_os_corretivas"),
            F.try_divide(F.sum("repair_hours"), F.sum("repairs")).alias("mttr"),
        )
    )
    failure_rate = F.col("total_os_corretivas") / F.col("equipment")
    type_failure_rate = F.sum("total_os_corretivas") / F.sum("equipment")
    return with_group_totals(
        manufacturer_stats, ["nome_equipamento"], kind_rate=type_failure_rate
    ).select(
        "nome_equipamento",
        "fabricante",
        "equipment",
        "total_os_corretivas",
        failure_rate.alias("failures_per_asset"),
        F.try_divide(failure_rate, "kind_rate").alias("relative_to_kind"),
        "mttr",
    )


def count_survival_intervals(
    orders: Orders, equipment: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count failure-free intervals by equipment type and duration.

    Each failure date before ``as_of`` starts an interval. ``failures`` counts intervals that ended in another
    failure, and ``censored`` counts those still open at ``as_of`` (right-censored).
    """
    failure_days = (
        failures(orders).filter(F.col("data_abertura") < F.lit(as_of)).distinct()
    )
    duration_days = F.datediff(
        F.coalesce("next_failure", F.lit(as_of)), "data_abertura"
    )
    return (
        _with_next_failure(failure_days)
        .join(
            current_equipment(equipment, "nome_equipamento"), "equipamento_id", "left"
        )
        .groupBy("nome_equipamento", duration_days.alias("spell_days"))
        .agg(
            F.count("next_failure").alias("failures"),
            F.count_if(F.isnull("next_failure")).alias("censored"),
        )
    )


def compute_survival_curve(interval_counts: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier survival estimate at each observed failure time in :func:`count_survival_intervals`."""
    type_window = Window.partitionBy("nome_equipamento")
    at_risk = F.sum(F.col("failures") + F.col("censored")).over(
        type_window.orderBy(F.desc("spell_days"))
    )
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        type_window.orderBy("spell_days")
    )
    return (
        interval_counts.withColumn("at_risk", at_risk)
        .filter(F.col("failures") > 0)
        .select(
            "nome_equipamento",
            "spell_days",
            "at_risk",
            "failures",
            survival.alias("survival"),
        )
    )
