"""Workload analytics: backlog, order aging, completion rates, lead times and idle resources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.orders import (
    has_valid_interval,
    is_finished,
    is_open,
    opening_month,
)
from millwright.models.current import Orders, current_orders, with_equipment
from millwright.operators.calendar import fill_calendar
from millwright.operators.quantiles import interpolated_quantile, value_positions
from millwright.operators.union import union_all
from millwright.periods import AS_OF_DATE, REPORTING_PERIOD, Period
from millwright.schema import labels


def get_order_intervals(orders: Orders, *columns: str) -> DataFrame:
    """Return the given columns of each current order with its ``opened`` and ``completed`` dates.

    Cancelled orders and orders without an opening date are excluded. ``completed`` is null for unfinished orders.
    Otherwise it is the later of the opening and closing dates, so a mistyped date cannot make the backlog negative.
    """
    valid_orders = current_orders(
        orders, *columns, "data_abertura", "data_conclusao", "status"
    ).filter(
        F.col("data_abertura").isNotNull()
        & ~F.col("status").eqNullSafe(labels.CANCELLED)
    )
    completion_date = F.when(
        is_finished(), F.greatest("data_abertura", "data_conclusao")
    )
    return valid_orders.withColumns(
        {"opened": F.col("data_abertura"), "completed": completion_date}
    )


def compute_daily_backlog(
    orders: Orders, equipment: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count opened, completed and still-open orders per sector for each day of the period.

    Each interval from :func:`get_order_intervals` becomes two events, which avoids exploding it into daily rows.
    """
    intervals = with_equipment(
        get_order_intervals(orders, "equipamento_id"), equipment, "setor"
    )
    daily_counts = (
        intervals.unpivot("setor", ["opened", "completed"], "event", "report_date")
        .dropna(subset=["report_date"])
        .groupBy("setor", "report_date")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "completed")
            )
        )
    )
    cumulative_window = Window.partitionBy("setor").orderBy("report_date")
    return (
        fill_calendar(daily_counts, ["setor"], "report_date", period.days())
        .withColumn(
            "backlog",
            F.sum(F.col("opened") - F.col("completed")).over(cumulative_window),
        )
        .filter(F.col("report_date").between(period.first_day, period.last_day))
    )


def compute_peak_workloads(orders: Orders) -> DataFrame:
    """Compute each technician's peak concurrent orders, first peak date and unfinished order count.

    An order is active from its opening date through its completion date, inclusive.
    """
    start_event = F.struct(F.col("opened").alias("day"), F.lit(1).alias("change"))
    end_event = F.struct(
        F.date_add("completed", 1).alias("day"), F.lit(-1).alias("change")
    )
    daily_workload = (
        get_order_intervals(orders, "tecnico_id")
        .select("tecnico_id", F.inline(F.array(start_event, end_event)))
        .dropna()
        .groupBy("tecnico_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "in_hand",
            F.sum("change").over(Window.partitionBy("tecnico_id").orderBy("day")),
        )
    )
    return daily_workload.groupBy("tecnico_id").agg(
        F.max("in_hand").alias("peak_orders"),
        F.min_by("day", F.struct(-F.col("in_hand"), "day")).alias("peak_date"),
        F.sum("change").alias("unfinished_orders"),
    )


def compute_completion_rates(
    orders: Orders, horizons: Sequence[int] = (7, 30, 90), as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute the fraction of orders completed within each horizon (in days), by opening month and priority.

    Each rate only includes orders at least as old as the horizon, to avoid understating recent months.
    """
    age_days = F.datediff(F.lit(as_of), "opened")
    lead_time_days = F.datediff("completed", "opened")

    def completion_rate(days: int) -> Column:
        return F.try_divide(
            F.count_if((age_days >= days) & (lead_time_days <= days)),
            F.count_if(age_days >= days),
        )

    cohorts = get_order_intervals(orders, "prioridade").groupBy(
        opening_month().alias("ano_mes"), "prioridade"
    )
    rates = (completion_rate(days).alias(f"within_{days}d") for days in horizons)
    return cohorts.agg(F.count("*").alias("total_os"), *rates)


def compute_open_order_ages(
    orders: Orders, equipment: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Summarize the age in days of open orders by asset criticality, priority and status."""
    age_days = F.datediff(F.lit(as_of), "data_abertura")
    open_orders = current_orders(
        orders, "equipamento_id", "prioridade", "data_abertura", "status"
    ).filter(is_open() & (age_days >= 0))
    return (
        with_equipment(open_orders, equipment, "criticidade")
        .groupBy("criticidade", "prioridade", "status")
        .agg(
            F.count_if(age_days <= 30).alias("up_to_30"),
            F.count_if(age_days.between(31, 90)).alias("from_31_to_90"),
            F.count_if(age_days > 90).alias("over_90"),
            F.avg(age_days).alias("mean_age_days"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def compute_lead_time_percentiles(orders: Orders) -> DataFrame:
    """Compute exact percentiles of the days from opening to closing, by priority and maintenance type."""
    group_cols = ["prioridade", "tipo_manutencao"]
    finished = current_orders(
        orders, *group_cols, "data_abertura", "data_conclusao", "status"
    ).filter(has_valid_interval())
    lead_times = value_positions(
        finished,
        group_cols,
        F.datediff("data_conclusao", "data_abertura"),
        bounded=True,
    )
    return lead_times.groupBy(*group_cols).agg(
        F.sum("repeats").alias("total_os"),
        *(
            interpolated_quantile(percentile / 100).alias(f"p{percentile}_days")
            for percentile in (50, 90, 99)
        ),
        F.max("value").alias("max_days"),
    )


def find_idle_resources(
    orders: DataFrame, equipment: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Find registered assets and technicians that have no current orders and so are absent from the marts.

    ``in_superseded_order`` is true if a superseded order version references the resource.
    """

    def get_referenced_ids(df: DataFrame, source: str) -> DataFrame:
        ids = df.select(
            F.col("equipamento_id").alias("equipamento"),
            F.col("tecnico_id").alias("tecnico"),
        )
        return ids.unpivot([], ids.columns, "entity", "id").withColumn(
            "seen_in", F.lit(source)
        )

    def get_registered_ids(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"), "id", F.lit("register").alias("seen_in")
        )

    ids_by_source = union_all(
        [
            get_registered_ids(equipment, "equipamento"),
            get_registered_ids(technicians, "tecnico"),
            get_referenced_ids(orders, "staged"),
            get_referenced_ids(
                current_orders(orders, "equipamento_id", "tecnico_id"), "current"
            ),
        ]
    )
    return (
        ids_by_source.dropna(subset=["id"])
        .groupBy("entity", "id")
        .agg(
            *(
                F.bool_or(F.col("seen_in") == source).alias(source)
                for source in ("register", "staged", "current")
            )
        )
        .filter(F.col("register") & ~F.col("current"))
        .select("entity", "id", F.col("staged").alias("in_superseded_order"))
    )
