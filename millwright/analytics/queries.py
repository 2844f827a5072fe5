"""Query entry points that run the analytics reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import costs, downtime, estimates, kpis, reliability, workload
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS
from millwright.sources.scratch import new_scratch_dir, write_new_parquet
from millwright.sources.tables import read_table, read_tables


def kpi_sector_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly maintenance cost per sector."""
    return kpis.sector_cost(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def kpi_mean_order_cost_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean work order cost per sector."""
    return kpis.mean_order_cost_by_sector(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def kpi_maintenance_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of preventive, corrective and predictive orders."""
    return kpis.maintenance_type_share(read_table(spark, data_dir, ORDERS))


def kpi_open_versus_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month and status."""
    return kpis.monthly_status_counts(read_table(spark, data_dir, ORDERS))


def kpi_equipment_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's mean time to repair (MTTR) over all orders and over completed orders."""
    return kpis.equipment_mttr(read_table(spark, data_dir, ORDERS))


def kpi_downtime_by_sector_and_equipment(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Roll up downtime hours to asset, sector and plant level."""
    return kpis.downtime_rollup(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def kpi_monthly_failure_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrective orders per asset and month."""
    return kpis.monthly_failures(read_table(spark, data_dir, ORDERS))


def kpi_critical_equipment_top_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten criticality A assets with the highest MTTR."""
    return kpis.slowest_critical_repairs(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def kpi_technician_monthly_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed orders per technician and month."""
    return kpis.monthly_completions(read_table(spark, data_dir, ORDERS))


def kpi_labour_cost_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean labour cost per order by technician specialty."""
    return kpis.labour_cost_by_specialty(
        *read_tables(spark, data_dir, ORDERS, TECHNICIANS)
    )


def kpi_service_time_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean service time per order by technician seniority level."""
    return kpis.service_time_by_seniority(
        *read_tables(spark, data_dir, ORDERS, TECHNICIANS)
    )


def sector_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of equipment hours not lost to maintenance, per sector and month."""
    return downtime.compute_monthly_availability(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def maintenance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each asset's overlapping orders into continuous maintenance episodes."""
    return downtime.build_maintenance_episodes(read_table(spark, data_dir, ORDERS))


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by downtime and flag the top assets that account for 80 percent of the total."""
    return downtime.compute_downtime_pareto(read_table(spark, data_dir, ORDERS))


def worst_equipment_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five assets by downtime per sector and month."""
    return downtime.get_top_downtime_assets_by_sector(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def equipment_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's mean time between failures (MTBF)."""
    return reliability.compute_time_between_failures(
        read_table(spark, data_dir, ORDERS)
    )


def rolling_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure with its asset's rolling 30-day and 90-day failure counts."""
    return reliability.count_recent_failures(read_table(spark, data_dir, ORDERS))


def failure_since_last_preventive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure with the days since its asset's last preventive service."""
    return reliability.find_last_service_before_failure(
        read_table(spark, data_dir, ORDERS)
    )


def overdue_preventive_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets overdue for preventive service, based on the median interval for their equipment type."""
    return reliability.find_overdue_services(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def technician_rework_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each technician's repairs where the asset failed again within 30 days."""
    return reliability.compute_rework_by_technician(read_table(spark, data_dir, ORDERS))


def manufacturer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manufacturers by failures per asset and MTTR within each equipment type."""
    return reliability.compute_reliability_by_manufacturer(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def failure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kaplan-Meier survival curve of days to next failure per equipment type."""
    return reliability.compute_survival_curve(
        reliability.count_survival_intervals(
            *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
        )
    )


def cost_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's maintenance cost and share of its sector's cost."""
    return costs.compute_asset_costs(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def sector_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost per sector with prior-month and prior-year values."""
    return costs.compute_cost_trend(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def maintenance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of order count, asset count, cost and downtime by sector, criticality, maintenance type and year."""
    return costs.build_cost_cube(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are high-cost outliers for their equipment type and maintenance type."""
    return costs.find_cost_outliers(*read_tables(spark, data_dir, ORDERS, EQUIPMENT))


def cost_by_sector_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by the asset's sector as of the order's opening date and by its current sector."""
    return costs.compute_cost_by_historical_sector(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, completed and outstanding orders per sector and day."""
    return workload.compute_daily_backlog(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def backlog_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of open orders."""
    return workload.compute_open_order_ages(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def technician_peak_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent orders per technician, to show who is overloaded."""
    return workload.compute_peak_workloads(read_table(spark, data_dir, ORDERS))


def order_completion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day, 30-day and 90-day order completion rates by monthly cohort and priority."""
    return workload.compute_completion_rates(read_table(spark, data_dir, ORDERS))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of order lead time in days, by priority and maintenance type."""
    return workload.compute_lead_time_percentiles(read_table(spark, data_dir, ORDERS))


def idle_equipment_and_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered assets and technicians with no current orders."""
    return workload.find_idle_resources(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT, TECHNICIANS)
    )


def approx_assets_served(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write monthly sketches of active assets and technicians, then estimate monthly and yearly distinct counts."""
    sketches = estimates.build_monthly_activity_sketches(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )
    return estimates.estimate_distinct_activity(
        write_new_parquet(
            sketches, location or new_scratch_dir(spark, "activity-sketches")
        )
    )


def approx_downtime_and_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of downtime and costs per equipment type."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )
