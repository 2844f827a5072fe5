"""The headline KPIs as precomputed tables, for dashboards that need low-latency reads.

All eleven read the enriched orders that the build has just written, so staging is deduplicated and joined only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.analytics import kpis
from millwright.models.catalog import ENRICHED_ORDERS, Model
from millwright.models.current import EnrichedOrders
from millwright.plans.project import STANDARD_PROJECT
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import EQUIPMENT, TECHNICIANS

KPI_LAYER = "kpis"

_COLUMN_DESCRIPTIONS = {
    "grain": "What the row is a total of.",
    "ano": "Year in which the orders were opened.",
    "mes": "Month in which the orders were opened, from 1 to 12.",
    "costed_os": "Number of orders that have both costs.",
    "percentual": "Percentage of all orders.",
    **{
        column: f"Number of orders with status {status}."
        for status, column in kpis.STATUS_COLUMNS.items()
    },
    "outros": "Number of orders whose status is missing or misspelt.",
    "mttr_todas": "Mean downtime of all orders, in hours.",
    "mttr_finalizadas": "Mean downtime of finished orders, in hours.",
    "place": "Position in the ranking, from 1.",
}


def _make_kpi_model(
    name: str,
    description: str,
    compute_kpi: Callable[..., DataFrame],
    *dimensions: TableSpec,
) -> Model:
    def transform(enriched_df: DataFrame, *dimension_dfs: DataFrame) -> DataFrame:
        return compute_kpi(EnrichedOrders(enriched_df), *dimension_dfs)

    inputs = (ENRICHED_ORDERS.name, *(dimension.name for dimension in dimensions))
    return Model(name, KPI_LAYER, description, inputs, transform, _COLUMN_DESCRIPTIONS)


KPI_MODELS = (
    _make_kpi_model(
        "kpi_sector_cost",
        "Cost of each sector, by month and by year.",
        kpis.sector_cost,
        EQUIPMENT,
    ),
    _make_kpi_model(
        "kpi_mean_order_cost_by_sector",
        "Mean order cost by sector.",
        kpis.mean_order_cost_by_sector,
        EQUIPMENT,
    ),
    _make_kpi_model(
        "kpi_maintenance_type_share",
        "Share of orders of each maintenance type.",
        kpis.maintenance_type_share,
    ),
    _make_kpi_model(
        "kpi_open_versus_completed",
        "Orders in each status, by month.",
        kpis.monthly_status_counts,
    ),
    _make_kpi_model(
        "kpi_equipment_mttr", "Mean time to repair of each asset.", kpis.equipment_mttr
    ),
    _make_kpi_model(
        "kpi_downtime_by_sector_and_equipment",
        "Downtime by asset and sector.",
        kpis.downtime_rollup,
        EQUIPMENT,
    ),
    _make_kpi_model(
        "kpi_monthly_failure_recurrence",
        "Failures of each asset, by month.",
        kpis.monthly_failures,
    ),
    _make_kpi_model(
        "kpi_critical_equipment_top_mttr",
        "The slowest critical repairs.",
        kpis.slowest_critical_repairs,
        EQUIPMENT,
    ),
    _make_kpi_model(
        "kpi_technician_monthly_completions",
        "Finished orders by technician and month.",
        kpis.monthly_completions,
    ),
    _make_kpi_model(
        "kpi_labour_cost_by_specialty",
        "Mean labour cost by specialty.",
        kpis.labour_cost_by_specialty,
        TECHNICIANS,
    ),
    _make_kpi_model(
        "kpi_service_time_by_seniority",
        "Service time by seniority.",
        kpis.service_time_by_seniority,
        TECHNICIANS,
    ),
)

PROJECT_WITH_KPIS = STANDARD_PROJECT.extended(*KPI_MODELS)
