"""Entry points for publishing individual models from a data directory.

Each model is built directly from staging and reads only the columns and master tables it needs.
:mod:`millwright.plans.build` publishes all six together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.models import catalog, marts
from millwright.models.current import (
    TECHNICIAN_ATTRIBUTES,
    current_equipment,
    current_orders,
    current_technicians,
    enriched_orders,
    with_equipment,
)
from millwright.schema.tables import EQUIPMENT, MAINTENANCE_TYPES, ORDERS, TECHNICIANS
from millwright.sources.tables import read_table, read_tables
from millwright.sources.warehouse import Warehouse


def int_ordens_servico_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current work orders enriched with equipment and technician attributes."""
    enriched_df = enriched_orders(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT, TECHNICIANS)
    )
    return catalog.ENRICHED_ORDERS.publish(Warehouse.of_session(spark), enriched_df)


def int_equipamentos_parada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each asset's downtime, mean time to repair and failure recurrence."""
    orders = current_orders(read_table(spark, data_dir, ORDERS), *marts.DOWNTIME_INPUTS)
    return catalog.ASSET_DOWNTIME.publish(
        Warehouse.of_session(spark), marts.asset_downtime(orders)
    )


def int_tipo_manutencao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the maintenance type lookup table as staged, including duplicates."""
    types_df = read_table(spark, data_dir, MAINTENANCE_TYPES)
    return catalog.TYPE_LOOKUP.publish(Warehouse.of_session(spark), types_df)


def fct_equipamentos_parada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the downtime mart and return it sorted by total downtime, descending."""
    orders, equipment = read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    downtime_df = marts.asset_downtime(current_orders(orders, *marts.DOWNTIME_INPUTS))
    mart_df = marts.downtime_mart(
        downtime_df, current_equipment(equipment, *marts.ASSET_LABELS)
    )
    return marts.sort_by_downtime_desc(
        catalog.DOWNTIME_MART.publish(Warehouse.of_session(spark), mart_df)
    )


def fct_facilities_custos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish costs by sector, month and maintenance type."""
    orders, equipment = read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    mart_df = marts.cost_mart(
        with_equipment(current_orders(orders, *marts.COST_INPUTS), equipment, "setor")
    )
    return catalog.COST_MART.publish(Warehouse.of_session(spark), mart_df)


def fct_tecnicos_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each technician's finished order count, labour cost and mean service time."""
    orders, technicians = read_tables(spark, data_dir, ORDERS, TECHNICIANS)
    totals_df = marts.technician_performance(
        current_orders(orders, *marts.TECHNICIAN_INPUTS)
    )
    enriched_df = totals_df.join(
        current_technicians(technicians, *TECHNICIAN_ATTRIBUTES), "tecnico_id", "left"
    )
    mart_df = enriched_df.select(
        "tecnico_id", *TECHNICIAN_ATTRIBUTES, *totals_df.drop("tecnico_id").columns
    )
    return catalog.TECHNICIAN_MART.publish(Warehouse.of_session(spark), mart_df)
