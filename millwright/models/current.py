"""Deduplicate staged records and enrich work orders with equipment and technician attributes.

Staging is append-only, so a key may have many rows. The current version is chosen by business date, never load order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millwright.operators.latest import keep_latest
from millwright.operators.lookup import lookup
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS

EQUIPMENT_ATTRIBUTES = ("nome_equipamento", "setor", "criticidade", "tag_ativo")
TECHNICIAN_ATTRIBUTES = ("nome_completo", "especialidade", "nivel_experiencia")


@dataclass(frozen=True)
class EnrichedOrders:
    """Materialized :func:`enriched_orders`. Pass this to a report instead of staged orders to skip deduplication."""

    rows: DataFrame


Orders = DataFrame | EnrichedOrders


def all_versions(orders: Orders) -> DataFrame:
    """Return all available rows without deduplicating, for computing bounds that hold for all orders."""
    return orders.rows if isinstance(orders, EnrichedOrders) else orders


def get_current_rows(
    staged_df: DataFrame, table: TableSpec, *columns: str
) -> DataFrame:
    """Return the current row per key of ``table``, selecting ``columns`` (all by default)."""
    return keep_latest(
        staged_df.select(*table.column_names), table.keys, table.newest_by, columns
    )


def current_orders(orders: Orders, *columns: str) -> DataFrame:
    """Return the latest version of each order, by opening date and then closing date (open versions last)."""
    if isinstance(orders, EnrichedOrders):
        return orders.rows.select(*(columns or ORDERS.column_names))
    return get_current_rows(orders, ORDERS, *columns)


def current_equipment(equipment: DataFrame, *attributes: str) -> DataFrame:
    """Return ``equipamento_id`` and ``attributes`` from each asset's latest installation, dropping null ids."""
    valid_df = equipment.dropna(subset=["id"])
    return get_current_rows(valid_df, EQUIPMENT, "id", *attributes).withColumnRenamed(
        "id", "equipamento_id"
    )


def current_technicians(technicians: DataFrame, *attributes: str) -> DataFrame:
    """Return ``tecnico_id`` and the current ``attributes`` of each technician, dropping null ids."""
    valid_df = technicians.dropna(subset=["id"])
    return get_current_rows(valid_df, TECHNICIANS, "id", *attributes).withColumnRenamed(
        "id", "tecnico_id"
    )


def with_equipment(df: DataFrame, equipment: DataFrame, *attributes: str) -> DataFrame:
    """Left join the current equipment ``attributes`` onto ``df``. Unmatched rows get nulls."""
    return lookup(df, current_equipment(equipment, *attributes), ["equipamento_id"])


def with_technician(
    df: DataFrame, technicians: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the current technician ``attributes`` onto ``df``. Unmatched rows get nulls."""
    return lookup(df, current_technicians(technicians, *attributes), ["tecnico_id"])


def orders_by_equipment(
    orders: Orders, equipment: DataFrame, attribute: str, *columns: str
) -> DataFrame:
    """Return ``columns`` of each current order, with the equipment id and the ``attribute`` to group by."""
    if isinstance(orders, EnrichedOrders):
        return orders.rows.select("equipamento_id", *columns, attribute)
    return with_equipment(
        current_orders(orders, "equipamento_id", *columns), equipment, attribute
    )


def orders_by_technician(
    orders: Orders, technicians: DataFrame, attribute: str, *columns: str
) -> DataFrame:
    """Return ``columns`` of each current order, with the technician id and the ``attribute`` to group by."""
    if isinstance(orders, EnrichedOrders):
        return orders.rows.select("tecnico_id", *columns, attribute)
    return with_technician(
        current_orders(orders, "tecnico_id", *columns), technicians, attribute
    )


def enrich_orders(
    df: DataFrame, equipment: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Add the asset and technician attributes that the marts group by."""
    return with_technician(
        with_equipment(df, equipment, *EQUIPMENT_ATTRIBUTES),
        technicians,
        *TECHNICIAN_ATTRIBUTES,
    )


def enriched_orders(
    orders: DataFrame, equipment: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Build the base table for all marts: current orders with current equipment and technician attributes."""
    return enrich_orders(current_orders(orders), equipment, technicians)
