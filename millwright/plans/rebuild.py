"""Incremental build after a load. Only orders that may have changed since the previous build are shuffled.

Enrichment shuffles full order rows three times: by order ID, asset and technician. Staging is append-only, so an
enriched order changes only when a new version of it is loaded, or its asset or technician changes. A marker file in
each version of the enriched orders table lists the loads it was built from. If the marker is missing, or one of those
loads is no longer published in staging, all orders are re-enriched.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.ingestion.staging import StagingArea
from millwright.models.catalog import ENRICHED_ORDERS
from millwright.models.current import (
    EQUIPMENT_ATTRIBUTES,
    TECHNICIAN_ATTRIBUTES,
    current_equipment,
    current_orders,
    current_technicians,
)
from millwright.operators.lookup import lookup, materialize_lookup
from millwright.operators.membership import flag_possible_matches
from millwright.plans.build import BuildReport, build_models
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS
from millwright.sources import folders
from millwright.sources.scratch import temporary_results
from millwright.sources.warehouse import Warehouse

_SOURCE_LOADS = "_made_from_loads"


def rebuild_models(
    warehouse: Warehouse,
    staging: StagingArea,
    gated: bool = True,
    project: Project = STANDARD_PROJECT,
) -> BuildReport:
    """Run :func:`build_models` on all staged data. Checks cover all rows, and each built table is fully replaced."""
    spark = warehouse.spark
    model = ENRICHED_ORDERS
    staged = staging.read()
    if project.models.get(model.name) is not model:
        return build_models(warehouse, staged, gated, project)
    loads = {
        f"{name}/{load}"
        for name in model.inputs
        for load in staging.tables[name].published_loads()
    }

    def enrich_orders(
        orders_df: DataFrame, equipment_df: DataFrame, technicians_df: DataFrame
    ) -> DataFrame:
        attributes = _Attributes(equipment_df, technicians_df)
        for version in warehouse.versions(model.layer, model.name)[-1:]:
            processed = set(
                folders.read_marker_file(spark, f"{version}/{_SOURCE_LOADS}")
            )
            if (
                processed
                and processed <= loads
                and (previous_df := spark.read.parquet(version)).dtypes
                == model.rows(staged).dtypes
            ):
                return _update_enriched_orders(
                    previous_df, attributes, staging, loads - processed
                )
        return attributes.add_to(current_orders(orders_df))

    with temporary_results(spark):
        report = build_models(
            warehouse,
            staged,
            gated,
            project.with_model(replace(model, transform=enrich_orders)),
        )
    if model.name in report.built:
        folders.write_marker_file(
            spark,
            f"{warehouse.versions(model.layer, model.name)[-1]}/{_SOURCE_LOADS}",
            sorted(loads),
        )
    return replace(report, project=project)


class _Attributes:
    """Current asset and technician attributes, materialized because both change detection and joins read them."""

    def __init__(self, equipment_df: DataFrame, technicians_df: DataFrame):
        self.assets = materialize_lookup(
            current_equipment(equipment_df, *EQUIPMENT_ATTRIBUTES)
        )
        self.people = materialize_lookup(
            current_technicians(technicians_df, *TECHNICIAN_ATTRIBUTES)
        )

    def add_to(self, orders_df: DataFrame) -> DataFrame:
        """Join technician and asset attributes onto the orders.

        Assets are joined last to avoid shuffling their wider attributes and to leave the orders clustered by asset.
        """
        enriched_df = lookup(
            lookup(orders_df, self.people, ["tecnico_id"]),
            self.assets,
            ["equipamento_id"],
        )
        return enriched_df.select(
            *ORDERS.column_names, *EQUIPMENT_ATTRIBUTES, *TECHNICIAN_ATTRIBUTES
        )


def _update_enriched_orders(
    previous_df: DataFrame,
    attributes: _Attributes,
    staging: StagingArea,
    new_loads: set[str],
) -> DataFrame:
    def split_by_load(table: str) -> tuple[DataFrame, DataFrame]:
        return staging.tables[table].split(
            load.removeprefix(f"{table}/") for load in new_loads
        )

    (new_orders_df, _), (_, old_equipment_df), (_, old_technicians_df) = map(
        split_by_load, (ORDERS.name, EQUIPMENT.name, TECHNICIANS.name)
    )
    changed_assets_df = attributes.assets.subtract(
        current_equipment(old_equipment_df, *EQUIPMENT_ATTRIBUTES)
    )
    changed_technicians_df = attributes.people.subtract(
        current_technicians(old_technicians_df, *TECHNICIAN_ATTRIBUTES)
    )
    flagged_df = flag_possible_matches(previous_df, new_orders_df, "id", "new_version")
    flagged_df = flag_possible_matches(
        flagged_df, changed_assets_df, "equipamento_id", "new_asset"
    )
    flagged_df = flag_possible_matches(
        flagged_df, changed_technicians_df, "tecnico_id", "new_technician"
    )

    has_new_version = F.col("new_version")
    attrs_changed = F.col("new_asset") | F.col("new_technician")
    versions_df = (
        flagged_df.filter(has_new_version)
        .select(*ORDERS.column_names)
        .union(new_orders_df.select(*ORDERS.column_names))
    )
    stale_df = current_orders(versions_df).union(
        flagged_df.filter(attrs_changed & ~has_new_version).select(*ORDERS.column_names)
    )
    return (
        flagged_df.filter(~attrs_changed & ~has_new_version)
        .select(*previous_df.columns)
        .union(attributes.add_to(stale_df))
    )
