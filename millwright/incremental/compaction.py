"""Compaction of an append-only staging table into current and history tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.models.current import get_current_rows
from millwright.operators.lookup import lookup
from millwright.schema.declaration import TableSpec
from millwright.sources.scratch import materialize, temporary_results
from millwright.sources.warehouse import Warehouse

COMPACTED_LAYER = "compacted"
HISTORY_LAYER = "history"


@dataclass(frozen=True)
class CompactionResult:
    """The current and history tables, which together contain each distinct staged row exactly once."""

    current: DataFrame
    superseded: DataFrame


def compact_table(
    warehouse: Warehouse, staged: DataFrame, spec: TableSpec
) -> CompactionResult:
    """Replace ``compacted.<table>`` with each key's current row, and ``history.<table>`` with its other versions.

    Each current row includes its key's staged row count (``deliveries``) and distinct version count (``versions``).
    The staging table is not modified.
    """
    columns = spec.column_names
    with temporary_results(warehouse.spark):
        versions = materialize(staged.groupBy(*columns).count(), "versions")
        key_counts = versions.groupBy(*spec.keys).agg(
            F.sum("count").alias("deliveries"), F.count("*").alias("versions")
        )
        current = warehouse.replace(
            COMPACTED_LAYER,
            spec.name,
            lookup(
                get_current_rows(versions, spec),
                key_counts,
                spec.keys,
                match_nulls=True,
            ),
            f"The current row of each key of {spec.name}.",
        )
        latest_versions = current.filter(F.col("versions") > 1).select(
            *spec.keys, F.struct(*columns).alias("winner")
        )
        multi_version_rows = lookup(
            versions, latest_versions, spec.keys, "inner", match_nulls=True
        )
        superseded = warehouse.replace(
            HISTORY_LAYER,
            spec.name,
            multi_version_rows.filter(F.struct(*columns) != F.col("winner")).select(
                *columns
            ),
            f"The distinct versions in {spec.name} that a better one has superseded.",
        )
    return CompactionResult(current, superseded)
