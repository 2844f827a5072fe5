"""Quarantine rows that fail quality checks, so valid rows can be used without discarding any data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.quality.checks import RowCheck, with_failed_checks
from millwright.session import run_concurrently
from millwright.sources import folders
from millwright.sources.scratch import write_new_parquet
from millwright.sources.tables import Tables
from millwright.sources.warehouse import Warehouse

CLEAN_LAYER = "clean"
QUARANTINE_LAYER = "quarantine"


@dataclass(frozen=True)
class Split:
    """The persisted clean and quarantined partitions of a table. Every row is in exactly one."""

    clean: DataFrame
    quarantined: DataFrame


def split_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    is_valid: Column,
    reason_columns: Sequence[str],
) -> Split:
    """Overwrite ``clean.<table>`` and ``quarantine.<table>`` in one pass. Only the latter has ``reason_columns``."""
    routed_df = df.withColumn(
        "layer", F.when(is_valid, CLEAN_LAYER).otherwise(QUARANTINE_LAYER)
    )
    with warehouse.new_version(QUARANTINE_LAYER, table) as version_dir:
        stored_df = write_new_parquet(routed_df, version_dir, "layer")

        def register_layer(
            layer: str, description: str, *excluded_columns: str
        ) -> DataFrame:
            layer_df = stored_df.filter(F.col("layer") == layer).drop(
                "layer", *excluded_columns
            )
            location = f"{version_dir}/layer={layer}"
            folders.create(warehouse.spark, location)
            warehouse.register(layer, table, layer_df.schema, description, location)
            return layer_df

        return Split(
            clean=register_layer(
                CLEAN_LAYER,
                f"The rows of {table} that passed their checks.",
                *reason_columns,
            ),
            quarantined=register_layer(
                QUARANTINE_LAYER, f"The rows of {table} that were set aside, and why."
            ),
        )


def quarantine_failures(
    warehouse: Warehouse, tables: Tables, checks: Sequence[RowCheck]
) -> dict[str, Split]:
    """Split each table into clean and quarantined rows, tagging the latter with the table name and failed checks."""

    def check_and_split(table: str) -> Split:
        checked_df = with_failed_checks(table, checks, tables).withColumn(
            "table_name", F.lit(table)
        )
        return split_table(
            warehouse,
            table,
            checked_df,
            F.size("failed_checks") == 0,
            ["table_name", "failed_checks"],
        )

    return dict(
        zip(
            tables,
            run_concurrently(warehouse.spark, check_and_split, tables),
            strict=True,
        )
    )
