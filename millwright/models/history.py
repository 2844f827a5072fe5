"""Asset attribute history, derived from versioned equipment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.latest import keep_latest
from millwright.schema.tables import EQUIPMENT

TRACKED_ATTRIBUTES = ("setor", "criticidade")


def installations(equipment: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per asset and non-null installation date, with ``attributes`` as of that date."""
    keys = ["id", "data_instalacao"]
    valid_df = equipment.select(*EQUIPMENT.column_names).dropna(subset=keys)
    return keep_latest(valid_df, keys, columns=[*keys, *attributes]).withColumnRenamed(
        "id", "equipamento_id"
    )


def build_attribute_history(equipment: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) that tracks each asset's sector and criticality.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    """
    asset_window = Window.partitionBy("equipamento_id").orderBy("data_instalacao")
    tracked_values = F.struct(*TRACKED_ATTRIBUTES)
    valid_to = F.lead("data_instalacao").over(asset_window)
    return (
        installations(equipment, *TRACKED_ATTRIBUTES)
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(asset_window)),
        )
        .filter("changed")
        .select(
            "equipamento_id",
            F.row_number().over(asset_window).alias("version_no"),
            *TRACKED_ATTRIBUTES,
            F.col("data_instalacao").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
