"""Month-end snapshots of the cost mart, so figures can be reproduced as originally reported."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.orders import opening_month, order_cost
from millwright.functions.times import utc_date
from millwright.incremental.compaction import HISTORY_LAYER
from millwright.models.catalog import COLUMN_DESCRIPTIONS
from millwright.models.current import with_equipment
from millwright.models.marts import COST_INPUTS
from millwright.operators.latest import (
    required_dedup_columns,
    keep_latest,
    version_order,
)
from millwright.schema.declaration import ColumnSpec, TableSpec
from millwright.schema.tables import DATE, INTEGER, NUMBER, ORDERS, TEXT
from millwright.sources.scratch import materialize_with_metrics, temporary_results
from millwright.sources.warehouse import AppendOnlyTable, Warehouse, new_load_id

_GROUP_COLUMNS = {"setor": TEXT, "ano_mes": DATE, "tipo_manutencao": TEXT}
_MEASURE_COLUMNS = {
    "total_os": INTEGER,
    "custo_pecas_total": NUMBER,
    "custo_mao_obra_total": NUMBER,
    "custo_total": NUMBER,
}

COST_CLOSES = TableSpec(
    "cost_closes",
    "The cost mart as it stood at the end of each month in which orders were received.",
    (
        ColumnSpec(
            "close_month",
            DATE,
            "First day of the month at whose end the figures were frozen.",
        ),
        *(
            ColumnSpec(name, data_type, COLUMN_DESCRIPTIONS[name], required=False)
            for name, data_type in {
                **_GROUP_COLUMNS,
                **_MEASURE_COLUMNS,
                "custo_medio_por_os": NUMBER,
            }.items()
        ),
    ),
)


def close_months(
    warehouse: Warehouse,
    deliveries: DataFrame,
    equipment: DataFrame,
    through: date = date.max,
) -> DataFrame:
    """Snapshot each month up to ``through`` in which orders were received, and return all snapshots.

    ``deliveries`` holds typed order rows with their ``received_ts``. Closed months are immutable, so set ``through``
    to the last complete month if data is still arriving.
    """
    snapshots = AppendOnlyTable(warehouse, HISTORY_LAYER, COST_CLOSES)
    snapshots.publish(snapshots.written_loads())
    columns = required_dedup_columns(
        ORDERS.column_names, [*ORDERS.keys, *ORDERS.newest_by], COST_INPUTS
    )
    received = deliveries.select(
        F.trunc(utc_date("received_ts"), "month").alias("known_from"), *columns
    )
    with temporary_results(warehouse.spark):
        latest_per_month = keep_latest(received, ["id", "known_from"], ORDERS.newest_by)
        versions, (months,) = materialize_with_metrics(
            latest_per_month,
            "monthly-versions",
            F.collect_set(F.unix_date("known_from")),
        )
        closed_months = {
            day
            for (day,) in snapshots.read()
            .select(F.unix_date("close_month"))
            .distinct()
            .collect()
        }
        if pending_months := sorted(
            day
            for day in set(months) - closed_months
            if day <= (through - date(1970, 1, 1)).days
        ):
            load_id = new_load_id()
            snapshots.write(
                load_id,
                _build_month_end_snapshots(
                    versions, equipment, pending_months
                ).sortWithinPartitions("close_month"),
            )
            snapshots.publish([load_id])
    return snapshots.read()


def _build_month_end_snapshots(
    versions: DataFrame, equipment: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Build cost mart snapshots for ``months`` (as epoch days) from each order's latest version per receipt month.

    A version is valid from its receipt until a higher-ranked one arrives. Versions are pre-aggregated by validity
    interval, so only the totals are exploded across snapshot months. Each order has at most one row per month, which
    bounds the window partition size.
    """
    latest_first = version_order(
        versions.drop("known_from").columns, ORDERS.keys, ORDERS.newest_by
    )
    newer_window = (
        Window.partitionBy("id")
        .orderBy(*latest_first, "known_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_from = F.coalesce(F.min("known_from").over(newer_window), F.lit(date.max))
    effective_versions = versions.withColumn("replaced_from", replaced_from).filter(
        "known_from < replaced_from"
    )
    enriched = with_equipment(effective_versions, equipment, "setor").withColumn(
        "ano_mes", opening_month()
    )
    interval_totals = enriched.groupBy(
        "known_from", "replaced_from", *_GROUP_COLUMNS
    ).agg(
        F.count("*").alias("total_os"),
        F.sum("custo_pecas").alias("custo_pecas_total"),
        F.sum("custo_mao_obra").alias("custo_mao_obra_total"),
        F.sum(order_cost()).alias("custo_total"),
        F.count(order_cost()).alias("costed"),
    )
    month_starts = F.transform(F.lit(list(months)), F.date_from_unix_date)
    valid_months = F.filter(
        month_starts,
        lambda month: (month >= F.col("known_from")) & (month < F.col("replaced_from")),
    )
    return (
        interval_totals.withColumn("close_month", F.explode(valid_months))
        .groupBy("close_month", *_GROUP_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
            F.try_divide(F.sum("custo_total"), F.sum("costed")).alias(
                "custo_medio_por_os"
            ),
        )
    )
