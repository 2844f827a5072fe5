"""Marts updated incrementally from batches of order versions, with the same results as a full rebuild."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.orders import (
    is_corrective,
    opening_month,
    order_cost,
    repair_hours,
)
from millwright.incremental.merge import CurrentRecords
from millwright.incremental.totals import RetractableTotals, count_of, mean_of, sum_of
from millwright.ingestion.staging import StagingArea
from millwright.models.marts import COST_INPUTS, DOWNTIME_INPUTS
from millwright.operators.lookup import lookup
from millwright.schema.tables import EQUIPMENT, ORDERS
from millwright.sources.keyed import SIGN
from millwright.sources.scratch import temporary_results


class IncrementalMart(ABC):
    """Base class for marts that store current orders and their aggregates under one folder.

    Each batch is first upserted into the orders table, which records each new version with the one it replaces.
    The totals then add the new version and retract the old one. If a job stops between the two steps, retrying the
    batch reuses the stored changes and only updates the totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_cols: Sequence[str],
        group_schema: str,
        measure_cols: Sequence[str],
    ):
        self.orders = CurrentRecords(spark, f"{folder}/orders", ORDERS, input_cols)
        self.totals = RetractableTotals(
            spark, f"{folder}/totals", group_schema, measure_cols
        )

    def next_batch(self) -> int:
        """Return the ID of the first batch that has not been fully applied."""
        return self.totals.table.next_batch()

    def apply(self, batch_id: int, orders: DataFrame) -> None:
        """Apply a batch of staged order rows, skipping batch IDs that have already been applied."""
        if batch_id >= self.next_batch():
            with temporary_results(orders.sparkSession):
                changes = self._with_groups_and_amounts(
                    self.orders.merge(batch_id, orders)
                )
                self.totals.apply(batch_id, changes, self._present_rows)

    def catch_up(self, staging: StagingArea) -> None:
        """Apply staging loads added since the last call. A mart updated this way must not receive other batches."""
        handlers = self._handlers()
        loads = staging.loads(handlers)
        for batch_id in range(self.next_batch(), len(loads)):
            load_id, table = loads[batch_id]
            handlers[table](batch_id, staging.tables[table].read(load_id))

    def _handlers(self) -> dict[str, Callable[[int, DataFrame], None]]:
        """Map each source staging table to the method that applies a batch of its rows."""
        return {ORDERS.name: self.apply}

    def _present_rows(self) -> DataFrame:
        return self._with_groups_and_amounts(self.orders.read())

    @abstractmethod
    def _with_groups_and_amounts(self, orders: DataFrame) -> DataFrame:
        """Add the grouping and measure columns used by the totals."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the mart as of the last fully applied batch."""


class IncrementalCostMart(IncrementalMart):
    """Incrementally updated cost mart.

    Keeps its own asset table so that an order is always retracted from the group it was added to.
    ``equipment`` seeds that table on first use only; apply later records with :meth:`apply_equipment`.
    """

    def __init__(self, spark: SparkSession, folder: str, equipment: DataFrame):
        group_schema = "setor string, ano_mes date, tipo_manutencao string"
        super().__init__(
            spark,
            folder,
            COST_INPUTS,
            group_schema,
            ["custo_pecas", "custo_mao_obra", "cost"],
        )
        self.assets = CurrentRecords(spark, f"{folder}/assets", EQUIPMENT, ["setor"])
        self.assets.merge(0, equipment)

    def apply_equipment(self, batch_id: int, equipment: DataFrame) -> None:
        """Apply a batch of equipment records, reassigning all of an asset's orders when its sector changes."""
        if batch_id < self.next_batch():
            return
        old_sector, new_sector = (
            F.max(F.when(F.col(SIGN) == sign, F.col("setor"))) for sign in (-1, 1)
        )
        sector_changes = (
            self.assets.merge(batch_id + 1, equipment)
            .groupBy(F.col("id").alias("equipamento_id"))
            .agg(old_sector.alias("leaving"), new_sector.alias("entering"))
            .filter(~F.col("leaving").eqNullSafe(F.col("entering")))
        )
        signed_sectors = F.explode(
            F.create_map(F.lit(-1), "leaving", F.lit(1), "entering")
        ).alias(SIGN, "setor")
        order_changes = lookup(
            self.orders.read(), sector_changes, ["equipamento_id"], "inner"
        ).select("*", signed_sectors)
        with temporary_results(equipment.sparkSession):
            self.totals.apply(
                batch_id, self._with_month_and_cost(order_changes), self._present_rows
            )

    def _handlers(self) -> dict[str, Callable[[int, DataFrame], None]]:
        return {**super()._handlers(), EQUIPMENT.name: self.apply_equipment}

    def _with_groups_and_amounts(self, orders: DataFrame) -> DataFrame:
        sectors = self.assets.read().select(
            F.col("id").alias("equipamento_id"), "setor"
        )
        return self._with_month_and_cost(lookup(orders, sectors, ["equipamento_id"]))

    @staticmethod
    def _with_month_and_cost(orders: DataFrame) -> DataFrame:
        return orders.withColumns({"ano_mes": opening_month(), "cost": order_cost()})

    def read(self) -> DataFrame:
        return self.totals.table.read().select(
            *self.totals.keys,
            F.col("rows").alias("total_os"),
            sum_of("custo_pecas").alias("custo_pecas_total"),
            sum_of("custo_mao_obra").alias("custo_mao_obra_total"),
            sum_of("cost").alias("custo_total"),
            mean_of("cost").alias("custo_medio_por_os"),
        )


class IncrementalDowntime(IncrementalMart):
    """Incrementally updated downtime and repair time per asset. Reassigning an order moves its hours to the new asset."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            DOWNTIME_INPUTS,
            "equipamento_id long",
            ["horas_parada", "repair", "failure"],
        )

    def _with_groups_and_amounts(self, orders: DataFrame) -> DataFrame:
        return orders.withColumns(
            {"repair": repair_hours(), "failure": F.when(is_corrective(), 1)}
        )

    def read(self) -> DataFrame:
        return self.totals.table.read().select(
            "equipamento_id",
            F.col("rows").alias("total_os"),
            count_of("failure").alias("total_os_corretivas"),
            sum_of("horas_parada").alias("horas_parada_total"),
            mean_of("repair").alias("mttr"),
            (count_of("failure") / F.col("rows")).alias("taxa_recorrencia"),
        )
