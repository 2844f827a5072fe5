"""Streaming jobs that process work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from millwright.incremental.marts import IncrementalDowntime
from millwright.models.current import current_equipment, current_technicians
from millwright.operators.lookup import lookup
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS
from millwright.sources.scratch import materialize
from millwright.streaming.sinks import append_to, for_each_batch


class OrderEnrichment:
    """Enriches every streamed order row, including duplicates, with equipment and technician attributes.

    The current rows of the master tables are materialized once, when the job is created, rather than per micro-batch.
    """

    ORDER_COLUMNS = ("id", "equipamento_id", "tecnico_id", "data_abertura", "status")
    EQUIPMENT_COLUMNS = ("tag_ativo", "setor", "criticidade")
    TECHNICIAN_COLUMNS = ("especialidade", "nivel_experiencia")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        equipment: DataFrame,
        technicians: DataFrame,
    ):
        self.spark = spark
        self.folder = folder
        self.assets = materialize(
            current_equipment(equipment, *self.EQUIPMENT_COLUMNS), "assets"
        )
        self.people = materialize(
            current_technicians(technicians, *self.TECHNICIAN_COLUMNS), "technicians"
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        with_equipment = lookup(
            orders.select(*self.ORDER_COLUMNS), self.assets, ["equipamento_id"]
        )
        return append_to(
            f"{self.folder}/enriched",
            lookup(with_equipment, self.people, ["tecnico_id"]),
            self.folder,
        )

    def read(self) -> DataFrame:
        sources = {
            ORDERS: self.ORDER_COLUMNS,
            EQUIPMENT: self.EQUIPMENT_COLUMNS,
            TECHNICIANS: self.TECHNICIAN_COLUMNS,
        }
        schema = StructType(
            [
                table.schema[column]
                for table, columns in sources.items()
                for column in columns
            ]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/enriched")


class LiveDowntime:
    """Maintains downtime and repair time per asset from a stream in which newer order versions replace older ones.

    Streaming aggregations cannot retract rows, so each micro-batch is applied through :class:`IncrementalDowntime`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.mart = IncrementalDowntime(spark, folder)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return for_each_batch(orders, self.folder, self.mart.apply)

    def read(self) -> DataFrame:
        return self.mart.read()
