"""Merges and incremental builds over the tables in a data directory.

Each writes its target to a new directory at ``location``, which defaults to one under the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.incremental.closes import close_months
from millwright.incremental.compaction import HISTORY_LAYER, compact_table
from millwright.incremental.marts import IncrementalCostMart
from millwright.incremental.merge import CurrentRecords
from millwright.incremental.restatements import compute_cost_changes
from millwright.ingestion.feed import filter_conforming_records
from millwright.ingestion.validation import get_accepted_records
from millwright.models.history import build_attribute_history
from millwright.operators.batches import split_into_batches
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import EQUIPMENT, LANDING_FILES, ORDERS, RAW_ORDER_RECORDS
from millwright.session import run_concurrently
from millwright.sources.scratch import new_scratch_dir, temporary_results
from millwright.sources.tables import read_table, read_tables
from millwright.sources.warehouse import Warehouse

BATCHES = 3


def _merge_waiting_files(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    batch_count: int,
    location: str | None,
) -> DataFrame:
    """Seed a target from staging, merge the accepted files in batches, then replay the first batch."""
    staged_df, files_df = read_tables(spark, data_dir, spec, LANDING_FILES)
    target = CurrentRecords(
        spark, location or new_scratch_dir(spark, f"current-{spec.name}"), spec
    )
    target.merge(0, staged_df)
    with temporary_results(spark):
        batches = split_into_batches(
            get_accepted_records(files_df, spec), batch_count, "source_file"
        )
        for batch_id, batch_df in enumerate([*batches, batches[0]], start=1):
            target.merge(batch_id, batch_df)
    return target.with_outcomes(since=1)


def merge_work_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert pending order files into the current orders and return each order with its merge outcome."""
    return _merge_waiting_files(spark, data_dir, ORDERS, BATCHES, location).drop(
        "previous"
    )


def merge_equipment_register(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert pending equipment files into the register and return each asset with its outcome and previous sector."""
    merged_df = _merge_waiting_files(spark, data_dir, EQUIPMENT, 1, location)
    return merged_df.withColumn("previous_setor", F.col("previous.setor")).drop(
        "previous"
    )


def incremental_cost_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the cost mart incrementally, simulating a mid-batch interruption and a replay of a committed batch."""
    orders_df, equipment_df = read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    batches = split_into_batches(orders_df, BATCHES, "id", *ORDERS.newest_by)
    mart_dir = location or new_scratch_dir(spark, "cost-mart")

    interrupted_mart = IncrementalCostMart(spark, mart_dir, equipment_df)
    interrupted_mart.apply(0, batches[0])
    interrupted_mart.orders.merge(1, batches[1])

    resumed_mart = IncrementalCostMart(spark, mart_dir, equipment_df)
    for batch_id, batch_df in enumerate(batches):
        resumed_mart.apply(batch_id, batch_df)
    return resumed_mart.read()


def cost_mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the pending files would change the cost mart, to identify restated months in advance."""
    orders_df, equipment_df, files_df = read_tables(
        spark, data_dir, ORDERS, EQUIPMENT, LANDING_FILES
    )
    incoming_dfs = run_concurrently(
        spark, lambda spec: get_accepted_records(files_df, spec), [ORDERS, EQUIPMENT]
    )
    return compute_cost_changes(orders_df, equipment_df, *incoming_dfs)


def month_end_cost_closes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the cost mart at the end of each month in which order records arrived, and return all snapshots."""
    records_df, equipment_df = read_tables(
        spark, data_dir, RAW_ORDER_RECORDS, EQUIPMENT
    )
    return close_months(
        warehouse or Warehouse.sandbox(spark),
        filter_conforming_records(records_df, ORDERS),
        equipment_df,
    )


def compact_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current and superseded versions of each order separately, and return the current rows."""
    return compact_table(
        Warehouse.of_session(spark), read_table(spark, data_dir, ORDERS), ORDERS
    ).current


def equipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each asset's sector and criticality."""
    periods_df = build_attribute_history(read_table(spark, data_dir, EQUIPMENT))
    description = (
        "One row for each period in which an asset kept its sector and its criticality."
    )
    return Warehouse.of_session(spark).replace(
        HISTORY_LAYER, "equipment_periods", periods_df, description
    )
