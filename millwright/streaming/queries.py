"""Queries that replay a data directory's tables through the streaming jobs, restarting the job between batches.

Each job stores its checkpoint and output in the new directory given by ``location``, which defaults to one under the
shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.ingestion.loader import Loader
from millwright.models.catalog import COST_MART
from millwright.operators.batches import split_into_batches
from millwright.schema.tables import (
    AUDIT_LOG,
    EQUIPMENT,
    FILE_ARRIVALS,
    LANDING_FILES,
    ORDERS,
    TECHNICIANS,
)
from millwright.sources.files import RestoredStore
from millwright.sources.scratch import new_scratch_dir
from millwright.sources.tables import read_staging, read_table, read_tables
from millwright.streaming.audit import ArrivalAttempts, LoadErrorRates
from millwright.streaming.notifications import (
    FirstArrivals,
    TriggerWindows,
    UploadBursts,
)
from millwright.streaming.orders import LiveDowntime, OrderEnrichment
from millwright.streaming.refresh import RefreshOnArrival
from millwright.streaming.replay import NUM_BATCHES, run_available_now, replay


def stream_trigger_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return one scheduled refresh for each 30-second window in which a file was uploaded."""
    job = TriggerWindows(spark, location or new_scratch_dir(spark, "trigger-windows"))
    replay(job.writer, read_tables(spark, data_dir, FILE_ARRIVALS))
    return job.read()


def stream_first_arrival_per_window(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the first notification seen for each 30-second window."""
    job = FirstArrivals(spark, location or new_scratch_dir(spark, "first-arrivals"))
    replay(job.writer, read_tables(spark, data_dir, FILE_ARRIVALS))
    return job.read()


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return upload bursts and the number of refreshes each one triggered."""
    job = UploadBursts(spark, location or new_scratch_dir(spark, "upload-bursts"))
    replay(job.writer, read_tables(spark, data_dir, FILE_ARRIVALS))
    return job.read()


def stream_load_error_rate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each table's load error rate over a one-hour window that slides every 15 minutes."""
    job = LoadErrorRates(spark, location or new_scratch_dir(spark, "load-error-rates"))
    replay(job.writer, read_tables(spark, data_dir, AUDIT_LOG))
    return job.read()


def stream_arrivals_matched_to_attempts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Left-join each upload to its load attempts within 30 minutes, with nulls for unmatched uploads."""
    job = ArrivalAttempts(spark, location or new_scratch_dir(spark, "arrival-attempts"))
    replay(job.writer, read_tables(spark, data_dir, FILE_ARRIVALS, AUDIT_LOG))
    return job.read()


def stream_enrich_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Enrich every staged order row with equipment and technician attributes."""
    orders, equipment, technicians = read_tables(
        spark, data_dir, ORDERS, EQUIPMENT, TECHNICIANS
    )
    job = OrderEnrichment(
        spark,
        location or new_scratch_dir(spark, "order-enrichment"),
        equipment,
        technicians,
    )
    replay(job.writer, [orders])
    return job.read()


def stream_equipment_downtime(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return downtime and repair time per asset, updated incrementally as newer order versions replace older ones."""
    job = LiveDowntime(spark, location or new_scratch_dir(spark, "live-downtime"))
    replay(job.writer, read_tables(spark, data_dir, ORDERS))
    return job.read()


def stream_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload landing files to a watched directory in batches, refresh sandbox tables, and return the cost mart."""
    store = RestoredStore(spark)
    folder = new_scratch_dir(spark, "refresh-on-arrival")
    warehouse = Loader.in_sandbox(store, read_staging(spark, data_dir)).warehouse
    for batch in split_into_batches(
        store.with_paths(read_table(spark, data_dir, LANDING_FILES)),
        NUM_BATCHES,
        "name",
    ):
        store.restore(batch)
        run_available_now(
            RefreshOnArrival(Loader(store, warehouse), folder, keep_going=True).writer()
        )
    return warehouse.read(COST_MART.layer, COST_MART.name)
