"""Ingestion jobs and landing zone reports that run on the tables in a data directory.

The directory holds the landing store as a snapshot table. Jobs that list or move files restore it to a separate
directory and load into a sandbox warehouse, so the snapshot and any live tables are not modified.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.ingestion import feed, reports
from millwright.ingestion.conform import NullPolicy
from millwright.ingestion.layout import LandingLayout
from millwright.ingestion.loader import Loader
from millwright.ingestion.restore import restore_staging
from millwright.ingestion.staging import StagingArea
from millwright.operators.union import union_all
from millwright.periods import AS_OF_TIME
from millwright.schema import labels
from millwright.schema.tables import AUDIT_LOG, LANDING_FILES, ORDERS, RAW_ORDER_RECORDS
from millwright.sources.files import RestoredStore
from millwright.sources.scratch import materialize
from millwright.sources.tables import read_table, read_tables
from millwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_landing_files(
    spark: SparkSession, data_dir: str, run_ts: datetime = AS_OF_TIME
) -> DataFrame:
    """Load the incoming files for all four tables, archive the accepted ones, and return the run's audit rows."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    return Loader(store, Warehouse.sandbox(spark)).run(run_ts).audit


def ingest_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming work order files into an empty staging table and return that table."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    loader = Loader(store, Warehouse.sandbox(spark), LandingLayout(tables=(ORDERS,)))
    loader.run()
    return loader.staging.read()[ORDERS.name]


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, run_ts: datetime = AS_OF_TIME
) -> DataFrame:
    """Simulate crash recovery: one run stops between writing rows and committing them, then two more runs complete.

    Staging starts with empty tables and the existing audit log. The result shows whether each incoming file was
    skipped as already loaded, newly loaded, or rejected, along with its final row count in staging.
    """
    snapshot, audit_log = read_tables(spark, data_dir, LANDING_FILES, AUDIT_LOG)
    store = RestoredStore.of(snapshot)
    warehouse = Warehouse.sandbox(spark)
    interrupted_loader = Loader(store, warehouse)
    interrupted_loader.staging.adopt({}, audit_log)
    files = interrupted_loader.stage().manifest.files

    retry_loader = Loader(store, warehouse)
    second_run = retry_loader.run(run_ts).audit.select("source_file", "status")
    last_run = retry_loader.run(run_ts + timedelta(minutes=1)).audit.select(
        "source_file", F.lit(True).alias("tried")
    )

    staged_rows = union_all(
        table.read().select("source_file")
        for table in retry_loader.staging.tables.values()
    )
    outcome = (
        F.when(F.col("loaded"), "SKIPPED")
        .when(F.col("status") == labels.SUCCESS, "LOADED")
        .otherwise("FAILED")
    )
    for file_stats in (
        second_run,
        last_run,
        staged_rows.groupBy("source_file").count(),
    ):
        files = files.join(file_stats, "source_file", "left")
    return files.select(
        "name",
        "table_name",
        outcome.alias("outcome"),
        F.zeroifnull("count").alias("rows_staged"),
        F.isnotnull("tried").alias("tried_in_last_run"),
    )


def restore_staging_from_archive(
    spark: SparkSession, data_dir: str, as_of_ts: datetime = AS_OF_TIME
) -> DataFrame:
    """Restore all four staging tables from the archive and return the orders with their lineage columns."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    orders = (
        restore_staging(store, Warehouse.sandbox(spark), as_of_ts)
        .tables[ORDERS.name]
        .read()
    )
    return orders.select(
        "archive_name", "record_no", "source_file", "archived_ts", *ORDERS.column_names
    )


def landing_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entire landing store and classify each object before parsing.

    File systems have no placeholder objects for folders, so those are read directly from the snapshot.
    """
    snapshot = read_table(spark, data_dir, LANDING_FILES)
    store = RestoredStore.of(snapshot)
    placeholders = snapshot.filter(F.col("name").endswith("/")).select(
        "name", F.length("content").alias("size_bytes")
    )
    return reports.classify_landing_objects(
        store, materialize(union_all([store.list(), placeholders]), "listing")
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that the next run needs to load."""
    return reports.find_pending_files(
        *read_tables(spark, data_dir, LANDING_FILES, AUDIT_LOG)
    )


def archive_manifest(
    spark: SparkSession, data_dir: str, archived_at: datetime = AS_OF_TIME
) -> DataFrame:
    """Return the timestamped archive name that each incoming JSON file gets once it is loaded."""
    return reports.build_archive_names(
        read_table(spark, data_dir, LANDING_FILES), archived_at
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming files whose content duplicates an earlier upload."""
    return reports.find_duplicate_uploads(read_table(spark, data_dir, LANDING_FILES))


def rejected_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report every validation error per incoming file, so they can all be fixed at once."""
    return reports.summarize_load_errors(read_table(spark, data_dir, LANDING_FILES))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming files with the declared schema to reveal new, renamed or missing fields and type changes."""
    return reports.detect_schema_drift(read_table(spark, data_dir, LANDING_FILES))


def reconcile_archive_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived file has an audit entry that matches its actual record count."""
    return reports.reconcile_archive_counts(
        *read_tables(spark, data_dir, LANDING_FILES, AUDIT_LOG)
    )


def lenient_date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the opening and completion dates of each raw order record, accepting any supported source format."""
    date_cols = ["data_abertura", "data_conclusao"]
    return feed.cast_dates(
        read_table(spark, data_dir, RAW_ORDER_RECORDS).select("record_id", *date_cols),
        date_cols,
    )


def conform_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order records to the schema, write clean and quarantined records separately, and return both."""
    records = read_table(spark, data_dir, RAW_ORDER_RECORDS)
    split = feed.split_clean_and_quarantine(
        Warehouse.of_session(spark), "order_records", records, ORDERS
    )
    columns = [
        "record_id",
        *ORDERS.column_names,
        "failed_columns",
        "missing_columns",
        "conforms",
    ]
    return union_all([split.clean, split.quarantined]).select(*columns)


def nullability_relaxation(
    spark: SparkSession, data_dir: str, run_ts: datetime = AS_OF_TIME
) -> DataFrame:
    """Compare the strict and relaxed null policies for each raw order file, then load with the relaxed policy."""
    records = read_table(spark, data_dir, RAW_ORDER_RECORDS)
    validation_results = materialize(
        feed.validate_source_files(records, ORDERS), "assessed-deliveries"
    )
    staging = StagingArea(Warehouse.sandbox(spark), [ORDERS])
    report = feed.load_source_files(
        staging, records, validation_results, ORDERS, NullPolicy.RELAXED, run_ts
    )
    if relaxed_cols := report.tables[ORDERS.name].relaxed_columns:
        log.warning(
            "the load put nulls into required columns of %s: %s",
            ORDERS.name,
            ", ".join(relaxed_cols),
        )
    return validation_results
