"""Entry points that run builds and refreshes on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.ingestion.layout import DEFAULT_LAYOUT
from millwright.ingestion.loader import Loader
from millwright.models.catalog import DOWNTIME_MART, TECHNICIAN_MART
from millwright.models.marts import sort_by_downtime_desc
from millwright.plans.build import (
    build_from_passing_rows,
    build_models,
    describe_published,
    row_counts,
)
from millwright.plans.kpi_tables import KPI_MODELS, PROJECT_WITH_KPIS
from millwright.plans.recovery import Recovery
from millwright.plans.refresh import refresh
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import FORMER_ORDERS, LANDING_FILES
from millwright.sources.files import RestoredStore
from millwright.sources.tables import read_staging, read_table, create_small_dataframe
from millwright.sources.warehouse import Warehouse


def build_models_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the models whose sources pass their checks, and report the status of all six models."""
    return build_models(
        Warehouse.of_session(spark), read_staging(spark, data_dir)
    ).summary(spark)


def publish_documented_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six models with warn-only checks, and describe the published tables.

    The build runs twice, so the row counts also show that it is idempotent: it overwrites rather than appends.
    """
    warehouse = Warehouse.of_session(spark)
    staged = read_staging(spark, data_dir)
    build_models(warehouse, staged, gated=False)
    build_models(warehouse, staged, gated=False)
    return describe_published(warehouse)


def publish_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, publish the eleven KPIs from the enriched orders table, and count each KPI table's rows."""
    warehouse = Warehouse.of_session(spark)
    built = build_models(
        warehouse, read_staging(spark, data_dir), gated=False, project=PROJECT_WITH_KPIS
    ).built
    counts = row_counts(
        {
            warehouse.table_name(model.layer, model.name): built[model.name]
            for model in KPI_MODELS
        }
    )
    return create_small_dataframe(
        spark, counts.items(), "table_name string, row_count long"
    )


def quarantine_then_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that would block the build, build from the rest, and return the technician mart."""
    report = build_from_passing_rows(
        Warehouse.of_session(spark), read_staging(spark, data_dir)
    )
    return report.built[TECHNICIAN_MART.name]


def refresh_blocking_on_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default refresh in a sandbox, and report each staging table's growth and whether the build started."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    loader = Loader.in_sandbox(store, read_staging(spark, data_dir))
    counts_before = row_counts(loader.staging.read())
    report = refresh(loader)
    counts_after = row_counts(loader.staging.read())

    status = "error" if report.load.files_failed else "ok"
    build_started = report.build is not None
    return create_small_dataframe(
        spark,
        (
            (
                name,
                counts_before[name],
                load.files_loaded,
                load.files_failed,
                counts_after[name],
                status,
                build_started,
            )
            for name, load in report.load.tables.items()
        ),
        "table_name string, rows_before long, files_loaded long, files_failed long, rows_after long, "
        "load_status string, rebuild_started boolean",
    )


def refresh_marts_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh in a sandbox, continuing past rejected files and failed checks, and return the downtime mart."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    loader = Loader.in_sandbox(store, read_staging(spark, data_dir))
    return sort_by_downtime_desc(
        refresh(loader, keep_going=True).build.built[DOWNTIME_MART.name]
    )


def refresh_with_added_table(
    spark: SparkSession, data_dir: str, extra_table: TableSpec = FORMER_ORDERS
) -> DataFrame:
    """Refresh in a sandbox with an extra source table, and report each source check with its table's load metrics."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    loader = Loader.in_sandbox(
        store, read_staging(spark, data_dir), DEFAULT_LAYOUT.with_tables(extra_table)
    )
    report = refresh(loader, keep_going=True)
    table_counts = row_counts(loader.staging.read())
    rows = []
    for check in report.build.project.source_checks:
        load = report.load.tables[check.table]
        failures = report.build.failures[check]
        metrics = (
            load.files_loaded,
            load.files_failed,
            table_counts[check.table],
            failures,
        )
        rows.append((check.table, check.column, check.kind, *metrics, not failures))
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, column_name string, test_name string, files_loaded long, files_failed long, "
        "rows_checked long, failures long, passed boolean",
    )


def recover_blocked_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a sandbox, run a blocked refresh, quarantine the bad files and rows, retry, and report counts per table."""
    store = RestoredStore.of(read_table(spark, data_dir, LANDING_FILES))
    loader = Loader.in_sandbox(store, read_staging(spark, data_dir))
    recovery = Recovery(loader)
    recovery.sort_rows()
    refresh(loader)
    released_counts = recovery.recover()
    built = refresh(loader).build.built

    file_counts = dict(recovery.files_set_aside().collect())
    quarantine_counts = row_counts(
        {name: table.read() for name, table in recovery.quarantine.items()}
    )
    metrics = {
        name: (file_counts.get(name, 0), released_counts[name], quarantine_counts[name])
        for name in quarantine_counts
    }
    table_counts = row_counts({**loader.staging.read(), **built})
    return create_small_dataframe(
        spark,
        (
            (name, row_count, *metrics.get(name, [None] * 3))
            for name, row_count in table_counts.items()
        ),
        "table_name string, row_count long, files_set_aside long, rows_released long, rows_quarantined long",
    )
