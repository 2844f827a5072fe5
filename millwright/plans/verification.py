"""Validation of published warehouse tables, to detect corrupt or stale marts without a rebuild."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from millwright.ingestion.staging import StagingArea
from millwright.plans.build import row_counts
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.quality.checks import record_failures
from millwright.quality.reconciliation import count_differences
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import STAGING_TABLES
from millwright.sources.tables import create_small_dataframe
from millwright.sources.warehouse import Warehouse

_REPORT_SCHEMA = "table_name string, column_name string, test_name string, rows_checked long, failures long, passed boolean"


def check_warehouse(
    warehouse: Warehouse,
    project: Project = STANDARD_PROJECT,
    sources: Iterable[TableSpec] = STAGING_TABLES,
) -> DataFrame:
    """Run all project checks on the published tables, and reconcile each mart's order count with staging.

    The checked tables are not modified. ``quality.test_violations`` is overwritten with the project checks' violations.
    """
    staging = StagingArea(warehouse, sources)
    project = project.with_sources(staging.specs.values())
    checked_tables = {check.table for check in project.checks}
    models = {
        name: warehouse.read(model.layer, name)
        for name, model in project.models.items()
        if name in checked_tables
    }
    tables = {**staging.read(), **models}
    failures = record_failures(warehouse, project.checks, tables)
    results = [
        (check.table, check.column, check.kind, count)
        for check, count in failures.items()
    ]
    results += [
        (mart, column, "matches_staging", diff)
        for (mart, column), diff in count_differences(tables).items()
    ]
    table_counts = row_counts(tables)
    return create_small_dataframe(
        warehouse.spark,
        ((*key, table_counts[key[0]], count, not count) for *key, count in results),
        _REPORT_SCHEMA,
    )
