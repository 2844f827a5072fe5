"""The warehouse build: check the sources, replace the models in dependency order, then check the marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.catalog import MARTS, Model
from millwright.operators.union import union_all
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.quality.checks import Check, RowCheck, count_failures
from millwright.quality.quarantine import quarantine_failures
from millwright.session import run_concurrently
from millwright.sources.tables import Tables, create_small_dataframe
from millwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Build results: ``built`` maps model names to published tables, and ``failures`` has a count per check run."""

    project: Project
    built: Tables
    failures: Mapping[Check, int]

    @property
    def failed_checks(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its build status, row count and failed check counts."""
        rows, counts = [], row_counts(self.built)
        for model in self.project.models.values():
            is_built, sources = model.name in self.built, self.project.staging_sources(
                model.name
            )
            failed_source_checks = sum(
                check.table in sources for check in self.failed_checks
            )
            failed_model_checks = sum(
                check.table == model.name for check in self.failed_checks
            )
            failed_mart_checks = (
                failed_model_checks if is_built and model.layer == MARTS else None
            )
            status = "BUILT" if is_built else "SKIPPED"
            rows.append(
                (
                    model.name,
                    model.layer,
                    status,
                    failed_source_checks,
                    counts.get(model.name),
                    failed_mart_checks,
                )
            )
        return create_small_dataframe(
            spark,
            rows,
            "model string, layer string, status string, failed_source_checks long, row_count long, "
            "failed_mart_checks long",
        )


def build_models(
    warehouse: Warehouse,
    staged: Tables,
    gated: bool = True,
    project: Project = STANDARD_PROJECT,
) -> BuildReport:
    """Rebuild the model tables from staging. Downstream models read the published tables of upstream ones.

    When ``gated``, a failed source check skips every model downstream of that source and leaves its table unchanged.
    Otherwise failures are only logged as warnings. Mart checks run after the write and never roll it back.
    """
    failures = count_failures(project.source_checks, staged)
    failed_sources = {
        check.table for check, count in failures.items() if count and gated
    }
    skipped = [
        name
        for name in project.models
        if failed_sources & project.staging_sources(name)
    ]
    built = {}

    def publish(model: Model) -> tuple[str, DataFrame]:
        return model.name, model.publish(warehouse, model.rows({**staged, **built}))

    for step in project.steps:
        built.update(
            run_concurrently(
                warehouse.spark,
                publish,
                [model for model in step if model.name not in skipped],
            )
        )
    failures |= count_failures(
        [check for check in project.checks if check.table in built], {**staged, **built}
    )

    report = BuildReport(project, built, failures)
    for check in report.failed_checks:
        log.warning("%s failed %d time(s)", check, failures[check])
    if skipped:
        log.error(
            "not rebuilt, because their sources failed checks: %s", ", ".join(skipped)
        )
    return report


def build_from_passing_rows(
    warehouse: Warehouse, staged: Tables, project: Project = STANDARD_PROJECT
) -> BuildReport:
    """Quarantine the staged rows that fail a source check, and run the gated build on the rest.

    If an order's latest version is quarantined, the build falls back to its latest valid version.
    """
    row_checks = [
        check for check in project.source_checks if isinstance(check, RowCheck)
    ]
    splits = quarantine_failures(warehouse, staged, row_checks)
    return build_models(
        warehouse,
        {name: split.clean for name, split in splits.items()},
        project=project,
    )


def describe_published(
    warehouse: Warehouse, project: Project = STANDARD_PROJECT
) -> DataFrame:
    """Return the row count, column count and catalog documentation coverage of each model's table."""
    spark = warehouse.spark
    names = [
        warehouse.table_name(model.layer, model.name)
        for model in project.models.values()
    ]
    tables = {name: spark.table(name) for name in names}
    counts, rows = row_counts(tables), []
    for name, df in tables.items():
        comment_count = sum(bool(field.metadata.get("comment")) for field in df.schema)
        rows.append(
            (
                name,
                counts[name],
                len(df.columns),
                comment_count,
                bool(spark.catalog.getTable(name).description),
            )
        )
    schema = "table_name string, row_count long, column_count int, described_columns int, table_described boolean"
    return create_small_dataframe(spark, rows, schema)


def row_counts(tables: Tables) -> dict[str, int]:
    """Count the rows of each table in a single query."""
    count_dfs = [
        df.agg(F.lit(name).alias("name"), F.count("*").alias("rows"))
        for name, df in tables.items()
    ]
    return dict(union_all(count_dfs).collect()) if count_dfs else {}
