"""Recovery from a blocked refresh without disabling any quality gate."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millwright.ingestion.loader import Loader
from millwright.operators.union import union_all
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.quality.checks import RowCheck, with_failed_checks
from millwright.schema.declaration import ColumnSpec, TableSpec
from millwright.schema.tables import INSTANT, TEXT
from millwright.session import run_concurrently
from millwright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_results,
)
from millwright.sources.warehouse import LOAD_ID, AppendOnlyTable, new_load_id

HELD_LAYER = "held"

REJECTED_FILES = TableSpec(
    "rejected_files",
    "The files that were moved out of the watched folder, and why.",
    (
        ColumnSpec("table_name", TEXT, "Staging table that the file was meant for."),
        ColumnSpec("source_file", TEXT, "URI under which the file was delivered."),
        ColumnSpec("uploaded_ts", INSTANT, "When it was delivered."),
        ColumnSpec("target", TEXT, "Name under which the landing store keeps it now."),
        ColumnSpec("error_message", TEXT, "Why it was rejected."),
    ),
)
_CHECK_SCHEMA = StructType().add("test_name", TEXT).add("column_name", TEXT)
_REASON_COLUMNS = (
    ColumnSpec("table_name", TEXT, "Staging table that the row was taken from."),
    ColumnSpec(
        "failed_checks", ArrayType(_CHECK_SCHEMA), "The checks that the row fails."
    ),
)


class Recovery:
    """Quarantines the data that blocks a loader's refreshes: rejected files and staged rows that fail a source check.

    ``held.<table>`` stores each staging table's quarantined rows, and ``held.rejected_files`` lists the files. Rows
    move between staging and quarantine in one atomic commit, so they are never lost or duplicated.
    """

    def __init__(self, loader: Loader, project: Project = STANDARD_PROJECT):
        self.loader = loader
        self.staging = loader.staging
        checks = project.with_sources(loader.layout.tables).source_checks
        self.checks = [check for check in checks if isinstance(check, RowCheck)]
        self.files = AppendOnlyTable(loader.warehouse, HELD_LAYER, REJECTED_FILES)
        self.quarantine = {
            name: AppendOnlyTable(
                loader.warehouse, HELD_LAYER, table.spec.with_columns(*_REASON_COLUMNS)
            )
            for name, table in self.staging.tables.items()
        }
        self.files.publish(self.files.written_loads())
        self._publish_quarantine()

    def recover(self, run_ts: datetime | None = None) -> dict[str, int]:
        """Quarantine rejected files, revalidate rows, and return the released row count per table. Idempotent."""
        self.set_files_aside(run_ts or datetime.now(timezone.utc))
        return self.sort_rows()

    def set_files_aside(self, run_ts: datetime) -> None:
        """Quarantine files rejected by the last load, unless re-uploaded. Reasons are recorded before the move."""
        store = self.loader.store
        rejections_df = self.loader.last_rejections()
        with temporary_results(store.spark):
            unchanged_df = (
                store.look_up(rejections_df)
                .join(rejections_df, "name")
                .filter("updated_ts = uploaded_ts")
            )
            moves_df = unchanged_df.withColumn(
                "target", self.loader.layout.rejected_name(F.col("name"), run_ts)
            )
            moves_df, (count,) = materialize_with_metrics(
                moves_df, "rejected-files", F.count("*")
            )
            if count:
                self.files.write(load_id := new_load_id(), moves_df)
                self.files.publish([load_id])
                if failed_count := store.move(moves_df):
                    raise OSError(
                        f"{failed_count} rejected file(s) could not be set aside"
                    )

    def sort_rows(self) -> dict[str, int]:
        """Quarantine staged rows that fail a check, and release quarantined rows that now pass.

        Return the released row count per table. Only loads that contain a failing row are rewritten.
        """
        load_id = self.staging.new_load_id()
        with temporary_results(self.staging.spark):
            released_counts = run_concurrently(
                self.staging.spark,
                lambda name: self._sort_table(name, load_id),
                self.quarantine,
            )
        if any(count is not None for count in released_counts):
            self.staging.commit_rewrite(load_id)
            self._publish_quarantine()
        return {
            name: count or 0
            for name, count in zip(self.quarantine, released_counts, strict=True)
        }

    def _sort_table(self, name: str, load_id: str) -> int | None:
        """Write one table's changes for a commit. Return the released row count, or None if nothing changes."""
        table = self.staging.tables[name]
        quarantine = self.quarantine[name]
        df = union_all(
            [
                self.staging.spark.table(table.name),
                quarantine.read().select(*table.spec.column_names),
            ]
        )
        checked_df = with_failed_checks(name, self.checks, self.staging.read(), df)
        is_valid = F.size("failed_checks") == 0
        was_quarantined = F.isnull(LOAD_ID)
        candidates_df = materialize(
            checked_df.filter(was_quarantined | ~is_valid), "moving-rows"
        )
        affected_loads, released_count = candidates_df.agg(
            F.collect_set(LOAD_ID), F.count_if(is_valid)
        ).first()
        if not affected_loads and not released_count:
            return None
        table.write(
            load_id,
            checked_df.filter(
                is_valid & (was_quarantined | F.col(LOAD_ID).isin(affected_loads))
            ),
            replacing=affected_loads,
        )
        invalid_df = candidates_df.filter(~is_valid).withColumn(
            "table_name", F.lit(name)
        )
        quarantine.write(load_id, invalid_df, replacing=quarantine.written_loads())
        return released_count

    def _publish_quarantine(self) -> None:
        committed_loads = self.staging.log.written_loads()
        for table in self.quarantine.values():
            table.show_only(committed_loads)

    def files_set_aside(self) -> DataFrame:
        """Return the ``count`` of distinct quarantined uploads per ``table_name``."""
        uploads_df = (
            self.files.read()
            .select("table_name", "source_file", "uploaded_ts")
            .distinct()
        )
        return uploads_df.groupBy("table_name").count()
