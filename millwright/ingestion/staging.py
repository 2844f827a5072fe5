"""Staging tables and their audit log, which together provide exactly-once loading.

A load writes its data as unpublished rows, then writes its audit rows, and only then publishes both. The completed
audit write is the commit point. A run that fails before it has no visible effect, and one that fails after it is
published by the next run. Only one job may load into a staging area at a time.

The cost of a run is independent of the number of previous runs. A marker file next to the audit log identifies the only
load that can be incomplete, and a load ID is never earlier than the uploads it logs, so older loads can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.lookup import lookup
from millwright.schema import labels
from millwright.schema.declaration import ColumnSpec, TableSpec
from millwright.schema.tables import AUDIT_LOG, INSTANT, STAGING_TABLES, TEXT
from millwright.session import run_concurrently
from millwright.sources import folders
from millwright.sources.scratch import write_with_metrics
from millwright.sources.tables import Tables, empty_table
from millwright.sources.warehouse import (
    AppendOnlyTable,
    Warehouse,
    load_id_lower_bound,
    new_load_id,
)

STAGING_LAYER = "staging"
LOAD_HISTORY_DEFAULTS = {
    "loaded": False,
    "failed_attempts": 0,
    "name_loaded_before": False,
}

_SOURCE_FILE_COLUMN = ColumnSpec(
    "source_file", TEXT, "URI of the file that delivered the row.", required=False
)
LOAD_LOG = AUDIT_LOG.with_columns(
    ColumnSpec(
        "uploaded_ts", INSTANT, "When the attempted file was uploaded.", required=False
    ),
    ColumnSpec(
        "relaxed_columns",
        TEXT,
        "Required columns into which the file loaded nulls.",
        required=False,
    ),
)


class RejectedFilesError(RuntimeError):
    """Raised when a load rejected some files. All other files have already been loaded and audited."""


@dataclass(frozen=True)
class TableLoadSummary:
    """Metrics for one table in a single load."""

    files_loaded: int = 0
    files_failed: int = 0
    rows_loaded: int = 0
    relaxed_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class LoadReport:
    """Audit rows and per-table summaries for a committed load."""

    audit: DataFrame
    tables: Mapping[str, TableLoadSummary]

    @property
    def files_failed(self) -> int:
        return sum(summary.files_failed for summary in self.tables.values())

    def raise_for_failures(self) -> None:
        if self.files_failed:
            raise RejectedFilesError(
                f"{self.files_failed} file(s) were rejected; the audit log says why"
            )


class StagingArea:
    """The staging namespace of a warehouse. Initialization creates missing tables and completes interrupted commits."""

    def __init__(
        self, warehouse: Warehouse, specs: Iterable[TableSpec] = STAGING_TABLES
    ):
        self.spark = warehouse.spark
        self.specs = {spec.name: spec for spec in specs}
        self.tables = {
            name: AppendOnlyTable(
                warehouse, STAGING_LAYER, spec.with_columns(_SOURCE_FILE_COLUMN)
            )
            for name, spec in self.specs.items()
        }
        self.log = AppendOnlyTable(warehouse, STAGING_LAYER, LOAD_LOG)
        self._note = f"{self.log.folder}/_last_loads"
        if any(table.is_new for table in (*self.tables.values(), self.log)):
            self._publish_all()
        self.publish_committed()

    def read(self) -> dict[str, DataFrame]:
        """Return the staging tables keyed by name, with only their declared columns."""
        return {
            name: table.read().drop(_SOURCE_FILE_COLUMN.name)
            for name, table in self.tables.items()
        }

    def loads(self, tables: Iterable[str]) -> list[tuple[str, str]]:
        """Return a (load ID, table name) pair for each committed write to the given tables, oldest first."""
        committed_ids = self.log.written_loads()
        return sorted(
            (load_id, name)
            for name in tables
            for load_id in committed_ids & self.tables[name].written_loads()
        )

    def attempts_since(self, since_micros: int) -> DataFrame:
        """Return a subset of the audit log that includes all attempts on files uploaded from ``since_micros`` onward."""
        return self.log.read(since=load_id_lower_bound(since_micros))

    def last_attempts(self) -> DataFrame:
        """Return the audit rows of the latest load that attempted any files."""
        return self.log.read(self.publish_committed() or "none")

    def new_load_id(self, latest_upload_micros: int | None = None) -> str:
        """Generate the ID for a load that logs files uploaded up to ``latest_upload_micros``."""
        return new_load_id(latest_upload_micros, after=self.publish_committed())

    def adopt(self, tables: Tables, audit_log: DataFrame | None = None) -> None:
        """Import existing rows and the audit log from a previous ingestion system."""
        entries = (
            empty_table(self.spark, AUDIT_LOG) if audit_log is None else audit_log
        ).to(LOAD_LOG.schema)
        latest_upload_micros = F.max(F.unix_micros(F.coalesce("uploaded_ts", "run_ts")))
        load_id = self.new_load_id(
            None if audit_log is None else entries.agg(latest_upload_micros).first()[0]
        )
        run_concurrently(
            self.spark,
            lambda name: self.tables[name].write(load_id, tables[name]),
            tables,
        )
        self._write_log(load_id, entries)

    def commit_rewrite(self, load_id: str) -> None:
        """Commit a load that only rewrites staged rows. It logs no files and does not affect :meth:`last_attempts`."""
        last_load_id = self.publish_committed()
        folders.write_marker_file(self.spark, self._note, [])
        self.log.write(load_id, empty_table(self.spark, AUDIT_LOG))
        self._publish_all()
        folders.write_marker_file(self.spark, self._note, [last_load_id or load_id])

    def commit(
        self, load_id: str, validation_results: DataFrame, domain: str, run_ts: datetime
    ) -> LoadReport:
        """Write the audit rows for a load whose data is already written, then publish it.

        ``validation_results`` is :attr:`ValidatedFiles.verdicts` with ``source_file`` and ``uploaded_ts`` added.
        """
        is_accepted = F.col("error_message").isNull()
        entries = validation_results.withColumns(
            {
                "run_ts": F.lit(run_ts),
                "domain": F.lit(domain),
                "rows_ingested": F.when(is_accepted, F.col("records")),
                "status": F.when(is_accepted, labels.SUCCESS).otherwise(labels.ERROR),
                "relaxed_columns": F.when(is_accepted, F.col("relaxed_columns")),
            }
        )
        aggregates = [
            expr
            for name in self.specs
            for expr in _build_summary_aggregates(F.col("table_name") == name)
        ]
        audit_rows, metrics = write_with_metrics(
            entries, aggregates, lambda df: self._write_log(load_id, df)
        )
        summaries = {}
        for i, spec in enumerate(self.specs.values()):
            *counts, relaxed_cols = metrics[4 * i : 4 * i + 4]
            summaries[spec.name] = TableLoadSummary(
                *counts,
                tuple(c for c in spec.column_names if c in relaxed_cols.split(",")),
            )
        return LoadReport(audit_rows.select(*AUDIT_LOG.column_names), summaries)

    def publish_committed(self) -> str | None:
        """Publish any committed loads not yet visible in the audit table, and return the latest load ID."""
        marker_ids = [
            load_id
            for load_id in folders.read_marker_file(self.spark, self._note)
            if self.log.is_written(load_id)
        ]
        if not marker_ids or (
            len(marker_ids) > 1 and not self.log.is_published(marker_ids[0])
        ):
            return max(self._publish_all(), default=None)
        if not self.log.is_published(marker_ids[-1]):
            for table in (*self.tables.values(), self.log):
                table.publish(
                    marker_ids[-1:] if table.is_written(marker_ids[-1]) else []
                )
        return marker_ids[-1]

    def _write_log(self, load_id: str, entries: DataFrame) -> DataFrame:
        folders.write_marker_file(
            self.spark, self._note, [*filter(None, [self.publish_committed()]), load_id]
        )
        audit_rows = self.log.write(load_id, entries)
        self.publish_committed()
        return audit_rows

    def _publish_all(self) -> set[str]:
        """Sync the catalog with all committed loads, updating the audit table last."""
        if committed_ids := self.log.written_loads():
            for table in (*self.tables.values(), self.log):
                table.show_only(committed_ids)
        return committed_ids


def _build_summary_aggregates(table_filter: Column) -> list[Column]:
    rows, error, relaxed_cols = (
        F.when(table_filter, F.col(c))
        for c in ("rows_ingested", "error_message", "relaxed_columns")
    )
    return [
        F.count(rows),
        F.count(error),
        F.coalesce(F.sum(rows), F.lit(0)),
        F.concat_ws(",", F.collect_set(relaxed_cols)),
    ]


def with_load_history(files: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add each file's load history from the audit log, matching on ``source_file`` and ``updated_ts``.

    ``loaded`` is true if this exact upload was loaded successfully. A different upload with the same name is loaded
    again, even if it was copied in with an older timestamp, and only has ``name_loaded_before`` set.
    ``failed_attempts`` counts the failures for this upload. An audit entry without ``uploaded_ts`` applies to all
    uploads at or before its ``run_ts``.
    """
    matches_upload = F.col("run_ts") >= F.col("updated_ts")
    succeeded = F.col("status") == labels.SUCCESS
    if "uploaded_ts" in audit_log.columns:
        matches_upload = F.coalesce(
            F.col("uploaded_ts") == F.col("updated_ts"), matches_upload
        )
    attempts = lookup(
        audit_log, files.select("source_file", "updated_ts"), ["source_file"], "inner"
    ).distinct()
    history = attempts.groupBy("source_file").agg(
        F.bool_or(succeeded & matches_upload).alias("loaded"),
        F.count_if((F.col("status") == labels.ERROR) & matches_upload).alias(
            "failed_attempts"
        ),
        F.bool_or(succeeded & ~matches_upload).alias("name_loaded_before"),
    )
    return files.join(history, "source_file", "left").fillna(LOAD_HISTORY_DEFAULTS)
