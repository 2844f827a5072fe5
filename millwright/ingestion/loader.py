"""Load pending files from the landing store into staging tables, write the audit log and archive the files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.ingestion.conform import LoadRules, NullPolicy
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.ingestion.parsing import read_json
from millwright.ingestion.staging import (
    LOAD_HISTORY_DEFAULTS,
    LoadReport,
    StagingArea,
    TableLoadSummary,
    with_load_history,
)
from millwright.ingestion.validation import ValidatedFiles, validate_files
from millwright.operators.lookup import lookup
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import AUDIT_LOG
from millwright.session import run_concurrently
from millwright.sources.files import FileStore, Workload
from millwright.sources.scratch import materialize_with_metrics, temporary_results
from millwright.sources.tables import Tables, empty_table
from millwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """A materialized listing of ``files`` with ``table_name`` and a ``loaded`` flag, plus metrics for pending files."""

    files: DataFrame
    workloads: Mapping[TableSpec, Workload]
    latest_upload: int | None

    @classmethod
    def of(cls, files_df: DataFrame, tables: Sequence[TableSpec]) -> Manifest:
        is_pending = ~F.col("loaded")
        size_exprs = (
            F.when(
                is_pending & (F.col("table_name") == table.name), F.col("size_bytes")
            )
            for table in tables
        )
        latest_upload = F.max(F.when(is_pending, F.unix_micros("updated_ts")))
        manifest_df, (latest_upload, *workload_metrics) = materialize_with_metrics(
            files_df, "manifest", latest_upload, *map(Workload.aggregate, size_exprs)
        )
        return cls(
            manifest_df,
            {
                table: Workload(*metrics)
                for table, metrics in zip(tables, workload_metrics)
                if metrics[0]
            },
            latest_upload,
        )

    def validate(self, store: FileStore, rules: LoadRules) -> ValidatedFiles:
        """Read and validate the pending files. At least one file must be pending."""
        pending_df = self.files.filter("NOT loaded")
        chunks_by_table = {
            table: read_json(
                pending_df.filter(F.col("table_name") == table.name),
                partial(store.read, workload=workload),
            )
            for table, workload in self.workloads.items()
        }
        return validate_files(chunks_by_table, rules)

    def with_verdicts(self, validated: ValidatedFiles) -> DataFrame:
        """Join the validation results with each file's ``source_file`` and ``uploaded_ts`` for the audit log."""
        uploads_df = self.files.select(
            "name", "source_file", F.col("updated_ts").alias("uploaded_ts")
        )
        return validated.verdicts.join(uploads_df, "name")


@dataclass(frozen=True)
class StagedLoad:
    """A load whose rows are written but not yet committed. ``validated`` is None if no file was pending."""

    load_id: str
    manifest: Manifest
    validated: ValidatedFiles | None


class Loader:
    """Loads each pending file for the layout's tables exactly once. Rejected files are left in place and retried.

    Dates are parsed as ``yyyy-MM-dd`` or any of the extra ``date_formats``. The audit log records each file under
    the URI it was read from, unless the layout overrides ``store_uri``.
    """

    def __init__(
        self,
        store: FileStore,
        warehouse: Warehouse,
        layout: LandingLayout = DEFAULT_LAYOUT,
        policy: NullPolicy = NullPolicy.STRICT,
        date_formats: Sequence[str] = (),
    ):
        self.store = store
        self.warehouse = warehouse
        self.layout = replace(layout, store_uri=layout.store_uri or store.uri)
        self.rules = LoadRules(policy, tuple(date_formats))
        self.staging = StagingArea(warehouse, layout.tables)

    @classmethod
    def in_sandbox(
        cls,
        store: FileStore,
        seed_tables: Tables,
        layout: LandingLayout = DEFAULT_LAYOUT,
    ) -> Loader:
        """Create a loader with an isolated warehouse whose staging tables start as copies of ``seed_tables``."""
        loader = cls(store, Warehouse.sandbox(store.spark), layout)
        loader.staging.adopt(seed_tables)
        return loader

    def run(
        self, run_ts: datetime | None = None, arrivals: DataFrame | None = None
    ) -> LoadReport:
        """Load, audit and archive pending files. Rejected files are reported at the end and never block the others.

        Pass ``arrivals``, a DataFrame with the ``name`` of each new object (e.g. from store notifications or an
        inventory), to skip directory listing. The run then processes those files plus any the last load rejected.
        """
        run_ts = run_ts or datetime.now(timezone.utc)
        with temporary_results(self.store.spark):
            staged_load = self.stage(arrivals)
            report = self.record(staged_load, run_ts)
            self.archive(staged_load, run_ts)
        for table_name, summary in report.tables.items():
            log.log(
                logging.WARNING if summary.files_failed else logging.INFO,
                "%s: %s",
                table_name,
                summary,
            )
        return report

    def has_untried_uploads(self) -> bool:
        """Return whether any incoming file's current version has no load attempt. A rejection counts as an attempt."""
        with temporary_results(self.store.spark):
            return (
                not self.waiting_files()
                .filter("NOT loaded AND failed_attempts = 0")
                .isEmpty()
            )

    def waiting_files(self, arrivals: DataFrame | None = None) -> DataFrame:
        """Return the current incoming files with their load history since the earliest upload among them."""
        last_load = self.staging.publish_committed()
        if arrivals is None:
            listing_df = self.store.list(self.layout.table_folders.values())
        else:
            candidates_df = self.layout.waiting(
                arrivals.select("name").union(self.last_rejections().select("name"))
            )
            listing_df = self.store.look_up(candidates_df)
        files_df = self.layout.waiting(listing_df).withColumn(
            "source_file", self.layout.source_file(F.col("name"))
        )
        earliest_upload = (
            files_df.agg(F.min(F.unix_micros("updated_ts"))).first()[0]
            if last_load
            else None
        )
        if earliest_upload is None:
            return files_df.withColumns(
                {name: F.lit(value) for name, value in LOAD_HISTORY_DEFAULTS.items()}
            )
        return with_load_history(files_df, self.staging.attempts_since(earliest_upload))

    def last_rejections(self) -> DataFrame:
        """Return the audit rows for this store's files that the last load rejected, adding each file's ``name``."""
        store_attempts_df = self.staging.last_attempts().filter(
            F.col("source_file").startswith(self.layout.store_uri)
        )
        name = F.substr("source_file", F.lit(len(self.layout.store_uri) + 1))
        return store_attempts_df.dropna(subset=["error_message"]).withColumn(
            "name", name
        )

    def stage(self, arrivals: DataFrame | None = None) -> StagedLoad:
        """Validate the files that have not been loaded yet, and write the rows of the accepted ones."""
        manifest = Manifest.of(self.waiting_files(arrivals), self.layout.tables)
        load_id = self.staging.new_load_id(manifest.latest_upload)
        if not manifest.workloads:
            return StagedLoad(load_id, manifest, None)
        validated = manifest.validate(self.store, self.rules)
        source_file = self.layout.source_file(F.col("name")).alias("source_file")

        def write_table(table: TableSpec) -> None:
            self.staging.tables[table.name].write(
                load_id, validated.rows(table.name).select("typed.*", source_file)
            )

        run_concurrently(self.store.spark, write_table, manifest.workloads)
        return StagedLoad(load_id, manifest, validated)

    def record(self, staged_load: StagedLoad, run_ts: datetime) -> LoadReport:
        """Commit the load by writing one audit row per attempted file."""
        if staged_load.validated is None:
            return LoadReport(
                empty_table(self.store.spark, AUDIT_LOG),
                dict.fromkeys(self.staging.specs, TableLoadSummary()),
            )
        audit_df = staged_load.manifest.with_verdicts(staged_load.validated)
        return self.staging.commit(
            staged_load.load_id, audit_df, self.layout.domain, run_ts
        )

    def archive(self, staged_load: StagedLoad, run_ts: datetime) -> None:
        """Archive the accepted files of a committed load, plus any that an earlier run loaded but did not archive."""
        loaded_df = staged_load.manifest.files
        if staged_load.validated:
            loaded_df = lookup(
                loaded_df, staged_load.validated.rejected, ["name"], "left_anti"
            )
        if failed_move_count := self.store.move(
            loaded_df.withColumn(
                "target", self.layout.archive_name(F.col("name"), run_ts)
            )
        ):
            log.warning(
                "%d loaded file(s) could not be archived; the next run that lists them will try again",
                failed_move_count,
            )


def backfill(
    store: FileStore, warehouse: Warehouse, layout: LandingLayout = DEFAULT_LAYOUT
) -> Tables:
    """Load a historical export as is, allowing nulls in required columns, and return the staging tables.

    A backfill must be complete, so any rejected file raises an error after the remaining files have been loaded.
    """
    loader = Loader(store, warehouse, layout, NullPolicy.RELAXED)
    loader.run().raise_for_failures()
    return loader.staging.read()
