"""Streaming job that refreshes the marts when files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millwright.ingestion.loader import Loader
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.plans.refresh import RefreshReport, refresh
from millwright.sources import folders
from millwright.streaming.notifications import CoalescingConfig
from millwright.streaming.sinks import for_each_batch


class RefreshOnArrival:
    """Runs one refresh per micro-batch of arrivals. A processing-time trigger coalesces a burst into one batch.

    The stream only triggers the refresh; the loader's audit log determines what to load. A file source alone would
    mark a rejected file as seen and never retry it, and would load a file twice when a batch is replayed.
    """

    def __init__(
        self,
        loader: Loader,
        folder: str,
        keep_going: bool = False,
        project: Project = STANDARD_PROJECT,
    ):
        self.loader = loader
        self.folder = folder
        self.keep_going = keep_going
        self.project = project
        self.last_report: RefreshReport | None = None

    def writer(self, notifications: DataFrame | None = None) -> DataStreamWriter:
        """Build a writer that consumes ``notifications`` if given, or polls the watched directory on every trigger.

        Prefer notifications if the store sends them: they identify the files, which avoids a directory listing.
        When polling, the job refreshes on its first start and then whenever an upload has no load attempt yet.
        """
        if notifications is None:
            ticks = (
                self.loader.store.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            return for_each_batch(ticks, self.folder, self._refresh_if_untried)
        watched = CoalescingConfig(self.loader.layout.watched_prefix).watched(
            notifications
        )
        return for_each_batch(watched, self.folder, self._refresh_if_any)

    def refresh(self, arrivals: DataFrame | None = None) -> RefreshReport:
        """Load pending files, or those listed in ``arrivals``, and rebuild the models immediately."""
        self.last_report = refresh(
            self.loader, self.keep_going, project=self.project, arrivals=arrivals
        )
        return self.last_report

    def _refresh_if_any(self, batch_id: int, notifications: DataFrame) -> None:
        """Refresh on a non-empty batch. The first refresh lists the directory to find files missed while stopped."""
        if not notifications.isEmpty():
            self.refresh(notifications if self.last_report else None)

    def _refresh_if_untried(self, batch_id: int, ticks: DataFrame) -> None:
        """Refresh if an upload has no load attempt yet or the marker file is stale.

        The marker records the last fully processed load, so a job that stopped before building the models retries.
        """
        spark = self.loader.store.spark
        marker = f"{self.folder}/refreshed"
        staging = self.loader.staging
        if (
            folders.read_marker_file(spark, marker)
            != [str(staging.publish_committed())]
            or self.loader.has_untried_uploads()
        ):
            self.refresh()
            folders.write_marker_file(spark, marker, [str(staging.publish_committed())])
