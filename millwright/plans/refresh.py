"""The end-to-end refresh: load pending files, then rebuild the models."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from millwright.ingestion.loader import Loader
from millwright.ingestion.staging import LoadReport
from millwright.plans.build import BuildReport
from millwright.plans.project import STANDARD_PROJECT, Project
from millwright.plans.rebuild import rebuild_models

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The load and build reports. ``build`` is None if rejected files prevented the build from starting."""

    load: LoadReport
    build: BuildReport | None


def refresh(
    loader: Loader,
    keep_going: bool = False,
    run_ts: datetime | None = None,
    project: Project = STANDARD_PROJECT,
    arrivals: DataFrame | None = None,
) -> RefreshReport:
    """Run a load and then a build in the loader's warehouse.

    By default the marts are never rebuilt from data known to be incomplete: a rejected file stops the refresh
    once everything else is loaded and audited, and a failed source check skips its downstream models. With
    ``keep_going`` both are only reported, and the marts are refreshed with the valid files. Key checks run on
    every table in the loader's layout, including added tables. For ``arrivals`` see :meth:`Loader.run`.
    """
    load_report = loader.run(run_ts, arrivals)
    project = project.with_sources(loader.layout.tables)
    if load_report.files_failed and not keep_going:
        log.error(
            "the models were not rebuilt, because %d file(s) were rejected",
            load_report.files_failed,
        )
        return RefreshReport(load_report, None)
    build_report = rebuild_models(
        loader.warehouse, loader.staging, gated=not keep_going, project=project
    )
    return RefreshReport(load_report, build_report)
