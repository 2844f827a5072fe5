"""Point-in-time recovery of staging tables from the archive."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.ingestion.conform import STRICT_RULES, LoadRules
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.ingestion.loader import Manifest
from millwright.ingestion.staging import StagingArea
from millwright.operators.lookup import lookup
from millwright.schema import labels
from millwright.schema.declaration import ColumnSpec, TableSpec
from millwright.schema.tables import INSTANT, INTEGER, TEXT
from millwright.session import run_concurrently
from millwright.sources.files import FileStore
from millwright.sources.scratch import temporary_results
from millwright.sources.warehouse import Warehouse

LINEAGE_COLUMNS = (
    ColumnSpec(
        "archive_name",
        TEXT,
        "Archived file from which the row was restored.",
        required=False,
    ),
    ColumnSpec(
        "record_no",
        INTEGER,
        "Position among that file's records, from 1.",
        required=False,
    ),
    ColumnSpec(
        "archived_ts", INSTANT, "When that file was first loaded.", required=False
    ),
)


def restore_staging(
    store: FileStore,
    warehouse: Warehouse,
    as_of_ts: datetime,
    layout: LandingLayout = DEFAULT_LAYOUT,
    rules: LoadRules = STRICT_RULES,
) -> StagingArea:
    """Reload every file archived at or before ``as_of_ts``, tagging each row with its file, position and load time.

    Files are not moved. Each is restored atomically and recorded in the audit log under its archive name, with the
    reason if it was rejected. A rerun retries only the rejected files, so it does not duplicate rows.
    """
    layout = replace(layout, store_uri=layout.store_uri or store.uri)
    staging = StagingArea(
        warehouse, [table.with_columns(*LINEAGE_COLUMNS) for table in layout.tables]
    )
    restored = (
        staging.log.read()
        .filter(F.col("status") == labels.SUCCESS)
        .select("source_file")
        .distinct()
    )
    with temporary_results(store.spark):
        archived = layout.archived(store.list(layout.archive_folders.values())).filter(
            F.col("archived_ts") <= as_of_ts
        )
        files = archived.withColumnRenamed("source_file", "delivered_as").withColumns(
            {
                "table_name": layout.table_of(F.col("name"), layout.archive_folders),
                "source_file": layout.source_file(F.col("name")),
            }
        )
        files = files.join(
            restored.withColumn("loaded", F.lit(True)), "source_file", "left"
        ).fillna({"loaded": False})
        manifest = Manifest.of(files, layout.tables)
        if manifest.workloads:
            validated = manifest.validate(store, rules)
            load_id = staging.new_load_id(manifest.latest_upload)

            def write_table(table: TableSpec) -> None:
                staging.tables[table.name].write(
                    load_id, _with_lineage(validated.rows(table.name), manifest.files)
                )

            run_concurrently(store.spark, write_table, manifest.workloads)
            staging.commit(
                load_id,
                manifest.with_verdicts(validated),
                layout.domain,
                datetime.now(timezone.utc),
            )
    return staging


def _with_lineage(records: DataFrame, files: DataFrame) -> DataFrame:
    """Add lineage columns to each record.

    Records are numbered per chunk and offset by the row count of the preceding chunks, so no task holds a whole file.
    """
    preceding = (
        Window.partitionBy("name")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = (
        records.groupBy("name", "offset")
        .count()
        .withColumn("before", F.zeroifnull(F.sum("count").over(preceding)))
    )
    numbered = records.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("name", "offset").orderBy("number")),
    )
    return numbered.join(chunks.join(files, "name"), ["name", "offset"]).select(
        "typed.*",
        F.col("name").alias("archive_name"),
        (F.col("before") + F.col("place")).alias("record_no"),
        "archived_ts",
        F.col("delivered_as").alias("source_file"),
    )
