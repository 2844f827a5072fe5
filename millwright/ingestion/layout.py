"""Directory layout of the landing store: the incoming and archive paths for each table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.schema.declaration import TableSpec
from millwright.schema.tables import STAGING_TABLES
from millwright.sources.files import SNAPSHOT_URI

_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{8}T(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


@dataclass(frozen=True)
class LandingLayout:
    """Files land in ``<incoming><domain>/<table>/`` and are archived to the same relative path under ``<archive>``.

    Quarantined files follow the same layout under ``<rejected>``. The audit log identifies a file by ``store_uri``
    followed by its name. If ``store_uri`` is not set, the loader uses the URI of its store.
    """

    domain: str = "gestao_manutencao_industrial"
    incoming: str = "raw/"
    archive: str = "processed/"
    store_uri: str | None = None
    tables: tuple[TableSpec, ...] = STAGING_TABLES
    rejected: str = "rejected/"

    def __post_init__(self) -> None:
        for prefix in (self.archive, self.rejected):
            if f"{prefix}{self.domain}/".startswith(self.watched_prefix):
                raise ValueError(
                    f"files moved to {prefix} would be loaded again from {self.watched_prefix}"
                )

    def with_tables(self, *specs: TableSpec) -> LandingLayout:
        """Return a copy of the layout with the given tables added, replacing any with the same name."""
        return replace(
            self,
            tables=tuple(
                {table.name: table for table in (*self.tables, *specs)}.values()
            ),
        )

    @property
    def watched_prefix(self) -> str:
        """Only uploads under this prefix trigger a refresh, so archiving a file cannot trigger another."""
        return f"{self.incoming}{self.domain}/"

    @property
    def table_folders(self) -> dict[str, str]:
        return {
            table.name: f"{self.watched_prefix}{table.name}/" for table in self.tables
        }

    @property
    def archive_folders(self) -> dict[str, str]:
        return {
            table.name: f"{self.archive}{self.domain}/{table.name}/"
            for table in self.tables
        }

    def table_of(
        self, name: Column, prefixes: Mapping[str, str] | None = None
    ) -> Column:
        """Return the table whose prefix matches ``name``, or null if none does. Defaults to the incoming prefixes."""
        prefixes = prefixes or self.table_folders
        return F.coalesce(
            *(
                F.when(name.startswith(prefix), table)
                for table, prefix in prefixes.items()
            )
        )

    def waiting(self, files_df: DataFrame) -> DataFrame:
        """Return the files in the tables' incoming directories with their ``table_name``, skipping directory markers."""
        name = F.col("name")
        watched_df = files_df.filter(
            name.startswith(self.watched_prefix) & ~name.endswith("/")
        )
        return watched_df.withColumn("table_name", self.table_of(name)).filter(
            F.col("table_name").isNotNull()
        )

    def source_file(self, name: Column) -> Column:
        return F.concat(F.lit(self.store_uri or SNAPSHOT_URI), name)

    def archive_name(self, name: Column, archived_at: datetime) -> Column:
        """Return the archive path for an incoming file, with a UTC timestamp inserted before the extension."""
        return self._stamped(name, self.archive, archived_at)

    def rejected_name(self, name: Column, quarantined_at: datetime) -> Column:
        """Return the quarantine path for a rejected file, timestamped like an archive path."""
        return self._stamped(name, self.rejected, quarantined_at)

    def _stamped(self, name: Column, prefix: str, moved_at: datetime) -> Column:
        timestamp = f"{moved_at.astimezone(timezone.utc):%Y%m%dT%H%M%S}"
        relative_path = F.substr(name, F.lit(len(self.incoming) + 1))
        return F.concat(
            F.lit(prefix),
            F.regexp_replace(
                relative_path, r"(?s)\A(.*?)(\.[^./]*)?\z", f"$1_{timestamp}$2"
            ),
        )

    def archived(self, files_df: DataFrame) -> DataFrame:
        """Return the archived files with the ``source_file`` and ``archived_ts`` parsed from their paths."""
        pattern = (
            rf"(?s)\A{re.escape(self.archive)}(.*)_({_TIMESTAMP_PATTERN})(\.[^.]*)\z"
        )
        stem, timestamp, extension = (
            F.regexp_extract("name", pattern, group) for group in (1, 2, 3)
        )
        iso_time = F.regexp_replace(
            F.nullif(timestamp, F.lit("")),
            "(....)(..)(..)T(..)(..)(..)",
            "$1-$2-$3T$4:$5:$6Z",
        )
        lineage_columns = {
            "source_file": self.source_file(
                F.concat(F.lit(self.incoming), stem, extension)
            ),
            "archived_ts": iso_time.try_cast("timestamp"),
        }
        return (
            files_df.filter(F.col("name").startswith(self.archive))
            .withColumns(lineage_columns)
            .dropna(subset=["archived_ts"])
        )


DEFAULT_LAYOUT = LandingLayout()
