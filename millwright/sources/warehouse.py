"""Catalog tables with descriptions and one namespace per layer, either fully overwritten or appended to per load.

Data is always written to a new directory, and the catalog is updated only after the write completes, so a job that
fails midway leaves every table unchanged. Only schema changes that drop, reorder or retype columns require recreating
the catalog entry. If a job fails at that point, :meth:`Warehouse.read` re-registers the table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.schema.declaration import TableSpec
from millwright.sources import folders
from millwright.sources.scratch import (
    FolderRegistry,
    new_scratch_dir,
    write_new_parquet,
)

ROOT_SETTING = "spark.millwright.warehouse.dir"
PREFIX_SETTING = "spark.millwright.warehouse.prefix"
LOAD_ID = "load_id"
# Retain the current version plus earlier ones that running queries may still be reading.
RETAINED_VERSIONS = 3

_COMPRESSION = "zstd"
_REPLACED_LOADS = "_replaced_loads"
_TIME_FORMAT = "%Y%m%dt%H%M%S%f"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_MAX_MICROS = (datetime(9999, 1, 1) - _EPOCH) // _MICROSECOND

# Versions written by this process, across all Warehouse instances. Only these are eligible for cleanup.
_version_registry = FolderRegistry()


def load_id_lower_bound(micros: int) -> str:
    """Return a string that sorts before every load ID generated at or after the given epoch microseconds."""
    return f"{_EPOCH + min(max(micros, 0), _MAX_MICROS) * _MICROSECOND:{_TIME_FORMAT}}"


def new_load_id(not_before: int | None = None, after: str | None = None) -> str:
    """Generate a unique ID that sorts by the later of now and ``not_before``, and always follows the ID ``after``."""
    timestamps = [
        load_id_lower_bound(time.time_ns() // 1_000),
        load_id_lower_bound(not_before or 0),
    ]
    if after:
        timestamps.append(
            f"{datetime.strptime(after.partition('-')[0], _TIME_FORMAT) + _MICROSECOND:{_TIME_FORMAT}}"
        )
    return f"{max(timestamps)}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Manages tables stored under ``root``. ``prefix`` is prepended to each namespace to isolate environments."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    @classmethod
    def of_session(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse from the session config. Defaults to no prefix, under Spark's warehouse directory."""
        root = (
            spark.conf.get(ROOT_SETTING, None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/millwright"
        )
        return cls(spark, root, spark.conf.get(PREFIX_SETTING, ""))

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with isolated namespaces, for jobs that work on copies of tables."""
        return cls(
            spark,
            new_scratch_dir(spark, "sandbox"),
            prefix=f"sandbox_{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, layer: str | None) -> str:
        """Return the layer's namespace, or the session's current namespace if no layer is given."""
        return (
            self.prefix + layer.strip()
            if layer
            else self.spark.catalog.currentDatabase()
        )

    def table_name(self, layer: str | None, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def folder(self, layer: str | None, table: str) -> str:
        return folders.qualify_uri(
            self.spark, f"{self.root}/{self.namespace(layer)}/{table}"
        )

    def read(self, layer: str | None, table: str) -> DataFrame:
        """Read a versioned table, re-registering it first if it is missing from the catalog."""
        self.reopen(layer, table)
        return self.spark.table(self.table_name(layer, table))

    def reopen(self, layer: str | None, table: str, description: str = "") -> None:
        """Register a table's latest stored version if it has no catalog entry, e.g. in a new in-memory catalog."""
        if self.spark.catalog.tableExists(self.table_name(layer, table)):
            return
        if versions := self.versions(layer, table):
            self.create(
                layer,
                table,
                self.spark.read.parquet(versions[-1]).schema,
                description,
                versions[-1],
            )

    def versions(self, layer: str | None, table: str) -> list[str]:
        """List the locations of a table's stored versions, oldest first. All but the last few can be deleted."""
        folder = self.folder(layer, table)
        return [
            f"{folder}/{name}"
            for name in folders.list_completed_writes(self.spark, folder)
            if name[0].isdigit()
        ]

    def replace(
        self,
        layer: str | None,
        table: str,
        df: DataFrame,
        description: str,
        column_descriptions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``, set its table and column comments, and return the stored data."""
        if column_descriptions:
            comments = {
                column: {"comment": column_descriptions.get(column, "")}
                for column in df.columns
            }
            df = df.select(
                *(
                    F.col(column).alias(column, metadata=metadata)
                    for column, metadata in comments.items()
                )
            )
        with self.new_version(layer, table) as location:
            stored_df = write_new_parquet(df, location, compression=_COMPRESSION)
            self.register(layer, table, stored_df.schema, description, location)
        return stored_df

    @contextmanager
    def new_version(self, layer: str | None, table: str) -> Iterator[str]:
        """Yield a location for a new table version. On success, delete old versions written by this process."""
        location = _version_registry.new(
            f"{self.folder(layer, table)}/{load_id_lower_bound(time.time_ns() // 1_000)}"
        )
        yield location
        versions = [
            version for version in self.versions(layer, table) if version <= location
        ]
        _version_registry.discard(self.spark, versions[:-RETAINED_VERSIONS])

    def register(
        self,
        layer: str | None,
        table: str,
        schema: StructType,
        description: str,
        location: str,
    ) -> None:
        """Register a table at ``location``. Comment changes and added columns are applied without dropping it.

        An existing managed table or view with that name is rejected: it is not ours, and dropping it would delete data.
        """
        name = self.table_name(layer, table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            existing = catalog.getTable(name)
            if existing.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table; rename it or use a namespace prefix"
                )
            old_schema = self.spark.table(name).schema
            if old_schema.simpleString() == schema[: len(old_schema)].simpleString():
                self._describe(
                    name,
                    old_schema,
                    schema,
                    None if existing.description == description else description,
                )
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION :location", {"location": location}
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.create(layer, table, schema, description, location)

    def _describe(
        self,
        name: str,
        old_schema: StructType,
        new_schema: StructType,
        description: str | None,
    ) -> None:
        if description is not None:
            self.spark.sql(f"COMMENT ON TABLE {name} IS :text", {"text": description})
        for old_field, new_field in zip(old_schema, new_schema):
            if (
                comment := new_field.metadata.get("comment", "")
            ) != old_field.metadata.get("comment", ""):
                self.spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN `{new_field.name}` COMMENT :text",
                    {"text": comment},
                )
        if added_fields := new_schema[len(old_schema) :]:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added_fields.toDDL()})")

    def create(
        self,
        layer: str | None,
        table: str,
        schema: StructType,
        description: str,
        location: str,
        partitioned_by: str | None = None,
    ) -> None:
        """Create the namespace and an external Parquet table in it, if they do not exist."""
        partition_clause = (
            f"PARTITIONED BY ({partitioned_by} STRING)" if partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION :location",
            {"location": self.folder(layer, "")},
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(layer, table)} ({schema.toDDL()}) USING parquet "
            f"{partition_clause} COMMENT :description LOCATION :location",
            {"description": description, "location": location},
        )


class AppendOnlyTable:
    """A table partitioned by load ID. Written rows are not visible to readers until their load is published."""

    def __init__(self, warehouse: Warehouse, layer: str, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.table_name(layer, spec.name)
        self.folder = warehouse.folder(layer, spec.name)
        self.is_new = not self.spark.catalog.tableExists(self.name)
        if self.is_new:
            folders.create(self.spark, self.folder)
            warehouse.create(
                layer,
                spec.name,
                spec.schema,
                spec.description,
                self.folder,
                partitioned_by=LOAD_ID,
            )
            return
        location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )["location"]
        if self.folder not in (
            folders.qualify_uri(self.spark, uri)
            for uri in (location, unquote(location))
        ):
            raise ValueError(
                f"{self.name} is stored at {location}, so it would never show loads into {self.folder}"
            )

    def write(
        self, load_id: str, df: DataFrame, replacing: Iterable[str] = ()
    ) -> DataFrame:
        """Write a load without publishing it. Missing columns are filled with nulls.

        :meth:`show_only` publishes this load in place of the loads in ``replacing``, whose files are retained.
        """
        stored_df = write_new_parquet(
            df.to(self.spec.schema), self._location(load_id), compression=_COMPRESSION
        )
        if replaced := sorted(replacing):
            folders.write_marker_file(
                self.spark, f"{self._location(load_id)}/{_REPLACED_LOADS}", replaced
            )
        return stored_df

    def is_written(self, load_id: str) -> bool:
        return folders.exists(self.spark, f"{self._location(load_id)}/_SUCCESS")

    def is_published(self, load_id: str) -> bool:
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.name} {_format_partition_specs([load_id], '')}"
            ).collect()
        )

    def published_loads(self) -> set[str]:
        """Return the IDs of loads registered as partitions of the table."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {name.removeprefix(f"{LOAD_ID}=") for (name,) in partitions}

    def written_loads(self) -> set[str]:
        """Return the IDs of fully written loads, whether or not they are published."""
        return {
            name.removeprefix(f"{LOAD_ID}=")
            for name in folders.list_completed_writes(self.spark, self.folder)
        }

    def publish(self, load_ids: Iterable[str]) -> None:
        """Register written loads as partitions of the table. This operation is idempotent."""
        if partition_specs := _format_partition_specs(load_ids, " "):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def show_only(self, committed_ids: set[str]) -> None:
        """Publish the committed loads that are fully written, and unpublish any load replaced by a committed one."""
        markers = folders.matching(self.spark, self.folder, f"*/{_REPLACED_LOADS}")
        valid = (
            path
            for path in markers
            if path.partition("/")[0].removeprefix(f"{LOAD_ID}=") in committed_ids
        )
        replaced = {
            load
            for path in valid
            for load in folders.read_marker_file(self.spark, f"{self.folder}/{path}")
        }
        self.publish(committed_ids & self.written_loads() - replaced)
        if replaced:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {_format_partition_specs(replaced, ', ')}"
            )

    def read(self, load_id: str | None = None, since: str | None = None) -> DataFrame:
        """Read published rows, optionally filtered to one ``load_id`` or to load IDs at or after ``since``."""
        df = self.spark.table(self.name)
        df = df.filter(F.col(LOAD_ID) >= since) if since else df
        return (df.filter(F.col(LOAD_ID) == load_id) if load_id else df).select(
            *self.spec.column_names
        )

    def split(self, load_ids: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Split the published rows into those from ``load_ids`` and those from all other loads."""
        df = self.spark.table(self.name)
        is_selected = F.col(LOAD_ID).isin(sorted(load_ids))
        return df.filter(is_selected).select(*self.spec.column_names), df.filter(
            ~is_selected
        ).select(*self.spec.column_names)

    def _location(self, load_id: str) -> str:
        return f"{self.folder}/{LOAD_ID}={load_id}"


def _format_partition_specs(load_ids: Iterable[str], separator: str) -> str:
    return separator.join(
        f"PARTITION ({LOAD_ID} = '{load_id}')" for load_id in sorted(load_ids)
    )
