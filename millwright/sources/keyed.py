"""Merge-on-read upserts on plain Parquet: each batch writes only its changed rows, to a separate directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType, TimestampType

from millwright.operators.latest import top_n_per_key
from millwright.operators.lookup import lookup
from millwright.operators.union import union_all
from millwright.sources import folders
from millwright.sources.scratch import (
    FolderRegistry,
    materialize_with_metrics,
    write_new_parquet,
)

# In a change batch, sign 1 marks an insert and sign -1 marks a delete.
SIGN = "sign"
BATCH_ID = "batch_id"

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"
_RANGE = "key_range"
# Key range width in bits: about a million IDs, or about three months.
_RANGE_BITS = {LongType(): 20, IntegerType(): 20, DateType(): 7, TimestampType(): 43}


class _StoredPartition(NamedTuple):
    """One key range partition of a change batch, or of the snapshot taken after that batch."""

    batch_id: int
    key_range: int
    location: str


class KeyedTable:
    """A persisted table with one row per key, updated in numbered batches.

    Commits are atomic and idempotent: a batch is visible only once fully written, so an interrupted job leaves the
    last committed state readable, and a replayed batch is detected by its ID.

    Rows are range-partitioned on the first integer, date or timestamp key, with ranges assigned modulo ``partitions``.
    A lookup reads only the partitions containing its keys. Every ``snapshot_every`` batches, changed partitions are
    compacted into a snapshot to keep reads cheap. History is retained back to the second most recent snapshot; a job
    deletes only the obsolete data that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        partitions: int = 256,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.partitions = partitions
        self._ranged_by = next(
            (key for key in keys if self.schema[key].dataType in _RANGE_BITS), None
        )
        self._stored_schema = (
            StructType([*self.schema]).add(SIGN, "integer").add(BATCH_ID, "long")
        )
        self._own_folders = FolderRegistry()

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self._written(_CHANGES), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert each row, replacing any existing row with the same key."""
        self.commit(batch_id, df.withColumn(SIGN, F.lit(1)))

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Commit a change batch with at most one insert and one delete per key. A key that has both is updated."""
        if self.has_batch(batch_id):
            return
        self._write(_CHANGES, batch_id, changes_df)
        last_snapshot_id = max(self._written(_SNAPSHOTS), default=0)
        if batch_id - last_snapshot_id >= self.snapshot_every:
            changed_ranges = {part.key_range for part in self._layers()[1]}
            # Keep recent tombstones so a partition whose rows were all deleted still appears in the snapshot.
            self._write(
                _SNAPSHOTS,
                batch_id,
                self._resolved(*self._layers(ranges=changed_ranges)),
            )
            self._discard_before(last_snapshot_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the change records of one batch. The result is empty if the batch is no longer retained."""
        return self._read(
            [part for part in self._stored(_CHANGES) if part.batch_id == batch_id]
        )

    def changes(self, start_batch_id: int) -> DataFrame:
        """Return the change records of all batches from ``start_batch_id`` onward, each with its ``batch_id``."""
        self._require_history(start_batch_id)
        return self._read(
            [part for part in self._stored(_CHANGES) if part.batch_id >= start_batch_id]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before a given batch. Only recent changes are shuffled in the merge."""
        if before is not None:
            self._require_history(before)
        return self._present(self._resolved(*self._layers(before)))

    def rows_with_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows matching a batch's keys. The keys are materialized first so Spark knows their size."""
        distinct_df = batch_df.select(*self.keys).distinct()
        keys_df, (ranges,) = materialize_with_metrics(
            distinct_df, "wanted-keys", F.collect_set(self._key_range())
        )
        base_parts, delta_parts = self._layers(ranges=set(ranges))
        matched_df = lookup(
            self._read(base_parts + delta_parts),
            keys_df,
            self.keys,
            "left_semi",
            match_nulls=True,
        )
        return self._present(
            self._last_change_of_each_key(matched_df) if delta_parts else matched_df
        )

    def _key_range(self) -> Column:
        if self._ranged_by is None:
            return F.lit(0)
        data_type = self.schema[self._ranged_by].dataType
        numeric_key = {DateType(): F.unix_date, TimestampType(): F.unix_micros}.get(
            data_type, F.col
        )(self._ranged_by)
        return F.pmod(
            F.shiftright(F.coalesce(numeric_key, F.lit(0)), _RANGE_BITS[data_type]),
            F.lit(self.partitions),
        )

    def _layers(
        self, before: int | None = None, ranges: Collection[int] | None = None
    ) -> tuple[list[_StoredPartition], list[_StoredPartition]]:
        """Return each partition's latest snapshot, and the changes written since the most recent snapshot overall."""
        changes = self._stored(_CHANGES, before)
        snapshots = self._stored(_SNAPSHOTS, before)
        # The first non-empty batch has no rows to replace, so it serves as the initial snapshot.
        base_parts = [
            part for part in changes if part.batch_id == changes[0].batch_id
        ] + snapshots
        latest_by_range = {
            part.key_range: part
            for part in base_parts
            if ranges is None or part.key_range in ranges
        }
        delta_parts = [
            part for part in changes if part.batch_id > base_parts[-1].batch_id
        ]
        return list(latest_by_range.values()), [
            part for part in delta_parts if ranges is None or part.key_range in ranges
        ]

    def _resolved(
        self, base_parts: list[_StoredPartition], delta_parts: list[_StoredPartition]
    ) -> DataFrame:
        base_df = self._read(base_parts).filter(F.col(SIGN) > 0)
        if not delta_parts:
            return base_df
        changes_df = self._read(delta_parts)
        unchanged_df = lookup(
            base_df,
            changes_df.select(*self.keys),
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return union_all([unchanged_df, self._last_change_of_each_key(changes_df)])

    def _last_change_of_each_key(self, changes_df: DataFrame) -> DataFrame:
        return top_n_per_key(changes_df, self.keys, [F.desc(BATCH_ID), F.desc(SIGN)], 1)

    def _present(self, latest_changes_df: DataFrame) -> DataFrame:
        return latest_changes_df.filter(F.col(SIGN) > 0).select(*self.schema.names)

    def _require_history(self, batch_id: int) -> None:
        if (
            sum(snapshot_id >= batch_id for snapshot_id in self._written(_SNAPSHOTS))
            > 1
        ):
            raise ValueError(
                f"the history of {self.folder} no longer reaches back to batch {batch_id}"
            )

    def _discard_before(self, snapshot_id: int) -> None:
        retained_paths = {part.location for part in self._layers(snapshot_id + 1)[0]}
        retained_batch_dirs = {
            location.rpartition("/")[0] for location in retained_paths
        }
        for kind in (_CHANGES, _SNAPSHOTS):
            self._own_folders.discard(
                self.spark,
                set(self._written(kind, snapshot_id).values()) - retained_batch_dirs,
            )
            self._own_folders.discard(
                self.spark,
                {part.location for part in self._stored(kind, snapshot_id)}
                - retained_paths,
            )

    def _written(self, kind: str, before: int | None = None) -> dict[int, str]:
        dir_names = folders.list_completed_writes(self.spark, f"{self.folder}/{kind}")
        batch_dirs = {
            int(name.partition("-")[0]): f"{self.folder}/{kind}/{name}"
            for name in dir_names
        }
        return {
            batch_id: location
            for batch_id, location in batch_dirs.items()
            if before is None or batch_id < before
        }

    def _stored(self, kind: str, before: int | None = None) -> list[_StoredPartition]:
        batch_id_by_dir = {
            location: batch_id
            for batch_id, location in self._written(kind, before).items()
        }
        dir_names = (
            folders.matching(self.spark, f"{self.folder}/{kind}", f"*/{_RANGE}=*")
            if batch_id_by_dir
            else []
        )
        parsed_paths = (
            f"{self.folder}/{kind}/{name}".rpartition(f"/{_RANGE}=")
            for name in dir_names
        )
        return [
            _StoredPartition(batch_id_by_dir[path[0]], int(path[2]), "".join(path))
            for path in parsed_paths
            if path[0] in batch_id_by_dir
        ]

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        output_df = (
            df.withColumn(BATCH_ID, F.lit(batch_id))
            .to(self._stored_schema)
            .withColumn(_RANGE, self._key_range())
        )
        rebalanced_df = (
            output_df.hint("rebalance", _RANGE) if self._ranged_by else output_df
        )
        write_new_parquet(
            rebalanced_df,
            self._own_folders.new(f"{self.folder}/{kind}/{batch_id:012d}"),
            _RANGE,
        )

    def _read(self, parts: list[_StoredPartition]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(
            *(part.location for part in parts), recursiveFileLookup=True
        )
