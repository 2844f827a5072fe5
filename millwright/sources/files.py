"""Distributed listing, reading and moving of raw files in a landing store.

Spark's built-in file sources are unsuitable for an audited load. They list everything in one process, skip empty files
and names starting with ``_`` or ``.``, read an entire JSON array in one task, fail the job on one unreadable file, and
cannot be restricted to files selected by a join. Here the listing is a DataFrame that can be filtered before any files
are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.operators.union import union_all
from millwright.sources import file_tasks, folders, pieces
from millwright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_dir,
    write_new_parquet,
)
from millwright.sources.tables import create_small_dataframe

# Pickle the task modules by value so executors need only PyArrow, not this package.
cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(pieces)

SPLIT_BYTES = 4 << 20
# URI that audit logs use for a snapshot table's source store.
SNAPSHOT_URI = "store://landing/"

# Target bytes per task, and the estimated cost of opening a file, expressed in bytes read.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10

_FILE_METADATA_COLUMNS = ("name", "path", "size_bytes", "modified")
_ENTRIES_SCHEMA = "path string, size_bytes long, modified long"
_SPLITS_SCHEMA = (
    "name string, offset long, content binary, opening binary, read_error string"
)
_SPLIT_TRANSITIONS_SCHEMA = f"name string, {_ENTRIES_SCHEMA}, start long, odd_quotes boolean, if_unquoted long, if_quoted long"
# File systems cannot store names with an empty, "." or ".." segment, or a null character.
_INVALID_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"


class Workload(NamedTuple):
    """The estimated read cost of a set of files and the size of the largest, both in bytes."""

    work: int
    longest: int

    @staticmethod
    def aggregate(size_bytes: Column) -> Column:
        """Aggregate file sizes into a ``[work, longest]`` array. Both values are null if there are no files."""
        return F.array(F.sum(size_bytes + _OPEN_COST_BYTES), F.max(size_bytes))


def as_pieces(objects: DataFrame, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Split the objects of a snapshot table the same way :meth:`FileStore.read` splits files.

    The result is repartitioned because JSON compresses so well that one input partition is too much for a task to parse.
    """
    contents_df = objects.select("name", "content", F.lit(piece_bytes).alias("length"))
    return _map_on_executors(
        file_tasks.cut_content, contents_df, _SPLITS_SCHEMA
    ).repartition("name", "offset")


def _map_on_executors(
    func: Callable, df: DataFrame, schema: str, root: str | None = None
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return df.mapInArrow(
        file_tasks.arrow_task(func, to_arrow_schema(struct), root), struct
    )


class FileStore:
    """The files under ``root``, a directory or bucket accessible to all executors. File names are relative to it."""

    def __init__(self, spark: SparkSession, root: str, piece_bytes: int = SPLIT_BYTES):
        self.spark = spark
        self.root = folders.qualify_uri(spark, root)
        self.uri = f"{self.root.rstrip('/')}/"
        self.piece_bytes = piece_bytes

    def list(
        self, prefixes: Iterable[str] = ("",), task_entries: int = 50_000
    ) -> DataFrame:
        """Recursively list the files under ``prefixes`` with their ``name``, ``updated_ts`` and ``size_bytes``.

        Rows also include ``path`` and ``modified``, which :meth:`read` and :meth:`move` require. Each task lists about
        ``task_entries`` entries, and unvisited directories are redistributed to other tasks. The listing is
        materialized, so later file changes do not affect it. A missing directory is treated as empty.
        """
        pending_df = create_small_dataframe(
            self.spark, ((prefix,) for prefix in prefixes), "path string"
        )
        listings = []
        while True:
            entries_df = self._run(
                file_tasks.list_folder,
                pending_df.withColumn("effort", F.lit(task_entries)),
                _ENTRIES_SCHEMA,
            )
            entries_df, (pending_count,) = materialize_with_metrics(
                entries_df, "listing", F.count_if(F.isnull("size_bytes"))
            )
            listings.append(entries_df.dropna())
            if not pending_count:
                return self._named(union_all(listings))
            pending_df = self._spread(
                entries_df.where(F.isnull("size_bytes")).select("path")
            )

    def look_up(self, names_df: DataFrame) -> DataFrame:
        """Look up files by ``name``, e.g. from notifications or an inventory, without listing any directory.

        Returns the same columns as :meth:`list`. A directory can only be listed by one task, so use this for flat
        directories with millions of files. Names are deduplicated, and missing files are ignored.
        """
        paths_df = self._spread(
            self._paths_of(names_df.select("name"))
            .where(~F.col("path").rlike(_INVALID_PATH_PATTERN))
            .distinct()
        )
        return self._named(
            materialize(
                self._run(file_tasks.look_up, paths_df, _ENTRIES_SCHEMA), "listing"
            )
        )

    def read(self, files_df: DataFrame, workload: Workload | None = None) -> DataFrame:
        """Read the ``content`` of listed JSON files as independently parseable splits of about ``piece_bytes``.

        Large files are read in parallel, whether they hold JSON Lines or a single array. ``opening`` is the file's
        first non-whitespace byte and ``offset`` is the start of the split. An unreadable file produces a row with a
        ``read_error`` instead of failing the job. Pass a precomputed ``workload`` to avoid an extra query.
        """
        cost_bytes, max_file_bytes = (
            workload or files_df.agg(Workload.aggregate(F.col("size_bytes"))).first()[0]
        )
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil((cost_bytes or 1) / self.piece_bytes),
        )
        num_partitions = max(math.ceil((cost_bytes or 1) / _TASK_BYTES), min_partitions)

        def map_ranges(ranges_df: DataFrame, func: Callable, schema: str) -> DataFrame:
            partitioned_df = ranges_df.repartition(num_partitions, "path", "start")
            return self._run(
                func,
                partitioned_df.withColumn("length", F.lit(self.piece_bytes)),
                schema,
            )

        starts = F.sequence(
            F.lit(0),
            F.greatest(F.col("size_bytes") - 1, F.lit(0)),
            F.lit(self.piece_bytes),
        )
        ranges_df = files_df.select(
            *_FILE_METADATA_COLUMNS, F.explode(starts).alias("start")
        )
        needs_split = F.col("size_bytes") > self.piece_bytes
        contexts_df = ranges_df.where(~needs_split).withColumns(
            {"quoted": F.lit(False), "depth": F.lit(0)}
        )
        if (max_file_bytes or 0) > self.piece_bytes:
            contexts_df = contexts_df.unionByName(
                _with_parser_context(
                    map_ranges(
                        ranges_df.where(needs_split),
                        file_tasks.survey_range,
                        _SPLIT_TRANSITIONS_SCHEMA,
                    )
                )
            )
        return map_ranges(contexts_df, file_tasks.read_range, _SPLITS_SCHEMA)

    def write_lines(self, lines_df: DataFrame) -> DataFrame:
        """Write one file per ``name`` containing its ``line`` values in arbitrary order, and return the names.

        Spark's partitioned writer creates a directory per file and commits them sequentially in a single process.
        Here tasks stream lines directly to the target files, so files may be incomplete until this call returns.
        """
        output_df = lines_df.select(
            "name",
            self._path(F.col("name")).alias("path"),
            F.col("line").cast("binary"),
        )
        sorted_df = output_df.repartition("path").sortWithinPartitions("path")
        return materialize(
            sorted_df.mapInArrow(file_tasks.line_writer(self.root), "name string"),
            "written",
        )

    def move(self, files_df: DataFrame) -> int:
        """Move listed files to the name in their ``target`` column, and return the number that were not moved.

        A file is skipped if it was re-uploaded after it was listed, or if the target already exists.
        """
        moves_df = self._spread(
            files_df.select(
                "path",
                "size_bytes",
                "modified",
                self._path(F.col("target")).alias("target"),
            )
        )
        results_df = self._run(file_tasks.move_file, moves_df, "moved boolean")
        return materialize_with_metrics(
            results_df.where("NOT moved"), "unmoved", F.count("*")
        )[1][0]

    def _named(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.withColumns(
            {"name": F.col("path"), "updated_ts": F.timestamp_micros("modified")}
        )

    def _paths_of(self, names_df: DataFrame) -> DataFrame:
        return names_df.toDF("path")

    @staticmethod
    def _path(name: Column) -> Column:
        return name

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism, "path")

    def _run(self, func: Callable, df: DataFrame, schema: str) -> DataFrame:
        return _map_on_executors(func, df, schema, self.root)


def _with_parser_context(deltas_df: DataFrame) -> DataFrame:
    """Compute :func:`pieces.accumulate_contexts` with a window, which only processes one small row per split."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depth_delta = F.when(F.col("quoted"), F.col("if_quoted")).otherwise(
        F.col("if_unquoted")
    )
    return deltas_df.withColumn(
        "quoted", F.count_if("odd_quotes").over(preceding_window) % 2 == 1
    ).select(
        *_FILE_METADATA_COLUMNS,
        "start",
        "quoted",
        F.zeroifnull(F.sum(depth_delta).over(preceding_window)).alias("depth"),
    )


class RestoredStore(FileStore):
    """A store restored from a snapshot table into a scratch directory, for dry runs of jobs that move files.

    Restored files get new modification times, and not every object name is a valid path. Listings therefore report
    each restored file's original name and upload time from the snapshot.
    """

    # Length limits of common file systems, in bytes. The path limit leaves room for the store's root directory.
    _LONGEST_SEGMENT = 255
    _LONGEST_PATH = 3_500

    def __init__(self, spark: SparkSession, piece_bytes: int = SPLIT_BYTES):
        self._folder = new_scratch_dir(spark, "landing")
        self._restored: list[DataFrame] = []
        super().__init__(spark, f"{self._folder}/files", piece_bytes)
        self.uri = SNAPSHOT_URI
        folders.create(spark, self.root)

    @classmethod
    def of(cls, snapshot_df: DataFrame) -> RestoredStore:
        """Create a store populated with the snapshot's objects."""
        store = cls(snapshot_df.sparkSession)
        store.restore(cls.with_paths(snapshot_df))
        return store

    @classmethod
    def with_paths(cls, snapshot_df: DataFrame) -> DataFrame:
        """Drop the snapshot's directory markers and add the ``path`` to restore each object to.

        The path is the object's name, unless that is not a valid path or collides with a directory name.
        """
        name = F.col("name")
        depths = F.sequence(F.lit(0), F.regexp_count(name, F.lit("/")))
        parents = F.transform(
            depths,
            lambda depth: F.call_function("substring_index", name, F.lit("/"), depth),
        )
        dir_names_df = snapshot_df.select(
            F.explode(parents).alias("name"), F.lit(True).alias("is_folder")
        ).distinct()
        path = F.when(F.col("is_folder"), cls._stand_in(name)).otherwise(
            cls._path(name)
        )
        # Materialize so Spark knows this side of the join is small and avoids shuffling the file contents.
        collisions_df = materialize(
            dir_names_df.join(snapshot_df.select("name"), "name", "left_semi"),
            "clashes",
        )
        files_df = snapshot_df.where(~name.endswith("/")).join(
            collisions_df, "name", "left"
        )
        return files_df.select("name", path.alias("path"), "updated_ts", "content")

    def restore(self, files_df: DataFrame) -> None:
        """Write objects selected from the output of :meth:`with_paths` as files."""
        objects_df = self._spread(
            files_df.select(
                "name", "path", F.unix_micros("updated_ts").alias("uploaded"), "content"
            )
        )
        written_df = self._run(
            file_tasks.write_file,
            objects_df,
            "original_name string, path string, uploaded long",
        )
        self._restored.append(
            write_new_parquet(
                written_df, f"{self._folder}/restored-{len(self._restored)}"
            )
        )

    def _named(self, entries_df: DataFrame) -> DataFrame:
        files_df = super()._named(entries_df)
        if not self._restored:
            return files_df
        snapshot_overrides = {
            "name": F.coalesce("original_name", "name"),
            "updated_ts": F.coalesce(F.timestamp_micros("uploaded"), "updated_ts"),
        }
        return (
            files_df.join(union_all(self._restored), "path", "left")
            .withColumns(snapshot_overrides)
            .select(*files_df.columns)
        )

    def _paths_of(self, names_df: DataFrame) -> DataFrame:
        return names_df.select(
            F.explode(
                F.array(self._path(F.col("name")), self._stand_in(F.col("name")))
            ).alias("path")
        )

    @classmethod
    def _path(cls, name: Column) -> Column:
        has_long_segment = F.exists(
            F.split(name, "/"),
            lambda segment: F.octet_length(segment) > cls._LONGEST_SEGMENT,
        )
        is_invalid = (
            name.rlike(_INVALID_PATH_PATTERN)
            | has_long_segment
            | (F.octet_length(name) > cls._LONGEST_PATH)
        )
        return F.when(is_invalid, cls._stand_in(name)).otherwise(name)

    @staticmethod
    def _stand_in(name: Column) -> Column:
        """Build a fallback path from the name's hash and extension, confined to its safe leading directories."""
        prefix, extension = (
            F.regexp_extract(name, pattern, 0)
            for pattern in (r"\A(\w{1,255}/){0,8}+", r"\.\w{1,8}\z")
        )
        return F.concat(prefix, F.sha2(name, 256), extension)
