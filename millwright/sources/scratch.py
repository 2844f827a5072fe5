"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from millwright.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/millwright/{label}-{uuid.uuid4().hex}"


def write_new_parquet(
    rows: DataFrame, output_dir: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write rows as Parquet to a directory that must not exist yet, and return a DataFrame that reads them back."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(
        output_dir, partitionBy=list(partition_by) or None, compression=compression
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
    return written_df.select(*rows.columns) if partition_by else written_df


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read several times.

    The Parquet copy survives executor loss, supports column pruning, and gives the optimizer accurate size statistics.
    """
    return _materialize_in(_temporary_folder.get(), rows, label, *partition_by)


def _materialize_in(
    temporary: str | None, rows: DataFrame, label: str, *partition_by: str
) -> DataFrame:
    output_dir = (
        f"{temporary}/{label}-{uuid.uuid4().hex}"
        if temporary
        else new_scratch_dir(rows.sparkSession, label)
    )
    return write_new_parquet(rows, output_dir, *partition_by)


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregates observed during the write, avoiding an extra job."""
    return write_with_metrics(
        rows, aggregates, lambda observed_df: materialize(observed_df, label)
    )


def write_with_metrics(
    rows: DataFrame,
    aggregates: Iterable[Column],
    write_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list]:
    """Call ``write_fn`` on the rows and return its result with the aggregate values observed during the write."""
    observation = Observation()
    written_df = write_fn(
        rows.observe(
            observation, *(agg.alias(f"_{i}") for i, agg in enumerate(aggregates))
        )
    )
    return written_df, [
        value
        for _, value in sorted(
            (int(name[1:]), value) for name, value in observation.get.items()
        )
    ]


class FolderRegistry:
    """Allocates and tracks unique directory paths, and restricts deletion to those directories."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Register and return a unique path starting with ``prefix``."""
        directory = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(directory)
        return directory

    def discard(self, spark: SparkSession, locations: Iterable[str]) -> None:
        """Delete each location that was allocated by :meth:`new` or is a direct child of one. Ignore the rest."""
        for location in locations:
            if location in self._made or location.rpartition("/")[0] in self._made:
                file_system, path = folders.resolve_path(spark, location)
                file_system.delete(path, True)
                self._made.discard(location)


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Redirect :func:`materialize` output within the block to a temporary directory that is deleted on exit.

    Used by loads, iterations and micro-batches so long-running jobs do not fill the checkpoint directory.
    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    registry = FolderRegistry()
    materialize_outer = partial(_materialize_in, _temporary_folder.get())
    temp_dir = registry.new(f"{get_checkpoint_dir(spark)}/millwright/temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield materialize_outer
    finally:
        _temporary_folder.reset(token)
        registry.discard(spark, [temp_dir])
