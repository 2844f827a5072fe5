"""Running NumPy code in Spark tasks on batches of bounded size, and keeping what they return."""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.session import overridden
from millwright.sources.scratch import materialize, new_scratch_dir, write_new_parquet

Batches = Iterable[pa.RecordBatch]
Summary = TypeVar("Summary")
Result = TypeVar("Result")

_FAN_IN = 16
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Nothing reads the shuffles behind a table once it is written, so their disk space is given back at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields lists of columns, each of Arrow, NumPy or Python values."""
    output = arrow_schema(schema)

    def task(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=output)

    task.__name__ = work.__name__
    return rows.mapInArrow(task, schema)


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh at most ``limit``. An item that is heavier on its own is a run."""
    totals = offsets_of(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    batches: Batches, limit: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows with about ``limit`` bytes in their binary ``text`` column, and those texts. No text is cut."""
    for batch in batches:
        for run in slices(pc.binary_length(batch["text"]).to_numpy() + 64, limit):
            yield batch[run], batch["text"][run].to_pylist()


def offsets_of(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several items begins when they are laid end to end, and last their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many parts each: the item that every part belongs to, and its number within that item."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - offsets_of(counts)[owners]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first value, and each one that differs from the one before it."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An array column whose rows are the runs of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(matrix: np.ndarray) -> pa.ListArray:
    """An array column with the rows of a matrix."""
    return list_column(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_values(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the values of an array column without nulls."""
    return (
        offsets_of(pc.list_value_length(column).to_numpy()),
        pc.list_flatten(column).to_numpy(),
    )


def summarise(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    finish: Callable[[Summary], Result] | None = None,
) -> Summary | Result | None:
    """Merge all the summaries that ``work`` yields into one, or None if there are none.

    Summaries must be of bounded size and made of NumPy or Arrow values. They are merged in a tree, so that no task
    reads more than a few of them however many partitions there are. The last task applies ``finish``, if given.
    """

    def merged(summaries: Iterable[Summary], tasks: int) -> Iterator[list]:
        summaries = iter(summaries)
        if (first := next(summaries, None)) is not None:
            summary = reduce(merge, summaries, first)
            yield [
                [pickle.dumps(finish(summary) if finish and tasks <= 1 else summary)]
            ]

    def summarise_rows(batches: Batches) -> Iterator[list]:
        return merged(work(batches), partitions)

    def merged_by(tasks: int, summaries: DataFrame) -> DataFrame:
        def merge_summaries(batches: Batches) -> Iterator[list]:
            return merged(
                (
                    pickle.loads(value.as_buffer())
                    for batch in batches
                    for value in batch["summary"]
                ),
                tasks,
            )

        return map_batches(
            summaries.repartition(tasks), merge_summaries, "summary binary"
        )

    count = partitions = rows.rdd.getNumPartitions()
    summaries = map_batches(rows, summarise_rows, "summary binary")
    while count > 1:
        count = math.ceil(count / _FAN_IN)
        summaries = merged_by(count, summaries)
    return next((pickle.loads(row.summary) for row in summaries.collect()), None)


def packed(values: np.ndarray) -> bytes:
    """A flat array in compressed form, in which a mostly empty table is cheap to collect and to broadcast."""
    return zlib.compress(values, 1)


def unpack_array(data: bytes, dtype: type) -> np.ndarray:
    """The array that was :func:`packed`."""
    return np.frombuffer(zlib.decompress(data), dtype)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """A block in which every query compresses what it writes and gives back its shuffles, as :func:`store` does."""
    return overridden(spark, _WRITE_SETTINGS)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder. Inside ``temporary_results`` it lasts as long as the block."""
    with overridden(rows.sparkSession, _WRITE_SETTINGS):
        return materialize(rows, label)


def store_result(rows: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder, where it outlasts the temporary tables that it was made from."""
    with overridden(rows.sparkSession, _WRITE_SETTINGS):
        return write_new_parquet(rows, new_scratch_dir(rows.sparkSession, label))
