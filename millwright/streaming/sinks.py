"""Sinks that write the output of streaming jobs with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millwright.sources.keyed import SIGN, KeyedTable
from millwright.sources.scratch import temporary_results


def for_each_batch(
    stream: DataFrame, folder: str, batch_fn: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Call ``batch_fn(batch_id, batch_df)`` for each micro-batch. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(stream.sparkSession):
            batch_fn(batch_id, batch_df)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def upsert_into(
    table: KeyedTable,
    stream: DataFrame,
    folder: str,
    to_changes: Callable[[DataFrame], DataFrame] = lambda df: df.withColumn(
        SIGN, F.lit(1)
    ),
) -> DataStreamWriter:
    """Commit each batch of a stateful stream to a keyed table, as upserts or as signed changes from ``to_changes``."""

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        if table.has_batch(batch_id):
            # This batch's output was committed before the restart, but it must run again for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_id, to_changes(batch_df))

    return for_each_batch(stream, folder, upsert_batch)


def append_to(location: str, stream: DataFrame, folder: str) -> DataStreamWriter:
    """Append to a Parquet table using Spark's file sink, whose metadata log excludes files from uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=location, checkpointLocation=f"{folder}/checkpoint"
    )
