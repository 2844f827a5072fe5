"""Replay historical data through a streaming job to backfill its output or compare it with a batch result."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwright.operators.batches import batch_number
from millwright.session import STATE_SETTINGS, overridden
from millwright.sources import folders
from millwright.sources.scratch import new_scratch_dir

NUM_BATCHES = 3
ROWS_PER_PARTITION = 2_000_000


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the off-heap RocksDB state store, regardless of the session default."""
    with overridden(writer._spark, STATE_SETTINGS):
        return writer.start()


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop it."""
    _await_termination(start(writer.trigger(availableNow=True)))


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    build_writer: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Replay all rows through ``build_writer``, which takes one stream per table. Rows are not in event-time order.

    A copy of each table is split into batches, which are moved into the stream's source directory one at a time. The
    query is stopped after each batch, so every batch after the first runs in a query resumed from its checkpoint.

    Adaptive query execution cannot resize state store partitions, so their number is derived from the input row count.
    """
    spark = tables[0].sparkSession
    row_count = sum(table.count() for table in tables)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism
    )
    tables_by_dir = {new_scratch_dir(spark, "replay"): table for table in tables}
    for replay_dir, table in tables_by_dir.items():
        batched_df = table.withColumn(
            "batch", batch_number(num_batches, *table.columns)
        )
        batched_df.write.parquet(f"{replay_dir}/held", partitionBy="batch")
        folders.create(spark, f"{replay_dir}/released")
    for batch_index in range(num_batches):
        for replay_dir in tables_by_dir:
            folders.rename(
                spark,
                f"{replay_dir}/held/batch={batch_index}",
                f"{replay_dir}/released/{batch_index}",
            )
        streams = (
            spark.readStream.schema(table.schema).parquet(
                f"{replay_dir}/released", recursiveFileLookup=True
            )
            for replay_dir, table in tables_by_dir.items()
        )
        writer = build_writer(*streams).trigger(availableNow=True)
        with overridden(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            query = start(writer)
        _await_termination(query)
