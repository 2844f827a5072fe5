"""Stream deduplication that avoids shuffling every duplicate of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    lateness: str | None = None,
) -> DataFrame:
    """Keep the first row seen for each key, dropping duplicates across micro-batches.

    If ``lateness`` is set, a key's state is evicted once the watermark on ``event_time_col`` passes it.
    """
    keys = list(keys)
    pre_deduplicated = _deduplicate_arrow_batches(stream, keys)
    if not lateness:
        return pre_deduplicated.dropDuplicates(keys)
    watermarked = pre_deduplicated.withWatermark(event_time_col, lateness)
    return (
        watermarked.dropDuplicates(keys)
        if event_time_col in keys
        else watermarked.dropDuplicatesWithinWatermark(keys)
    )


def _deduplicate_arrow_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, since streaming ``dropDuplicates`` has no map-side deduplication."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
