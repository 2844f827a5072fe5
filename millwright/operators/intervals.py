"""Merge overlapping intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.running import Ordering, max_before


def with_chain_start(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    effective_end: Column,
    bounded: bool = False,
) -> DataFrame:
    """Add ``chain_start``, the earliest start in each row's chain of overlapping intervals.

    An interval joins a chain if it starts at or before an earlier interval's ``effective_end`` (its end plus any
    gap tolerance). Group by ``chain_start`` to merge each chain. Starts should be unique within a key, so
    aggregate by ``start_col`` first. For ``bounded``, see :class:`Ordering`.
    """
    ordering = Ordering(keys, [start_col], bounded)
    max_end_df = ordering.running(
        ordering.slice(intervals_df), _reached=max_before(effective_end)
    )
    is_chain_start = F.col("_reached").isNull() | (F.col(start_col) > F.col("_reached"))
    starts_df = max_end_df.withColumn(
        "_opened", F.when(is_chain_start, F.col(start_col))
    )
    filled_df = ordering.running(starts_df, _inherited=max_before(F.col("_opened")))
    return filled_df.select(
        *intervals_df.columns, F.coalesce("_opened", "_inherited").alias("chain_start")
    )
