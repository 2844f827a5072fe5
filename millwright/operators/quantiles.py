"""Exact order statistics for large groups.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. This module instead computes the
positions of each distinct value in its sorted group, so that any quantile becomes an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.lookup import lookup
from millwright.operators.running import Ordering, total_before


def value_positions(
    df: DataFrame, keys: Sequence[str], value: Column, bounded: bool = False
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct non-null ``value``.

    ``repeats`` counts rows with that value, ``smaller`` rows with a smaller value, and ``group_size`` all non-null
    rows in the group. Set ``bounded`` if every group has few distinct values; see :class:`Ordering`.
    """
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("repeats"))
    )
    ordering = Ordering(keys, ["value"], bounded)
    sliced_df = ordering.slice(counts_df)
    cumulative_df = ordering.running(sliced_df, smaller=total_before(F.col("repeats")))
    if bounded:
        return cumulative_df.withColumn(
            "group_size", F.sum("repeats").over(Window.partitionBy(*keys))
        )
    group_sizes_df = sliced_df.groupBy(*keys).agg(F.sum("repeats").alias("group_size"))
    return lookup(cumulative_df, group_sizes_df, keys, match_nulls=True)


def value_at(position: Column) -> Column:
    """Aggregate :func:`value_positions` output to the value at a zero-based ``position`` in ascending order."""
    return F.max(F.when(F.col("smaller") <= position, F.col("value")))


def nearest_rank_quantile(probability: float) -> Column:
    """Aggregate :func:`value_positions` output to the smallest value with cumulative fraction >= ``probability``."""
    return value_at(F.ceil(F.col("group_size") * probability) - 1)


def interpolated_quantile(probability: float) -> Column:
    """Aggregate :func:`value_positions` output to a quantile, interpolating linearly between adjacent values."""
    position = (F.col("group_size") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
