"""Running totals, maxima and previous values over groups of any size.

A window shuffles all rows for a key to one task, or the entire table when there is no key. To avoid that skew,
this module splits rows into evenly sized range partitions (slices). The window runs within each slice, and
slices exchange only one partial aggregate for each key on a slice boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"
_ON_EDGE = "_on_edge"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows preceding the current row.

    ``fold`` aggregates values in window order, ``summarise`` aggregates unordered rows given their sort key,
    and ``combine`` merges an earlier partial aggregate with a later one. All three treat null as "no value".
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of preceding rows (0 for the first row)."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum of preceding rows (null for the first row)."""
    return RunningAggregate(
        value, fold=F.max, summarise=lambda values, _: F.max(values), combine=F.greatest
    )


def last_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarise=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class Ordering:
    """Groups rows by ``keys`` and sorts them ascending by ``order``, which should be unique within a group.

    Call :meth:`slice` once and :meth:`running` as often as needed. Set ``bounded`` when group size is limited,
    for example to one row per calendar day, to use a plain window instead.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bounded: bool = False

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and tag each with its slice ID.

        Spark samples the data to pick range bounds, so the result is materialized. This keeps the slices
        stable across later reads and across retries after executor loss.
        """
        if self.bounded:
            return df
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        if not self.keys:
            return sliced_df.withColumn(_ON_EDGE, F.lit(True))
        group_key = self._group()
        bounds_df = sliced_df.groupBy(_SLICE).agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        is_boundary = (group_key == F.col("_first")) | (group_key == F.col("_last"))
        # Safe to broadcast: one row per slice, regardless of data size.
        return sliced_df.join(F.broadcast(bounds_df), _SLICE).select(
            *sliced_df.columns, is_boundary.alias(_ON_EDGE)
        )

    def running(self, sliced_df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the preceding rows of the same group."""
        window = _rows_before(
            self.keys if self.bounded else [_SLICE, _ON_EDGE, *self.keys], self.order
        )
        local_df = sliced_df.withColumns(
            {name: spec.fold(spec.value).over(window) for name, spec in columns.items()}
        )
        if self.bounded:
            return local_df.withColumns(
                {
                    name: spec.combine(F.lit(None), F.col(name))
                    for name, spec in columns.items()
                }
            )

        # Safe to broadcast: at most two rows per slice.
        prefix_df = F.broadcast(self._carried_into_slices(sliced_df, columns))
        joined_df = local_df.withColumn(_GROUP, self._group()).join(
            prefix_df, [_SLICE, _GROUP], "left"
        )
        merged_aggs = {
            name: spec.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, spec in columns.items()
        }
        return joined_df.withColumns(merged_aggs).select(*local_df.columns)

    def _group(self) -> Column:
        return F.struct(*self.keys) if self.keys else F.lit(0)

    def _carried_into_slices(
        self, sliced_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For the first and last group of each slice, aggregate that group's rows in all preceding slices."""
        sort_key = F.struct(*self.order)
        partials_df = (
            sliced_df.filter(_ON_EDGE)
            .withColumn(_GROUP, self._group())
            .groupBy(_SLICE, _GROUP)
            .agg(
                *(
                    spec.summarise(spec.value, sort_key).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        window = _rows_before([_GROUP], [_SLICE])
        prefix_aggs = (
            spec.fold(F.col(name)).over(window).alias(f"_carried_{name}")
            for name, spec in columns.items()
        )
        return partials_df.select(_SLICE, _GROUP, *prefix_aggs)


def _rows_before(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
