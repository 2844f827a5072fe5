"""Persisted group aggregates that support incremental inserts and retractions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.functions.flags import any_of
from millwright.operators.lookup import lookup
from millwright.sources.keyed import SIGN, KeyedTable
from millwright.sources.scratch import materialize_with_metrics

# Amounts below this limit are summed as decimals, with headroom for ten trillion values per group.
_EXACT_LIMIT = 1e13
_EXACT_TYPE = "decimal(38,12)"
_ACCUMULATOR_TYPES = {"count": "long", "exact": _EXACT_TYPE, "oversized": "double"}


class RetractableTotals:
    """Maintains each group's row count (``rows``) and the count and sum of each amount. Empty groups are deleted.

    Subtracting doubles would accumulate rounding error with every batch, and one extreme outlier would permanently
    absorb the other values in its group. Sums are therefore stored as decimals. Oversized amounts are summed
    separately and never subtracted: retracting one recomputes the oversized sum from the group's current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        amount_columns: Sequence[str],
    ):
        self.keys = StructType.fromDDL(key_schema).names
        self.amounts = amount_columns
        accumulator_fields = (
            f"{column}_{suffix} {data_type}"
            for column in amount_columns
            for suffix, data_type in _ACCUMULATOR_TYPES.items()
        )
        self.table = KeyedTable(
            spark,
            path,
            ", ".join([key_schema, "rows long", *accumulator_fields]),
            self.keys,
        )

    def apply(
        self,
        batch_id: int,
        changes_df: DataFrame,
        get_current_rows: Callable[[], DataFrame],
    ) -> None:
        """Add rows with sign 1 and retract rows with sign -1, rewriting only the affected groups.

        ``get_current_rows`` returns all rows after the batch. It is called only if an oversized amount is retracted.
        """
        delta_exprs = [
            expr for column in self.amounts for expr in _build_signed_deltas(column)
        ]
        oversized_retraction_flag = F.when(
            (F.col(SIGN) < 0) & self._has_oversized(), 1
        ).alias("losses")
        summed_df = self._sum(
            changes_df.select(
                *self.keys,
                F.col(SIGN).alias("rows"),
                *delta_exprs,
                oversized_retraction_flag,
            )
        )
        deltas_df, (recompute_group_count,) = materialize_with_metrics(
            summed_df, "delta", F.count("losses")
        )
        updated_df = self._sum(
            self.table.rows_with_keys_of(deltas_df).unionByName(
                deltas_df, allowMissingColumns=True
            )
        )
        if recompute_group_count:
            oversized_exprs = {
                f"{column}_oversized": _oversized(column) for column in self.amounts
            }
            oversized_df = (
                get_current_rows()
                .filter(self._has_oversized())
                .withColumns(oversized_exprs)
                .select(*self.keys, *oversized_exprs)
            )
            updated_df = lookup(
                updated_df.drop(*oversized_exprs),
                self._sum(oversized_df),
                self.keys,
                match_nulls=True,
            )
        self.table.commit(
            batch_id,
            updated_df.withColumn(SIGN, F.when(F.col("rows") > 0, 1).otherwise(-1)),
        )

    def _has_oversized(self) -> Column:
        return any_of(
            (F.col(c) >= _EXACT_LIMIT) | (F.col(c) <= -_EXACT_LIMIT)
            for c in self.amounts
        )

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in self.keys)
        )


def _oversized(column: str) -> Column:
    return F.when(F.abs(column) >= _EXACT_LIMIT, F.col(column).cast("double"))


def _build_signed_deltas(column: str) -> list[Column]:
    value, sign = F.col(column), F.col(SIGN)
    return [
        F.when(value.isNotNull(), sign).alias(f"{column}_count"),
        F.when(F.abs(value) < _EXACT_LIMIT, (value * sign).cast(_EXACT_TYPE)).alias(
            f"{column}_exact"
        ),
        F.when(sign > 0, _oversized(column)).alias(f"{column}_oversized"),
    ]


def count_of(column: str) -> Column:
    """Return the group's non-null count of ``column`` from the stored totals."""
    return F.zeroifnull(f"{column}_count")


def sum_of(column: str) -> Column:
    """Return the group's sum of ``column`` from the stored totals, or null if all values are null."""
    total = F.zeroifnull(f"{column}_exact").cast("double") + F.zeroifnull(
        f"{column}_oversized"
    )
    return F.when(count_of(column) > 0, total)


def mean_of(column: str) -> Column:
    """Return the group's mean of ``column`` from the stored totals, or null if all values are null."""
    return F.try_divide(sum_of(column), count_of(column))
