"""Upsert batches of records into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.operators.latest import (
    required_dedup_columns,
    top_n_per_key,
    keep_latest,
    version_order,
)
from millwright.operators.lookup import lookup
from millwright.schema.declaration import TableSpec
from millwright.sources.keyed import BATCH_ID, SIGN, KeyedTable
from millwright.sources.scratch import temporary_results


class CurrentRecords:
    """A current-state table holding the latest version of each key.

    A stored row is replaced only by a higher-ranked version, so merges are idempotent and independent of batch order.
    Pass ``columns`` to store only those columns and the ones needed to deduplicate them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        columns: Sequence[str] = (),
    ):
        self.spec = spec
        self.columns = required_dedup_columns(
            spec.column_names,
            [*spec.keys, *spec.newest_by],
            columns or spec.column_names,
        )
        self.table = KeyedTable(
            spark,
            path,
            StructType([spec.schema[name] for name in self.columns]),
            spec.keys,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch and return its changelog: new rows with sign 1 and replaced rows with sign -1."""
        if not self.table.has_batch(batch_id):
            with temporary_results(batch_df.sparkSession):
                self.table.commit(
                    batch_id, self._improvements(batch_df.select(*self.columns))
                )
        return self.table.batch(batch_id)

    def _improvements(self, batch_df: DataFrame) -> DataFrame:
        keys = self.spec.keys
        newest_by = self.spec.newest_by
        incoming_df = keep_latest(batch_df, keys, newest_by).withColumn(SIGN, F.lit(1))
        if not self.table.next_batch():
            return incoming_df
        existing_df = self.table.rows_with_keys_of(batch_df).withColumn(SIGN, F.lit(-1))
        # Each key has at most one existing and one incoming row. Ties keep the existing row.
        order_by = [*version_order(self.columns, keys, newest_by), F.col(SIGN)]
        ranked_df = top_n_per_key(
            existing_df.unionByName(incoming_df), keys, order_by, 2
        )
        return ranked_df.filter((F.col("place") == 1) == (F.col(SIGN) == 1))

    def with_outcomes(self, since: int) -> DataFrame:
        """Return each current row with its merge ``outcome`` from batch ``since`` onward and its ``previous`` row."""
        keys = self.spec.keys
        row = F.struct(*self.columns)
        is_new = F.sum(SIGN) > 0
        outcomes_df = (
            self.table.changes(since)
            .groupBy(*keys)
            .agg(
                F.when(is_new, "INSERTED").otherwise("UPDATED").alias("outcome"),
                F.when(~is_new, F.min_by(row, F.struct(BATCH_ID, SIGN))).alias(
                    "previous"
                ),
            )
        )
        return lookup(self.read(), outcomes_df, keys, match_nulls=True).withColumns(
            {
                "outcome": F.coalesce("outcome", F.lit("UNCHANGED")),
                "previous": F.when(F.isnull("outcome"), row).otherwise(
                    F.col("previous")
                ),
            }
        )
