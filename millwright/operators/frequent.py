"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merge sketches in groups of this many input partitions first, so that no single task has to merge them all.
_PARTITIONS_PER_MERGE = 512


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Find values whose fraction of a column's non-null rows exceeds ``support``. All columns must share a type.

    Every such value is returned, and none below ``support / 2``. A frequent-items sketch that tracks ``m`` values
    has an error under ``3 / m`` of the rows, so tracking ``12 / support`` values keeps the error in
    ``estimated_rows`` within ``support / 4`` of the rows. The cutoff is midway between ``support / 2`` and ``support``.
    """
    sketch_size = math.ceil(12 / support)
    top_k = math.ceil(2 / support)
    unpivoted_df = df.unpivot([], list(columns), "column_name", "key_value").filter(
        F.col("key_value").isNotNull()
    )
    partial_sketches_df = (
        unpivoted_df.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {sketch_size})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("rows").alias("rows_counted"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "key_value", "estimated_rows"
    )
    estimates_df = merged_sketches_df.select("column_name", candidates, "rows_counted")
    return estimates_df.filter(
        F.col("estimated_rows") >= 0.75 * support * F.col("rows_counted")
    )
