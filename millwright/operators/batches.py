"""Split a DataFrame into batches by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_number(num_batches: int, *columns: str) -> Column:
    """Assign each row a batch number by hashing ``columns``. The result is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), num_batches)


def split_into_batches(
    df: DataFrame, num_batches: int, *columns: str
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` disjoint batches. Rows with equal values in ``columns`` share a batch."""
    return [
        df.filter(batch_number(num_batches, *columns) == batch_id)
        for batch_id in range(num_batches)
    ]
