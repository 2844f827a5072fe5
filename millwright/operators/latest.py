"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(
    columns: Sequence[str], keys: Sequence[str], newest_by: Sequence[str]
) -> list[Column]:
    """Return the sort order that ranks each key's latest version first.

    Sorts by ``newest_by`` descending and breaks ties on the remaining columns ascending, so the result never
    depends on load or read order. Nulls always sort last.
    """
    tie_breakers = [
        column for column in columns if column not in keys and column not in newest_by
    ]
    return [
        *map(F.desc_nulls_last, newest_by),
        *map(F.asc_nulls_last, tie_breakers),
    ] or [F.lit(0)]


def required_dedup_columns(
    columns: Sequence[str], required: Sequence[str], selected: Sequence[str]
) -> list[str]:
    """Return the columns needed to determine the ``selected`` values of each key's latest version.

    These are the ``required`` keys and dates, plus the tie-breakers up to the last selected one. Later columns only
    break ties between rows that already match on every selected column.
    """
    last_idx = max(
        (
            i
            for i, column in enumerate(columns)
            if column in selected and column not in required
        ),
        default=-1,
    )
    return [
        column
        for i, column in enumerate(columns)
        if i <= last_idx or column in required
    ]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies a row number limit both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``keys``, including null keys, keeping the first row in :func:`version_order`.

    Pass ``columns`` when only a subset is needed, so that only the :func:`required_dedup_columns` are read.
    """
    output_columns = list(columns) or df.columns
    dedup_columns = required_dedup_columns(
        df.columns, [*keys, *newest_by], output_columns
    )
    window = Window.partitionBy(*keys).orderBy(
        *version_order(dedup_columns, keys, newest_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .select(*output_columns)
    )
