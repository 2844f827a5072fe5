"""Many-to-one joins that are robust to skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. Null keys match only if ``match_nulls`` is set.

    There is no broadcast hint, because lookup tables grow with the data. Spark broadcasts the table when its
    measured size allows. Otherwise adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE does this only if both sides are shuffled for the join itself. A table that was just deduplicated or
    grouped by its key would reuse that partitioning and silently disable skew handling. Null-safe equality
    requires a different partitioning than the plain key, so it is used in both modes.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(join_keys))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table that is usually much smaller than its source.

    This lets Spark check its size when planning the join, rather than after shuffling the other side.
    """
    return materialize(lookup_df, "lookup")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, null keys included. Unlike a window, this avoids moving a group to one task."""
    materialized_df = materialize(df, "groups")
    totals_df = materialized_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(
        materialized_df, materialize_lookup(totals_df), keys, match_nulls=True
    )
