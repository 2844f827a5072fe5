"""As-of joins that match each row to the nearest event in time without a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from millwright.operators.running import Ordering, last_before


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    forward: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before its time. Unmatched rows get nulls.

    If ``forward`` is set, match the earliest event at or after that time. Time columns are dates or timestamps.
    Null keys and times never match. ``events_df`` should have one row per key and time.

    The inputs are unioned and events are forward-filled in time order, so the cost is that of a sort.
    Set ``bounded`` if every key has few rows on both sides; see :class:`Ordering`.
    """
    event_columns = [column for column in events_df.columns if column not in join_keys]
    direction = -1 if forward else 1
    right_df = events_df.dropna(subset=[*join_keys, event_time_col]).select(
        *join_keys,
        (_to_epoch_units(events_df, event_time_col) * direction).alias("_time"),
        F.struct(*event_columns).alias("_event"),
    )
    # Events have a null _spread, so they sort before rows with the same time. The hash acts as a salt, letting
    # rows with the same key and time fall into different slices.
    left_df = df.withColumns(
        {
            "_time": _to_epoch_units(df, time_col) * direction,
            "_spread": F.hash(*df.columns),
        }
    )

    ordering = Ordering(join_keys, ["_time", "_spread"], bounded)
    combined_df = ordering.slice(
        left_df.unionByName(right_df, allowMissingColumns=True)
    )
    matched_df = ordering.running(combined_df, _match=last_before(F.col("_event")))
    return matched_df.filter(F.col("_spread").isNotNull()).select(
        *df.columns, "_match.*"
    )


def _to_epoch_units(df: DataFrame, time_col: str) -> Column:
    return (
        F.unix_date(time_col)
        if df.schema[time_col].dataType == DateType()
        else F.unix_micros(time_col)
    )
