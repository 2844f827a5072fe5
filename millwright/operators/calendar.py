"""Fill date gaps in sparse time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize


def fill_calendar(
    totals_df: DataFrame, keys: Sequence[str], date_col: str, calendar: Column
) -> DataFrame:
    """Ensure each key has a row for every date in the ``calendar`` array, filling missing measures with 0.

    ``totals_df`` has one row per key and date, and all its other columns are measures. Rows outside the
    calendar are kept so that running aggregates can include earlier history.
    """
    materialized_df = materialize(totals_df, "dated-totals")
    measures = [
        column for column in totals_df.columns if column not in (*keys, date_col)
    ]
    date_spine_df = (
        materialized_df.select(*keys)
        .distinct()
        .withColumn(date_col, F.explode(calendar))
    )
    return (
        materialized_df.unionByName(date_spine_df, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys, date_col)
        .agg(*(F.zeroifnull(F.sum(measure)).alias(measure) for measure in measures))
    )
