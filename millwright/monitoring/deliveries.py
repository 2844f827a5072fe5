"""Reports on order changes between deliveries. These use the raw feed, the only source of record arrival times.

An order can be re-sent any number of times, so its records are sorted in slices rather than in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.casts import to_integer, to_iso_date
from millwright.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from millwright.operators.running import Ordering, last_before, max_before


def status_transitions(raw_df: DataFrame) -> DataFrame:
    """Count the transitions between each pair of statuses, with the mean hours spent in the previous status."""
    typed_df = raw_df.select(
        to_integer(F.col("id")).alias("id"), "received_ts", "record_id", "status"
    ).dropna()
    ordering = Ordering(["id"], ["received_ts", "record_id"])
    lagged_df = ordering.running(
        ordering.slice(typed_df), from_status=last_before(F.col("status"))
    )
    status_changes_df = lagged_df.filter(
        ~F.col("status").eqNullSafe(F.col("from_status"))
    )
    transitions_df = ordering.running(
        status_changes_df, since=last_before(F.col("received_ts"))
    )
    return (
        transitions_df.dropna(subset=["from_status"])
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("id").alias("distinct_orders"),
            F.avg(seconds_between("since", "received_ts") / SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def lateness(raw_df: DataFrame) -> DataFrame:
    """Report arrival delay, restatements of earlier months and outdated records by month received.

    A record is ``outdated`` if a newer version of its order was received strictly earlier. Records with the same
    arrival time are sorted oldest version first, so they cannot mark each other as outdated.
    """
    date_columns = ["data_abertura", "data_conclusao"]
    typed_df = raw_df.select(
        to_integer(F.col("id")).alias("id"),
        "received_ts",
        "record_id",
        *(to_iso_date(F.col(column)).alias(column) for column in date_columns),
    ).dropna(subset=["id", "data_abertura"])
    version = F.struct(*date_columns)
    ordering = Ordering(["id"], ["received_ts", *date_columns, "record_id"])
    running_max_df = ordering.running(
        ordering.slice(typed_df), newest_so_far=max_before(version)
    )

    received_date = utc_date("received_ts")
    received_month = F.trunc(received_date, "month")
    delay_days = F.datediff(received_date, F.greatest(*date_columns))
    return running_max_df.groupBy(received_month.alias("received_month")).agg(
        F.count("*").alias("records"),
        F.avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if(F.col("data_abertura") < received_month).alias("restating"),
        F.count_if(F.col("newest_so_far") > version).alias("outdated"),
    )
