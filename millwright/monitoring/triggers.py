"""Analysis for tuning the window that coalesces uploads into a single refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import MICROS_PER_SECOND, window_index
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout

CANDIDATE_SECONDS = (10, 30, 60, 300, 900)


def compare_window_lengths(
    arrivals_df: DataFrame,
    window_lengths: Sequence[int] = CANDIDATE_SECONDS,
    layout: LandingLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Simulate the refresh count and mean wait time for each window length, using past notifications.

    A refresh is due one full window after its first notification, so a longer window trades freshness for fewer runs.
    """
    window_secs = F.col("window_seconds").cast("long")
    offset_secs = (
        F.pmod(F.unix_micros("ts"), window_secs * MICROS_PER_SECOND) / MICROS_PER_SECOND
    )
    windows_df = (
        arrivals_df.filter(F.col("name").startswith(layout.watched_prefix))
        .withColumn("window_seconds", F.explode(F.lit(list(window_lengths))))
        .groupBy("window_seconds", window_index("ts", window_secs))
        .agg(
            F.count("*").alias("arrivals"),
            (window_secs + F.min(offset_secs) - F.avg(offset_secs)).alias("wait"),
        )
    )
    return windows_df.groupBy("window_seconds").agg(
        F.count("*").alias("refreshes"),
        F.avg("arrivals").alias("mean_arrivals"),
        F.max("arrivals").alias("max_arrivals"),
        (F.sum(F.col("wait") * F.col("arrivals")) / F.sum("arrivals")).alias(
            "mean_wait_seconds"
        ),
    )
