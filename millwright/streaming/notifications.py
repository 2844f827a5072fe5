"""Streaming jobs that coalesce bursts of upload notifications from the landing store into a few refreshes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.times import plus_seconds, window_index
from millwright.ingestion.layout import DEFAULT_LAYOUT
from millwright.operators.intervals import with_chain_start
from millwright.operators.union import union_all
from millwright.sources.keyed import SIGN, KeyedTable
from millwright.sources.scratch import materialize
from millwright.streaming.deduplication import deduplicate_stream
from millwright.streaming.sinks import append_to, for_each_batch, upsert_into


@dataclass(frozen=True)
class CoalescingConfig:
    """Defines which notifications trigger a refresh and the epoch-aligned tumbling windows used to coalesce them."""

    prefix: str = DEFAULT_LAYOUT.watched_prefix
    seconds: int = 30

    def watched(
        self, notifications: DataFrame, lateness: str | None = None
    ) -> DataFrame:
        """Filter notifications to objects under the prefix. Rows with a null name are dropped."""
        filtered = notifications.filter(F.col("name").startswith(self.prefix))
        return filtered.withWatermark("ts", lateness) if lateness else filtered

    def window_id(self, timestamp: Column | str) -> Column:
        return F.concat(
            F.lit("ingestion-"), window_index(timestamp, self.seconds).cast("string")
        )


DEFAULT_COALESCING = CoalescingConfig()


class TriggerWindows:
    """Schedules one refresh per window containing an upload, due one window length after its first notification."""

    SCHEMA = (
        "window_id string, first_arrival timestamp, due_ts timestamp, arrivals long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coalescing: CoalescingConfig = DEFAULT_COALESCING,
    ):
        self.folder = folder
        self.coalescing = coalescing
        self.table = KeyedTable(spark, f"{folder}/triggers", self.SCHEMA, ["window_id"])

    def writer(
        self, notifications: DataFrame, lateness: str | None = None
    ) -> DataStreamWriter:
        seconds = self.coalescing.seconds
        windows = (
            self.coalescing.watched(notifications, lateness)
            .groupBy(F.window("ts", f"{seconds} seconds"))
            .agg(F.min("ts").alias("first_arrival"), F.count("*").alias("arrivals"))
        )
        triggers = windows.withColumns(
            {
                "window_id": self.coalescing.window_id("first_arrival"),
                "due_ts": plus_seconds("first_arrival", seconds),
            }
        )
        return upsert_into(self.table, triggers, self.folder).outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()


class FirstArrivals:
    """Emits the first notification seen for each window immediately and drops the rest."""

    SCHEMA = "window_id string, event_id long, name string, ts timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coalescing: CoalescingConfig = DEFAULT_COALESCING,
    ):
        self.spark = spark
        self.folder = folder
        self.coalescing = coalescing

    def writer(
        self, notifications: DataFrame, lateness: str | None = None
    ) -> DataStreamWriter:
        """Build the stream writer. If set, ``lateness`` must be at least the window length."""
        keyed = self.coalescing.watched(notifications).withColumn(
            "window_id", self.coalescing.window_id("ts")
        )
        return append_to(
            f"{self.folder}/first",
            deduplicate_stream(keyed, ["window_id"], "ts", lateness),
            self.folder,
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/first")


class UploadBursts:
    """Sessionizes notifications into bursts with no gap longer than a window, and counts the refreshes per burst.

    Bursts have no grouping key, so Spark's session windows would send all notifications to a single task. Instead,
    each micro-batch is aggregated to one time span per window, and the spans are merged with nearby stored bursts.
    A late notification can therefore extend a burst or merge two.
    """

    SCHEMA = (
        "burst_start timestamp, burst_end timestamp, notifications long, refreshes long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coalescing: CoalescingConfig = DEFAULT_COALESCING,
    ):
        self.folder = folder
        self.coalescing = coalescing
        self.table = KeyedTable(spark, f"{folder}/bursts", self.SCHEMA, ["burst_start"])

    def writer(self, notifications: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            self.coalescing.watched(notifications).select("ts"),
            self.folder,
            self._apply,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        if self.table.has_batch(batch_id):
            return
        gap = self.coalescing.seconds
        events = batch_df.withColumns(
            {
                "burst_start": F.col("ts"),
                "burst_end": F.col("ts"),
                "notifications": F.lit(1),
            }
        )
        spans = materialize(_merge_spans(events, window_index("ts", gap)), "spans")
        nearby_bursts = materialize(
            _filter_bursts_near_spans(gap, self.table.read(), spans), "neighbours"
        )
        candidates = _merge_spans(
            union_all([spans, nearby_bursts]), F.col("burst_start")
        )
        sessionized = with_chain_start(
            candidates, [], "burst_start", plus_seconds("burst_end", gap)
        )
        # No gap within a burst is long enough to skip a window, so every window it spans triggers a refresh.
        refreshes = (
            window_index("burst_end", gap) - window_index("burst_start", gap) + 1
        )
        merged = _merge_spans(sessionized, F.col("chain_start")).withColumns(
            {"refreshes": refreshes, SIGN: F.lit(1)}
        )
        self.table.commit(
            batch_id, merged.unionByName(nearby_bursts.withColumn(SIGN, F.lit(-1)))
        )


def _filter_bursts_near_spans(
    gap_seconds: int, bursts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return bursts within ``gap_seconds`` of any span, joining on time buckets to limit the pairs compared."""

    def explode_time_buckets(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        time_buckets = F.sequence(
            *(window_index(column, 64 * gap_seconds) for column in (start_col, end_col))
        )
        return df.withColumn("stretch", F.explode(time_buckets))

    bounds = spans.select(
        plus_seconds("burst_start", -gap_seconds).alias("low"),
        plus_seconds("burst_end", gap_seconds).alias("high"),
    )
    pairs = explode_time_buckets(bursts, "burst_start", "burst_end").join(
        explode_time_buckets(bounds, "low", "high"), "stretch"
    )
    return (
        pairs.filter("burst_end >= low AND burst_start <= high")
        .select(*bursts.columns)
        .distinct()
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged = spans.groupBy(group_key.alias("group")).agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("notifications").alias("notifications"),
    )
    return merged.drop("group")
