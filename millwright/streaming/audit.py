"""Streaming jobs that monitor the audit log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.times import window_index
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.monitoring.loads import failed, succeeded
from millwright.operators.union import union_all
from millwright.sources.keyed import SIGN, KeyedTable
from millwright.streaming.deduplication import deduplicate_stream
from millwright.streaming.sinks import upsert_into


def _deduplicate_rows(
    stream: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    return deduplicate_stream(stream, stream.columns, event_time_col, lateness)


class LoadErrorRates:
    """Computes each table's load error rate over a sliding window of the audit log."""

    SCHEMA = "table_name string, window_start timestamp, attempts long, errors long, error_rate double, rows_ingested long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self.folder = folder
        self.window = F.window("run_ts", length, slide)
        self.table = KeyedTable(
            spark, f"{folder}/windows", self.SCHEMA, ["table_name", "window_start"]
        )

    def writer(
        self, audit_log: DataFrame, lateness: str | None = None
    ) -> DataStreamWriter:
        window_totals = (
            _deduplicate_rows(audit_log, "run_ts", lateness)
            .groupBy("table_name", self.window)
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(failed()).alias("errors"),
                F.zeroifnull(F.sum(F.when(succeeded(), F.col("rows_ingested")))).alias(
                    "rows_ingested"
                ),
            )
        )
        error_rates = window_totals.withColumns(
            {
                "window_start": F.col("window.start"),
                "error_rate": F.col("errors") / F.col("attempts"),
            }
        )
        return upsert_into(self.table, error_rates, self.folder).outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()


class ArrivalAttempts:
    """Left-joins each upload to its load attempts within the deadline. Attempt columns are null until one matches.

    A stream-stream outer join emits unmatched rows only after the watermark passes, and drops late rows. Instead,
    each arrival is written immediately as unmatched, and that row is retracted when the inner join finds an attempt.
    """

    SCHEMA = "event_id long, name string, ts timestamp, run_ts timestamp, status string"
    KEYS = ("event_id", "name", "ts", "run_ts", "status")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_seconds: int = 1_800,
        layout: LandingLayout = DEFAULT_LAYOUT,
    ):
        self.folder = folder
        self.deadline_seconds = deadline_seconds
        self.layout = layout
        self.table = KeyedTable(spark, f"{folder}/arrivals", self.SCHEMA, self.KEYS)

    def writer(
        self,
        notifications: DataFrame,
        audit_log: DataFrame,
        lateness: str | None = None,
    ) -> DataStreamWriter:
        name = F.col("name")
        deadline = self.deadline_seconds
        uploads = notifications.filter(
            name.startswith(self.layout.watched_prefix) & ~name.endswith("/")
        )
        arrivals = _deduplicate_rows(
            uploads.select("event_id", "name", "ts"), "ts", lateness
        )
        attempts = _deduplicate_rows(
            audit_log.select("source_file", "run_ts", "status"), "run_ts", lateness
        )

        # An attempt can only match arrivals in the same or the previous time bucket. Adding the bucket to the join
        # key spreads a frequently uploaded file name across tasks and avoids joining it against its entire history.
        time_bucket = window_index("run_ts", deadline)
        matches = arrivals.join(
            attempts.withColumn(
                "stretch", F.explode(F.array(time_bucket - 1, time_bucket))
            ),
            [
                self.layout.source_file(name) == F.col("source_file"),
                window_index("ts", deadline) == F.col("stretch"),
                F.col("run_ts").between(
                    F.col("ts"), F.col("ts") + F.lit(timedelta(seconds=deadline))
                ),
            ],
        )
        updates = union_all([matches.select(*self.table.schema.names), arrivals])
        return upsert_into(self.table, updates, self.folder, _retract_unmatched)

    def read(self) -> DataFrame:
        return self.table.read()


def _retract_unmatched(news: DataFrame) -> DataFrame:
    """Convert new rows to signed changes. A match retracts its arrival's unmatched row, even within the same batch."""
    upsert = F.struct("run_ts", "status", F.lit(1).alias(SIGN))
    retraction = F.struct(
        F.lit(None).alias("run_ts"), F.lit(None).alias("status"), F.lit(-1).alias(SIGN)
    )
    changes = F.when(F.isnull("run_ts"), F.array(upsert)).otherwise(
        F.array(upsert, retraction)
    )
    signed_df = news.select("event_id", "name", "ts", F.inline(changes))
    return signed_df.groupBy(*news.columns).agg(F.min(SIGN).alias(SIGN))
