"""Load health reports from the audit log. Audit rows are delivered at least once, so duplicates are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.times import MICROS_PER_SECOND, seconds_between, utc_date
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.operators.asof import asof_join
from millwright.operators.calendar import fill_calendar
from millwright.operators.lookup import lookup
from millwright.periods import REPORTING_PERIOD, Period
from millwright.schema import labels


def succeeded() -> Column:
    return F.col("status") == labels.SUCCESS


def failed() -> Column:
    return F.col("status") == labels.ERROR


def daily_health(audit_df: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Report loads and errors per table for every day in ``period``. Data is fresh when ``days_since_load`` is 0."""
    daily_df = (
        audit_df.distinct()
        .groupBy("table_name", utc_date("run_ts").alias("report_date"))
        .agg(
            F.count_distinct("run_ts").alias("runs"),
            F.count_if(succeeded()).alias("loads"),
            F.count_if(failed()).alias("errors"),
            F.count_distinct(F.when(failed(), F.col("source_file"))).alias(
                "failed_files"
            ),
            F.sum(F.when(succeeded(), F.col("rows_ingested"))).alias("rows_ingested"),
        )
    )
    running_window = Window.partitionBy("table_name").orderBy("report_date")
    last_load_date = F.max(F.when(F.col("loads") > 0, F.col("report_date"))).over(
        running_window
    )
    return (
        fill_calendar(daily_df, ["table_name"], "report_date", period.days())
        .withColumn("days_since_load", F.datediff("report_date", last_load_date))
        .filter(F.col("report_date").between(period.first_day, period.last_day))
    )


def unresolved_failures(audit_df: DataFrame) -> DataFrame:
    """Return files that failed and have not loaded since, with their attempt count and latest error."""
    last_loads_df = (
        audit_df.filter(succeeded())
        .groupBy("source_file")
        .agg(F.max("run_ts").alias("last_load"))
    )
    unresolved_df = lookup(
        audit_df.filter(failed()), last_loads_df, ["source_file"]
    ).filter(F.col("last_load").isNull() | (F.col("last_load") < F.col("run_ts")))
    latest_first_key = F.struct(
        -F.unix_micros("run_ts"), F.isnull("error_message"), "error_message"
    )
    return (
        unresolved_df.distinct()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("attempts"),
            F.min("run_ts").alias("first_error_ts"),
            F.max("run_ts").alias("last_error_ts"),
            F.min_by("error_message", latest_first_key).alias("last_error"),
            (F.count("last_load") > 0).alias("loaded_before"),
        )
    )


def blocked_periods(audit_df: DataFrame) -> DataFrame:
    """Find each table's periods of consecutive runs in which a rejected file blocked the mart refresh.

    All failed runs in a period share the same next successful run, so that run is used as the grouping key.
    """
    successful_runs_df = (
        audit_df.groupBy("table_name", F.col("run_ts").alias("recovered_at"))
        .agg(F.bool_or(failed()).alias("failed"))
        .filter("NOT failed")
        .drop("failed")
    )
    errors_df = (
        audit_df.filter(failed())
        .select("table_name", "run_ts", "source_file")
        .distinct()
    )
    periods_df = (
        asof_join(
            errors_df,
            successful_runs_df,
            ["table_name"],
            "run_ts",
            "recovered_at",
            forward=True,
        )
        .groupBy("table_name", "recovered_at")
        .agg(
            F.min("run_ts").alias("blocked_from"),
            F.count_distinct("run_ts").alias("failed_runs"),
            F.count_distinct("source_file").alias("failed_files"),
        )
    )
    blocked_micros = F.unix_micros("recovered_at") - F.unix_micros("blocked_from")
    blocked_secs = F.call_function(
        "div", blocked_micros, F.lit(MICROS_PER_SECOND)
    ).alias("blocked_seconds")
    return periods_df.select(
        "table_name",
        "blocked_from",
        "failed_runs",
        "failed_files",
        "recovered_at",
        blocked_secs,
    )


def load_latency(
    arrivals_df: DataFrame, audit_df: DataFrame, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Report latency from upload to the next successful load, and the pending upload count, by table and day.

    Redelivered notifications are deduplicated, keeping the earliest timestamp.
    """
    uploads_df = (
        layout.waiting(arrivals_df)
        .groupBy(
            "event_id",
            "table_name",
            layout.source_file(F.col("name")).alias("source_file"),
        )
        .agg(F.min("ts").alias("ts"))
    )
    loads_df = audit_df.filter(succeeded()).select("source_file", "run_ts").distinct()
    latency_secs = seconds_between("ts", "run_ts")
    return (
        asof_join(uploads_df, loads_df, ["source_file"], "ts", "run_ts", forward=True)
        .groupBy("table_name", utc_date("ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(latency_secs.isNull()).alias("never_loaded"),
            F.avg(latency_secs).alias("mean_seconds"),
            F.max(latency_secs).alias("max_seconds"),
        )
    )
