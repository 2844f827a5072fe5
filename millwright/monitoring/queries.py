"""Entry points for running the monitoring reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.monitoring import deliveries, loads, triggers
from millwright.schema.tables import AUDIT_LOG, FILE_ARRIVALS, RAW_ORDER_RECORDS
from millwright.sources.tables import read_table, read_tables


def ingestion_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily loads, errors and freshness for each table."""
    return loads.daily_health(read_table(spark, data_dir, AUDIT_LOG))


def stuck_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that failed and have not loaded since."""
    return loads.unresolved_failures(read_table(spark, data_dir, AUDIT_LOG))


def blocked_refresh_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which rejected files blocked the mart refresh."""
    return loads.blocked_periods(read_table(spark, data_dir, AUDIT_LOG))


def arrival_to_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upload-to-load latency by table and day."""
    return loads.load_latency(*read_tables(spark, data_dir, FILE_ARRIVALS, AUDIT_LOG))


def refresh_window_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simulated refresh counts and wait times across coalescing window lengths."""
    return triggers.compare_window_lengths(read_table(spark, data_dir, FILE_ARRIVALS))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report work order status transitions and the time spent in each status."""
    return deliveries.status_transitions(read_table(spark, data_dir, RAW_ORDER_RECORDS))


def late_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of order records by month."""
    return deliveries.lateness(read_table(spark, data_dir, RAW_ORDER_RECORDS))
