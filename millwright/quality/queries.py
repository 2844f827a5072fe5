"""Data quality reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.catalog import MARTS, MODELS, derive_from_enriched
from millwright.models.current import current_orders, enrich_orders, with_equipment
from millwright.models.marts import COST_INPUTS, MART_INPUTS, cost_mart
from millwright.operators.frequent import frequent_values
from millwright.quality import identity, orders, profile, rules, spelling
from millwright.quality.checks import record_failures, with_failed_checks
from millwright.quality.reconciliation import reconcile_marts
from millwright.quality.suite import ALL_CHECKS, SOURCE_CHECKS
from millwright.schema.tables import EQUIPMENT, ORDERS, STAGING_TABLES, TECHNICIANS
from millwright.session import run_concurrently
from millwright.sources.scratch import materialize, temporary_results
from millwright.sources.tables import (
    Tables,
    read_staging,
    read_table,
    read_tables,
    create_small_dataframe,
)
from millwright.sources.warehouse import Warehouse

# A key is dominant (a hot key) when it accounts for more than this fraction of the rows.
DOMINANT_SHARE = 0.001


def _materialize_marts(current_df: DataFrame, staging_tables: Tables) -> Tables:
    enriched_df = enrich_orders(
        current_df, staging_tables[EQUIPMENT.name], staging_tables[TECHNICIANS.name]
    )
    models = derive_from_enriched(materialize(enriched_df, "enriched-orders"))
    marts = [name for name, model in MODELS.items() if model.layer == MARTS]
    return dict(
        run_concurrently(
            current_df.sparkSession,
            lambda name: (name, materialize(models[name], name)),
            marts,
        )
    )


def data_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 18 checks on staging and on freshly computed marts, and count the failures per check.

    Overwrites ``quality.test_violations`` with the failing rows.
    """
    staging_tables = read_staging(spark, data_dir)
    with temporary_results(spark):
        tables = {
            **staging_tables,
            **_materialize_marts(
                current_orders(staging_tables[ORDERS.name], *MART_INPUTS),
                staging_tables,
            ),
        }
        failure_counts = record_failures(
            Warehouse.of_session(spark), ALL_CHECKS, tables
        )
    return create_small_dataframe(
        spark,
        (
            (check.table, check.column, check.kind, count, count == 0)
            for check, count in failure_counts.items()
        ),
        "table_name string, column_name string, test_name string, failures long, passed boolean",
    )


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders that block a build, with one row per null key or foreign key violation."""
    checked_df = with_failed_checks(
        ORDERS.name, SOURCE_CHECKS, read_staging(spark, data_dir)
    )
    return checked_df.select(
        F.inline("failed_checks"), "id", "equipamento_id", "tecnico_id", "data_abertura"
    )


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging, distinguishing exact duplicates from conflicting versions."""
    return profile.find_duplicate_keys(STAGING_TABLES, read_staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and value range of every staging column."""
    return profile.profile_columns(STAGING_TABLES, read_staging(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for hot keys: catch-all assets, shared technician accounts and frequently re-sent orders."""
    return frequent_values(
        read_table(spark, data_dir, ORDERS),
        ["id", "equipamento_id", "tecnico_id"],
        DOMINANT_SHARE,
    )


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unexpected label in the categorical staging columns."""
    return rules.find_unexpected_labels(STAGING_TABLES, read_staging(spark, data_dir))


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled labels to their canonical values, and list unmatched labels for manual review."""
    return spelling.suggest_label_corrections(
        STAGING_TABLES, read_staging(spark, data_dir)
    )


def cost_mart_with_mended_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost mart with sector and maintenance type labels normalized to their canonical values."""
    orders_df, equipment_df = read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    enriched_df = with_equipment(
        current_orders(orders_df, *COST_INPUTS), equipment_df, "setor"
    )
    return cost_mart(
        spelling.normalize_labels(
            spelling.normalize_labels(enriched_df, ORDERS), EQUIPMENT
        )
    )


def declared_rules_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each rule in the table specs."""
    return rules.validate(STAGING_TABLES, read_staging(spark, data_dir))


def order_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders whose status and dates conflict with each other or with the asset's installation date."""
    return orders.find_inconsistent_orders(
        *read_tables(spark, data_dir, ORDERS, EQUIPMENT)
    )


def ambiguous_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple versions tied on the latest dates, and the cost range across those versions."""
    return orders.find_ambiguous_versions(read_table(spark, data_dir, ORDERS))


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders entered under different ids, which the marts double-count."""
    return orders.find_duplicate_orders(read_table(spark, data_dir, ORDERS))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three marts and reconcile their totals against the current orders."""
    staging_tables = read_staging(spark, data_dir)
    current_df = materialize(
        current_orders(staging_tables[ORDERS.name], *MART_INPUTS), "current-orders"
    )
    return reconcile_marts(current_df, _materialize_marts(current_df, staging_tables))


def technician_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group technician ids that belong to the same person, which the performance mart would report separately."""
    return identity.people(read_table(spark, data_dir, TECHNICIANS))
