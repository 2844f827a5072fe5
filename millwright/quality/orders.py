"""Work order quality checks that span multiple columns or rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.flags import concat_true_flag_names, get_true_flag_names
from millwright.functions.orders import is_finished, is_open, order_cost
from millwright.models.current import current_orders, with_equipment
from millwright.operators.lookup import lookup, materialize_lookup
from millwright.periods import AS_OF_DATE
from millwright.schema.tables import ORDERS
from millwright.sources.scratch import materialize


def find_inconsistent_orders(
    orders: DataFrame, equipment: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Check current orders for inconsistent statuses and dates, returning one row per order and violated rule."""
    opened_date = F.col("data_abertura")
    closed_date = F.col("data_conclusao")
    rules = {
        "closed_before_opened": closed_date < opened_date,
        "finished_without_date": is_finished() & closed_date.isNull(),
        "open_with_date": is_open() & closed_date.isNotNull(),
        "opened_before_installation": opened_date < F.col("data_instalacao"),
        "future_date": F.greatest(opened_date, closed_date) > F.lit(as_of),
    }
    current_df = current_orders(
        orders, "id", "equipamento_id", "data_abertura", "data_conclusao", "status"
    )
    violated_rule = F.explode(get_true_flag_names(rules)).alias("rule_name")
    return with_equipment(current_df, equipment, "data_instalacao").select(
        "id", violated_rule, "equipamento_id"
    )


def find_ambiguous_versions(orders: DataFrame) -> DataFrame:
    """Find orders with multiple distinct versions tied on the latest dates, where a tie-breaker picks the current one.

    ``lowest_cost`` and ``highest_cost`` give the cost range across the tied versions. The latest dates are computed
    with an aggregate to avoid skew: a window rank would send all tied copies of a frequently re-sent order to one task.
    """
    version_keys = ["id", *ORDERS.newest_by]
    latest_dates_df = (
        orders.groupBy("id")
        .agg(
            F.max(F.struct(*ORDERS.newest_by)).alias("dates"),
            F.count("*").alias("rows"),
        )
        .filter(F.col("rows") > 1)
        .select("id", "dates.*")
    )
    candidates_df = lookup(
        orders.select(*ORDERS.column_names),
        latest_dates_df,
        version_keys,
        "left_semi",
        match_nulls=True,
    ).distinct()
    conflict_flags = {
        column: _has_conflicting_values(column)
        for column in ORDERS.column_names
        if column not in version_keys
    }
    return (
        candidates_df.groupBy(*version_keys)
        .agg(
            F.count("*").alias("candidates"),
            concat_true_flag_names(conflict_flags).alias("differing_columns"),
            F.min(order_cost()).alias("lowest_cost"),
            F.max(order_cost()).alias("highest_cost"),
        )
        .filter(F.col("candidates") > 1)
    )


def _has_conflicting_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, or both null and non-null values."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find orders with the same asset, opening date, type and description as an order with a lower id.

    Descriptions are normalized for case and whitespace, then compared by a SHA-256 hash of the full text.
    Each duplicate is matched only to its group's original, so a group of n orders yields n - 1 rows, not all pairs.
    """
    match_keys = ["equipamento_id", "data_abertura", "tipo_manutencao"]
    normalized_description = F.trim(
        F.regexp_replace(F.lower("descricao_servico"), r"[ \t\r\n]+", " ")
    )
    hashed_df = (
        current_orders(orders, "id", *match_keys, "descricao_servico")
        .dropna()
        .filter(F.col("descricao_servico").rlike(r"[^ \t\r\n]"))
        .select(
            "id",
            *match_keys,
            F.unhex(F.sha2(normalized_description, 256)).alias("description"),
        )
    )
    entries_df = materialize(hashed_df, "order-entries")
    duplicate_groups_df = (
        entries_df.groupBy(*match_keys, "description")
        .agg(F.min("id").alias("original_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return (
        lookup(
            entries_df,
            materialize_lookup(duplicate_groups_df),
            [*match_keys, "description"],
            "inner",
        )
        .filter(F.col("id") != F.col("original_id"))
        .select("id", "equipamento_id", "data_abertura", "original_id", "group_size")
    )
