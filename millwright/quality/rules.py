"""Validate tables against their declared constraints: required columns, keys, accepted values and ranges."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.union import union_all
from millwright.periods import AS_OF_DATE
from millwright.quality.checks import Relationship, Unique
from millwright.schema.declaration import Bound, ColumnSpec, TableSpec
from millwright.sources.tables import Tables

_RELATIVE_DATE = re.compile(r"([+-]?\d+)([dmy])", re.IGNORECASE)


def resolve_bound(bound: Bound, as_of: date) -> Column:
    """Convert a bound to a constant expression, resolving ``today`` and day/month/year offsets against ``as_of``."""
    if not isinstance(bound, str):
        return F.lit(bound)
    if bound == "today":
        return F.lit(as_of)
    if match := _RELATIVE_DATE.fullmatch(bound):
        offset, unit = int(match[1]), match[2].lower()
        if unit == "d":
            return F.date_add(F.lit(as_of), offset)
        return F.add_months(F.lit(as_of), offset * 12 if unit == "y" else offset)
    return F.lit(date.fromisoformat(bound))


def validate(
    specs: Iterable[TableSpec], tables: Tables, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return one row per declared rule, with the number of rows checked and the number of failures.

    All row-level rules share a single scan of their table. Key constraints read only their own column.
    """
    counts_df = union_all(
        df.withColumn("table_name", F.lit(spec.name))
        for spec in specs
        for df in (
            _count_row_violations(spec, tables[spec.name], as_of),
            *_count_key_violations(spec, tables),
        )
    )
    return counts_df.groupBy("table_name", "column_name", "rule_name").agg(
        F.max("rows_checked").alias("rows_checked"), F.sum("failures").alias("failures")
    )


def _row_rules(column: ColumnSpec, as_of: date) -> Iterator[tuple[str, Column]]:
    """Yield each rule's name and violation condition. Key rules never fail here, as they are checked separately."""
    value = F.col(column.name)
    if column.required:
        yield "required", value.isNull()
    if column.primary_key:
        yield "primary_key", F.lit(False)
    if column.foreign_key:
        yield "foreign_key", F.lit(False)
    if column.choices:
        yield "choices", ~value.isin(*column.choices)
    if column.minimum is not None or column.maximum is not None:
        yield "range", (value < resolve_bound(column.minimum, as_of)) | (
            value > resolve_bound(column.maximum, as_of)
        )


def _rule_name_columns(column: ColumnSpec, rule: str) -> list[Column]:
    return [F.lit(column.name).alias("column_name"), F.lit(rule).alias("rule_name")]


def _count_row_violations(spec: TableSpec, df: DataFrame, as_of: date) -> DataFrame:
    count_exprs = (
        F.struct(
            *_rule_name_columns(column, rule),
            F.count_if(is_violation).alias("failures"),
        )
        for column in spec.columns
        for rule, is_violation in _row_rules(column, as_of)
    )
    counts_df = df.agg(
        F.count("*").alias("rows_checked"), F.array(*count_exprs).alias("counts")
    )
    return counts_df.select("rows_checked", F.inline("counts"))


def _count_key_violations(spec: TableSpec, tables: Tables) -> Iterator[DataFrame]:
    for column in spec.columns:
        if column.primary_key:
            duplicates_df = Unique(spec.name, column.name).violations(tables)
            yield duplicates_df.select(
                *_rule_name_columns(column, "primary_key"),
                F.col("occurrences").alias("failures"),
            )
        if column.foreign_key:
            orphan_counts_df = Relationship(
                spec.name, column.name, column.foreign_key
            ).failure_counts(tables)
            yield orphan_counts_df.select(
                *_rule_name_columns(column, "foreign_key"), "failures"
            )


def find_unexpected_labels(specs: Iterable[TableSpec], tables: Tables) -> DataFrame:
    """Return each raw value that is not among its column's accepted values, with its row count."""
    violation_dfs = []
    for spec in specs:
        if categorical_columns := [column for column in spec.columns if column.choices]:
            invalid_values = (
                F.when(~F.col(c.name).isin(*c.choices), F.col(c.name)).alias(c.name)
                for c in categorical_columns
            )
            invalid_values_df = tables[spec.name].select(
                F.lit(spec.name).alias("table_name"), *invalid_values
            )
            violation_dfs.append(
                invalid_values_df.unpivot(
                    "table_name", None, "column_name", "bad_value"
                ).dropna()
            )
    return (
        union_all(violation_dfs)
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("occurrences"))
    )
