"""Conform raw records to a table's declared schema.

A conformed record has two structs of the declared columns: ``typed`` holds the cast values and ``delivered`` holds
the raw strings. Comparing the two distinguishes missing values from cast failures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType

from millwright.functions.casts import (
    to_declared_type,
    to_lenient_date,
    to_whole_number,
)
from millwright.ingestion.parsing import (
    is_nested,
    json_value_type,
    json_value_text,
    value_of,
)
from millwright.schema.declaration import ColumnSpec, TableSpec


class NullPolicy(Enum):
    """How to handle a file that has nulls in a required column."""

    STRICT = "strict"
    """Reject the file."""

    RELAXED = "relaxed"
    """Load the file and record in the audit log which columns were relaxed to nullable."""


@dataclass(frozen=True)
class LoadRules:
    """Load options that relax the declared schema: the null policy for required columns and extra date formats."""

    nulls: NullPolicy = NullPolicy.STRICT
    date_formats: tuple[str, ...] = ()


STRICT_RULES = LoadRules()


def conform_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform records whose fields are string columns with the declared names. Other columns pass through."""
    typed_columns = (
        to_declared_type(F.col(column.name), column.data_type).alias(column.name)
        for column in spec.columns
    )
    extra_columns = [column for column in df.columns if column not in spec.column_names]
    return df.select(
        *extra_columns,
        F.struct(*typed_columns).alias("typed"),
        F.struct(*spec.column_names).alias("delivered"),
    )


def conform_json(
    df: DataFrame, spec: TableSpec, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform :func:`parse_json_records` output, nesting its metadata and any ``undeclared`` keys in ``parsed``."""
    declared_keys = F.lit(spec.column_names)
    # Most records have exactly the declared keys in order, so they can skip the per-key lookup.
    keys_differ = F.col("keys") != declared_keys
    undeclared_keys = F.when(keys_differ, F.array_except("keys", declared_keys)).alias(
        "undeclared"
    )
    aligned_df = df.select(
        F.struct(*df.drop("keys", "values").columns, undeclared_keys).alias("parsed"),
        F.when(keys_differ, F.transform(declared_keys, value_of))
        .otherwise(F.col("values"))
        .alias("values"),
    )
    values = {
        f"text_{index}": F.get("values", index) for index in range(len(spec.columns))
    }
    typed_columns = (
        _cast_json_value(
            value, F.col(text_column), column.data_type, date_formats
        ).alias(column.name)
        for (text_column, value), column in zip(
            values.items(), spec.columns, strict=True
        )
    )
    raw_columns = (
        F.col(text_column).alias(name)
        for text_column, name in zip(values, spec.column_names, strict=True)
    )
    return aligned_df.withColumns(
        {text_column: json_value_text(value) for text_column, value in values.items()}
    ).select(
        "parsed",
        F.struct(*typed_columns).alias("typed"),
        F.when(F.isnotnull("values"), F.struct(*raw_columns)).alias("delivered"),
    )


def _cast_json_value(
    value: Column, text: Column, data_type: DataType, date_formats: Sequence[str]
) -> Column:
    """Cast a JSON value. Allow quoted numbers and any whole number as an integer, but no nested values as strings."""
    if data_type == LongType():
        return to_whole_number(text)
    if data_type == StringType():
        return F.when(~is_nested(value), text)
    if data_type == DateType():
        return F.when(
            json_value_type(value) == "text", to_lenient_date(text, date_formats)
        )
    return to_declared_type(text, data_type)


def failed(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate per column that is true when a non-null raw value failed to cast."""
    return {column.name: _is_cast_failure(column) for column in spec.columns}


def check_missing_required(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate per required column that is true when the raw value is missing."""
    return {
        column.name: _is_null("delivered", column)
        for column in spec.columns
        if column.required
    }


def unloadable(spec: TableSpec) -> dict[str, Column]:
    """Return predicates for cast failures that every policy rejects. Invalid dates are excluded: they become null."""
    return {
        column.name: _is_cast_failure(column)
        for column in spec.columns
        if not _is_date(column)
    }


def nulled(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate per required column that is true when a missing value or invalid date would load as null."""
    return {
        c.name: _is_null("typed" if _is_date(c) else "delivered", c)
        for c in spec.columns
        if c.required
    }


def _is_cast_failure(column: ColumnSpec) -> Column:
    return _is_null("typed", column) & ~_is_null("delivered", column)


def _is_null(struct_name: str, column: ColumnSpec) -> Column:
    return F.isnull(f"{struct_name}.`{column.name}`")


def _is_date(column: ColumnSpec) -> bool:
    return column.data_type == DateType()
