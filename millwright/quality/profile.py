"""Data profiling for staging tables: observed column statistics and duplicate keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from millwright.operators.union import union_all
from millwright.schema.declaration import TableSpec
from millwright.sources.tables import Tables, create_small_dataframe

# Each data type is unpivoted into its own value column, so 64-bit ids and dates are compared without type coercion.
_VALUE_COLUMN_BY_TYPE = {
    LongType(): "integer",
    DoubleType(): "number",
    DateType(): "date",
    StringType(): "text",
}


def profile_columns(specs: Sequence[TableSpec], tables: Tables) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, and min/max or maximum string length.

    The data is unpivoted and grouped once by column and value. Multiple distinct counts in a single aggregate would
    instead expand each row once per column, at the table's full width.
    """
    unpivoted_df = union_all(
        df for spec in specs for df in _unpivot_by_type(spec, tables[spec.name])
    )
    # A zero-count placeholder row per column keeps the columns of empty tables in the report.
    placeholders_df = create_small_dataframe(
        unpivoted_df.sparkSession,
        (
            (spec.name, column, None, None, None, None, None, 0)
            for spec in specs
            for column in spec.column_names
        ),
        "table_name string, column_name string, integer long, number double, date date, text string, other string, "
        "count long",
    )
    value_counts_df = union_all(
        [unpivoted_df.groupBy(*unpivoted_df.columns).count(), placeholders_df]
    )
    numeric_value = F.coalesce(F.col("integer").cast("double"), "number")
    is_null = (
        numeric_value.isNull() & F.isnull("date") & F.isnull("text") & F.isnull("other")
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.max(F.length("text")).alias("max_length"),
    )


def _unpivot_by_type(spec: TableSpec, df: DataFrame) -> Iterable[DataFrame]:
    column_groups = {}
    for column in spec.columns:
        value_column = _VALUE_COLUMN_BY_TYPE.get(column.data_type, "other")
        value = (
            F.col(column.name).cast("string")
            if value_column == "other"
            else F.col(column.name)
        )
        column_groups.setdefault(value_column, []).append(value)
    for value_column, columns in column_groups.items():
        selected_df = df.select(F.lit(spec.name).alias("table_name"), *columns)
        yield selected_df.unpivot("table_name", None, "column_name", value_column)


def find_duplicate_keys(specs: Iterable[TableSpec], tables: Tables) -> DataFrame:
    """Find duplicate primary keys in staging. A key is ``conflicting`` unless all its rows are identical."""
    return union_all(
        _find_table_duplicate_keys(spec, tables[spec.name]) for spec in specs
    )


def _find_table_duplicate_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset=spec.keys)
        .groupBy(*spec.column_names)
        .count()
        .groupBy(*spec.keys)
        .agg(F.sum("count").alias("staged_rows"), F.count("*").alias("versions"))
        .filter(F.col("staged_rows") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.concat_ws(",", *(F.col(key).cast("string") for key in spec.keys)).alias(
                "key_value"
            ),
            "staged_rows",
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
        )
    )
